"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when ``100 * |A and B| >= percent * |A or B|`` over their
sets of word shingles. The join is exact:

1. Shingles get one total order in which common ones come last. Two linked
   sets then share a shingle among their first few, the prefix.
2. Documents with the same prefix, set size and counts of shingles by part of
   the hash range form one group. Groups that
   share a prefix shingle and pass the tests of size, position and counts are
   candidates.
3. Groups are expanded to their distinct sets, and each pair of sets is
   verified on the full sets.

Only connected components are needed, so most candidates are never verified.
First come passes that compare a set with at most two neighbours per shared
shingle, from other components; they join large groups of near copies at linear
cost. A last pass takes every candidate
pair whose sets are still in different components, so no link between components
can be missed, while the pairs inside a large group are never listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringside.llm import textblocks as tb
from ringside.operators.graph import components
from ringside.session import ship_package, stored

#: Counts from which on a shingle is common, more common and so on, with the bits
#: of the bitmap that marks such shingles. The bitmaps have this size for every
#: corpus. Shingles that share a bit count as equally common, which costs time
#: where they are rare but never a link.
COMMON = [(2, 1 << 28), (8, 1 << 25), (64, 1 << 22)]
#: Parts into which the shingles of a set are counted. Two sets share at most the
#: smaller count of each part, which rules out most candidates without their sets.
PARTS = 64
#: Passes over neighbours. More of them leave fewer pairs to the last pass.
PASSES = 2
#: Document ids up to this number are broadcast to select texts; more are joined.
BROADCAST_IDS = 1_000_000


def _common_marks(docs: DataFrame, words: int) -> list[np.ndarray]:
    """Bitmaps of the hashes of common shingles, one for each entry of ``COMMON``.

    Only shingles that repeat within a batch are counted.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tb.shingles(data, bounds, words)[0]
                     for _, _, data, bounds in tb.blocks(batch.column(0))]
            if found:
                value = np.sort(np.concatenate(found))
                first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
                times = np.diff(np.append(first, len(value)))
                often = times > 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[first[often]].view(np.int64)), pa.array(times[often])], ["h", "n"])

    counts = stored(docs.select("text").mapInArrow(count, "h long, n long")
                    .groupBy("h").agg(F.sum("n").alias("n")), "common-shingles")
    marks = []
    for least, bits in COMMON:
        # Positions start at 1, as the bitmap functions number them.
        rows = (counts.where(F.col("n") >= least).select((F.col("h").bitwiseAND(bits - 1) + 1).alias("p"))
                .groupBy(F.expr("bitmap_bucket_number(p)").alias("part"))
                .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(p))").alias("bits"))
                .collect())  # at most bits / 32768 rows of 4 KB
        mark = np.zeros((bits // 32768, 4096), np.uint8)
        for part, chunk in rows:
            mark[part - 1] = np.frombuffer(chunk, np.uint8)
        marks.append(mark.ravel())
    return marks


def ordered_sets(column: pa.Array, words: int, marks: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Each row's distinct shingles as 64-bit values in the total order, rare ones first."""
    for first, last, data, bounds in tb.blocks(column):
        value, _, offset = tb.shingles(data, bounds, words)
        level = np.zeros(len(value), np.uint8)
        for mark in marks:
            at = value & np.uint64(8 * len(mark) - 1)
            level += (mark[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1)
        value = (value >> np.uint64(2)) | (level.astype(np.uint64) << np.uint64(62))
        for row in range(last - first):
            yield np.unique(value[offset[row]:offset[row + 1]])


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def shingle_sets(docs: DataFrame, words: int, percent: int, marks) -> DataFrame:
    """Per document: set size, keys of the set and its group, prefix, and counts by part.

    ``marks`` is the broadcast list of bitmaps of common shingles.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, keys, groups, prefixes, parts = [], [], [], [], []
            for values in ordered_sets(batch.column(1), words, marks.value):
                size.append(len(values))
                prefix = values[:_prefix_length(len(values), percent)] if len(values) else values
                prefixes.append(prefix.view(np.int64))
                parts.append(np.bincount((values & np.uint64(PARTS - 1)).view(np.int64), minlength=PARTS)
                             .astype(np.int32))
                head = parts[-1].tobytes() + prefix.tobytes()  # the counts also give the size
                groups.append(int.from_bytes(hashlib.blake2b(head, digest_size=8).digest(),
                                             "little", signed=True))
                keys.append(hashlib.blake2b(values.tobytes(), digest_size=16).digest()
                            if len(values) else None)
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in prefixes]))).astype(np.int32)
            flat = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(keys, pa.binary()),
                 pa.array(groups, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(flat)),
                 pa.ListArray.from_arrays(
                     np.arange(0, PARTS * len(parts) + 1, PARTS, dtype=np.int32),
                     pa.array(np.concatenate(parts) if parts else np.zeros(0, np.int32)))],
                ["doc_id", "n", "set_key", "group_key", "prefix", "parts"])

    return docs.select("doc_id", "text").mapInArrow(
        build, "doc_id long, n long, set_key binary, group_key long, prefix array<long>, "
               "parts array<int>")


def _full_sets(docs: DataFrame, ids: DataFrame, words: int, marks) -> DataFrame:
    """(set_key, items) of the documents in ``ids``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, _, _ in tb.blocks(batch.column(0)):
                rows = list(ordered_sets(batch.column(0).slice(first, last - first), words, marks.value))
                offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([hashlib.blake2b(r.tobytes(), digest_size=16).digest() for r in rows],
                              pa.binary()),
                     pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(rows).view(np.int64)))],
                    ["set_key", "items"])

    few = ids.count() <= BROADCAST_IDS
    ids = ids.withColumnRenamed("doc_id", "wanted")
    picked = docs.join(F.broadcast(ids) if few else ids,
                       docs["doc_id"].eqNullSafe(ids["wanted"]), "left_semi")
    return picked.select("text").mapInArrow(build, "set_key binary, items array<long>")


def _similar(shared: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of ``a`` and ``b`` shingles that share ``shared`` of them link."""
    return shared * (100 + percent) >= (a + b) * percent


def _may_link(n: Column, pos: Column, m: Column, at: Column, percent: int) -> Column:
    """Whether sets of n and m shingles can link if their first common one is at pos and at."""
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & _similar(F.least(n - pos, m - at), n, m, percent)


def verified_pairs(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, percent: int,
              marks) -> DataFrame:
    """The pairs (a, b) of set keys whose full sets link."""
    pairs = stored(pairs.where("a != b")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "candidate-pairs")
    keys = pairs.select(F.col("a").alias("set_key")).union(pairs.select("b")).distinct()
    ids = stored(classes.join(keys, "set_key").select(F.col("first_id").alias("doc_id")).distinct(),
                 "candidate-ids")
    sets = stored(_full_sets(docs, ids, words, marks), "candidate-sets")
    left = sets.select(F.col("set_key").alias("a"), F.col("items").alias("items_a"))
    right = sets.select(F.col("set_key").alias("b"), F.col("items").alias("items_b"))
    shared = F.size(F.array_intersect("items_a", "items_b"))
    return (pairs.join(left, "a").join(right, "b")
            .where(_similar(shared, F.size("items_a"), F.size("items_b"), percent))
            .select("a", "b"))


def _spread(postings: DataFrame, joined: DataFrame) -> DataFrame:
    """Postings of shingles that still connect different components.

    A group's sets belong to components from ``low`` to ``high``.
    """
    groups = joined.groupBy("group_key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    placed = postings.join(groups, "group_key")
    tokens = (placed.groupBy("token").agg(F.min("low").alias("least"), F.max("high").alias("most"))
              .where("least != most").select("token"))
    return placed.join(tokens, "token")


def _shared_at_most(a: str, b: str) -> Column:
    """Upper bound of common shingles from the counts by part."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.least(x, y)), F.lit(0), lambda t, x: t + x)


def _possible(near: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """The pairs (g, h) of groups that may link by their counts, as pairs (a, b) of their smallest sets."""
    counts = groups.select("group_key", "n", "parts", "leader")
    return (near.distinct().join(counts.toDF("g", "n", "parts", "a"), "g")
            .join(counts.toDF("h", "m", "others", "b"), "h")
            .where(_similar(_shared_at_most("parts", "others"), F.col("n"), F.col("m"), percent))
            .select("a", "b"))


def _next_in_size(postings: DataFrame, groups: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets: each group with the one before it and the first one of each shingle.

    Sets of one group are paired with its smallest.
    """
    near = (postings.select(F.col("group_key").alias("g"), F.explode(F.array("before", "first")).alias("h"))
            .where("h is not null"))
    inside = (classes.join(groups.where("not single").select("group_key", "leader"), "group_key")
              .where("set_key != leader").select("set_key", "leader"))
    return _possible(near, groups, percent).union(inside)


def _neighbours(postings: DataFrame, groups: DataFrame, joined: DataFrame, percent: int, turn: int) -> DataFrame:
    """The same pairs in a random order of each shingle's groups, between components only."""
    by_token = Window.partitionBy("token").orderBy(F.xxhash64("group_key", F.lit(turn)), "group_key")
    place = F.struct("group_key", "low", "n", "pos")
    near = (_spread(postings, joined)
            .select(place.alias("x"), F.lag(place).over(by_token).alias("before"),
                    F.first(place).over(by_token).alias("first"))
            .select("x", F.explode(F.array("before", "first")).alias("y")).where("x.low != y.low")
            .where(_may_link(F.col("x.n"), F.col("x.pos"), F.col("y.n"), F.col("y.pos"), percent))
            .select(F.col("x.group_key").alias("g"), F.col("y.group_key").alias("h")))
    return _possible(near, groups, percent)


def _across(postings: DataFrame, groups: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """All candidate pairs (a, b) of sets that are in different components."""
    rest = _spread(postings, joined).join(groups.select("group_key", "parts"), "group_key")
    a, b = rest.alias("a"), rest.alias("b")
    pairs = (a.join(b, (F.col("a.token") == F.col("b.token"))
                    & (F.struct("a.n", "a.group_key") < F.struct("b.n", "b.group_key"))
                    & ~((F.col("a.low") == F.col("b.high")) & (F.col("a.high") == F.col("b.low")))
                    & _may_link(F.col("a.n"), F.col("a.pos"), F.col("b.n"), F.col("b.pos"), percent)
                    & _similar(_shared_at_most("a.parts", "b.parts"), F.col("a.n"), F.col("b.n"), percent))
             .select(F.col("a.group_key").alias("g"), F.col("b.group_key").alias("h")))
    mixed = (joined.groupBy("group_key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("group_key", "group_key"))
    members = joined.select("group_key", "set_key", "component")
    return (pairs.union(mixed).distinct()
            .join(members.toDF("g", "a", "component_a"), "g").join(members.toDF("h", "b", "component_b"), "h")
            .where("component_a != component_b").select("a", "b"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count and connected component of similar documents.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Output, one row per input row: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest doc_id that can be reached over links.

    A word is a run of non-blank characters with A-Z lower-cased. Texts with
    fewer than ``words`` words form one shingle of all their words. A null,
    empty or blank text has no shingles, links with nothing and is its own
    component. Equal texts always link. A repeated row gives a repeated result
    row, and a row with a null doc_id takes part and keeps its null id. An
    empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    marks = spark.sparkContext.broadcast(_common_marks(docs, words))
    sets = stored(shingle_sets(docs, words, percent, marks), "shingle-sets")

    classes = stored(sets.where("n > 0").groupBy("set_key", "group_key", "n")
                     .agg(F.min("doc_id").alias("first_id")), "shingle-classes")

    # The sets of a group have equal sizes, prefixes and counts; ``leader`` is the smallest.
    # Prefixes make up most of the data, so only the table of sets holds them.
    leaders = classes.groupBy("group_key").agg(F.any_value("n").alias("n"), F.min("set_key").alias("leader"),
                                               F.expr("min(set_key) = max(set_key)").alias("single"))
    full = sets.where("n > 0")
    groups = stored(leaders.join(full.select("group_key", "parts").dropDuplicates(["group_key"]), "group_key"),
                    "shingle-groups")
    prefixes = (full.select("group_key", "prefix").dropDuplicates(["group_key"])
                .join(groups.select("group_key", "n", "single"), "group_key"))
    # One posting per group and prefix shingle. ``before`` and ``first`` are the groups to
    # compare with in the first pass, where size and position allow a link. That pass
    # compares all pairs of up to three groups of one set each, so later ones read the
    # other shingles only, marked as ``open``. Postings of no use to any pass are left out.
    by_token = Window.partitionBy("token").orderBy("n", "group_key")
    whole = by_token.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.struct("group_key", "n", "pos")

    def near(other: str) -> Column:
        return F.when(_may_link(F.col(f"{other}.n"), F.col(f"{other}.pos"), F.col("n"), F.col("pos"), percent)
                      & (F.col("group_key") != F.col(f"{other}.group_key")), F.col(f"{other}.group_key")).alias(other)

    postings = stored(
        prefixes.select("group_key", "n", "single", F.posexplode("prefix").alias("pos", "token"))
        .select("group_key", "n", "pos", "token", F.lag(place).over(by_token).alias("before"),
                F.first(place).over(by_token).alias("first"), F.count("n").over(whole).alias("sharing"),
                F.min("single").over(whole).alias("single"))
        .where("sharing > 1")
        .select("group_key", "n", "pos", "token", near("before"), near("first"),
                F.expr("sharing > 3 or not single").alias("open"))
        .where("open or before is not null or first is not null"), "shared-shingles")
    open_postings = postings.where("open").select("group_key", "n", "pos", "token")

    links = None
    joined = classes.withColumn("component", F.col("set_key"))
    for turn in range(PASSES):
        near = (_neighbours(open_postings, groups, joined, percent, turn) if turn
                else _next_in_size(postings, groups, classes, percent))
        found = stored(verified_pairs(near, classes, docs, words, percent, marks), "links")
        if found.isEmpty():
            break
        links = found if links is None else links.union(found)
        joined = stored(with_component(classes, links), "components")

    rest = verified_pairs(_across(open_postings, groups, joined, percent), classes, docs, words, percent, marks)
    rest = stored(rest, "links")
    if not rest.isEmpty():
        links = rest if links is None else links.union(rest)
        joined = stored(with_component(classes, links), "components")

    marks.destroy()  # everything that reads them is stored by now
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(lowest, "component").select("set_key", "component_id")
    return (sets.select("doc_id", F.col("n").alias("n_shingles"), "set_key")
            .join(found, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def with_component(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with ``component``, the smallest set key of the component."""
    nodes = components(links).select(F.col("node").alias("set_key"),
                                     F.col("component_id").alias("component"))
    return (classes.join(nodes, "set_key", "left")
            .withColumn("component", F.coalesce("component", "set_key")))
