"""Near-duplicate documents by a forest of sorted MinHash signatures.

A signature keeps the smallest value of a document's word shingles under many hash
functions; two documents agree in an entry as often as their sets are similar. Each
order of the forest sorts the signatures from another entry on, so that documents
with a long common prefix lie next to each other (Bawa et al., "LSH Forest", 2005).
A document is compared with its neighbours in every order. Where documents are dense,
these share a long prefix, and where they are sparse a short one: the depth of the
search adapts to each region, and a group of any size costs each member the same.

Pairs whose signatures agree well enough are confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.jaccard_join import ordered_sets, verified_pairs, with_component
from ringside.session import ship_package, stored

#: Orders of the forest, and the entries from which one begins to the next one's start.
ORDERS, STEP = 16, 8
ENTRIES = ORDERS * STEP
#: Least common prefix of neighbours. A pair of similarity 0.8 has it in some order
#: with a probability of 0.9998.
LEAST_PREFIX = 4
#: Neighbours on each side that a document is compared with in each order, and how many
#: of the most similar ones on each side become candidates.
REACH, BEST = 32, 2
#: By how much of the similarity an estimate may fall short: 2.5 standard deviations.
SLACK = 0.09
#: Texts whose sets are signed together.
_ROWS = 1024

_FACTORS = np.random.default_rng(20250117).integers(1, 1 << 63, ENTRIES, dtype=np.uint64) * 2 + 1


def sign(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit entries for each non-empty set of hashes."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *[len(s) for s in sets[:-1]]])
    out = np.empty((len(sets), ENTRIES), np.uint16)
    for k, factor in enumerate(_FACTORS):
        # The upper bits of a minimum are nearly always zero; these are not.
        out[:, k] = (np.minimum.reduceat(values * factor, starts) >> np.uint64(20)).astype(np.uint16)
    return out


def signed_sets(docs: DataFrame, words: int) -> DataFrame:
    """Per document: number of shingles, key of their set, and signature (null without shingles)."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(at, _ROWS)
                sets = list(ordered_sets(rows.column("text"), words, []))
                full = [s for s in sets if len(s)]
                entries = iter(sign(full)) if full else iter(())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                               for s in sets], pa.binary()),
                     pa.array([next(entries).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc_id", "n", "set_key", "signature"])

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, n long, set_key binary, signature binary")


def _neighbours(limit: float):
    """Candidate pairs of rows that come sorted by region and turned signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            batch = pa.Table.from_batches([batch])
            if before is not None:
                batch = pa.concat_tables([before, batch])
            fresh = 0 if before is None else before.num_rows
            before = batch.slice(max(batch.num_rows - REACH, 0))
            region = batch.column("region").to_numpy()
            entries = np.frombuffer(b"".join(batch.column("turned").to_pylist()), np.uint16).reshape(-1, ENTRIES)
            rows = len(region)
            # How well each row agrees with the one so many places further on.
            ahead = np.zeros((REACH, rows), np.float32)
            for o in range(1, min(REACH, rows - 1) + 1):
                near = np.flatnonzero(region[:-o] == region[o:])
                near = near[near + o >= fresh]
                ahead[o - 1, near] = (entries[near] == entries[near + o]).mean(1)
            behind = np.zeros_like(ahead)
            for o in range(1, min(REACH, rows - 1) + 1):
                behind[o - 1, o:] = ahead[o - 1, :-o]
            pairs = []
            for side, sign_ in ((ahead, 1), (behind, -1)):
                for _ in range(BEST):
                    o = side.argmax(0)
                    agree = side[o, np.arange(rows)]
                    at = np.flatnonzero(agree >= limit)
                    pairs.append((at, at + sign_ * (o[at] + 1), agree[at]))
                    side[o, np.arange(rows)] = 0
            a, b, agree = map(np.concatenate, zip(*pairs))
            keys = batch.column("set_key").combine_chunks()
            yield pa.RecordBatch.from_arrays([keys.take(pa.array(a)), keys.take(pa.array(b)), pa.array(agree)],
                                             ["a", "b", "agree"])
    return run


def candidates(classes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of set keys, a < b, that are neighbours in some order and ``agree`` well enough.

    ``classes`` has one ``set_key`` and ``signature`` per distinct set.
    """
    def turned(t: Column) -> Column:
        """The signature from the start of order ``t`` on, and then its beginning."""
        size = t * (2 * STEP)
        return F.concat(F.substring("signature", size + 1, F.lit(2 * ENTRIES)), F.substring("signature", F.lit(1), size))

    # Most documents share no prefix with any other, and their signatures need not be sorted.
    prefixes = [F.xxhash64(F.lit(t), F.substring("signature", 2 * STEP * t + 1, 2 * LEAST_PREFIX))
                for t in range(ORDERS)]
    regions = classes.select("set_key", F.posexplode(F.array(*prefixes)).alias("t", "region"))
    shared = regions.groupBy("region").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("region")
    places = (regions.join(shared, "region", "left_semi")
              .groupBy("set_key").agg(F.collect_list(F.struct("t", "region")).alias("places")))
    rows = (classes.join(places, "set_key").select("set_key", "signature", F.inline("places"))
            .select("set_key", "region", turned(F.col("t")).alias("turned")))
    partitions = int(classes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(partitions, "region", "turned").sortWithinPartitions("region", "turned"))
    found = ordered.mapInArrow(_neighbours(percent / 100 - SLACK), "a binary, b binary, agree float")
    return (found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "agree")
            .groupBy("a", "b").agg(F.max("agree").alias("agree")))


def _best_of_each(pairs: DataFrame) -> DataFrame:
    """The pair of each set whose signatures agree best."""
    sides = pairs.select(F.explode(F.array("a", "b")).alias("own"), F.struct("agree", "a", "b").alias("pair"))
    return sides.groupBy("own").agg(F.max("pair").alias("pair")).select("pair.a", "pair.b").distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Each document's shingle count, component of similar documents, and whether it is kept.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored. Two
    documents link when ``100 * |A and B| >= percent * |A or B|`` over their sets of
    word shingles. Output, one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id``, the smallest doc_id that can be reached over links, and
    ``kept``, true for the document that gives its component the name.

    Every link is confirmed on the full sets, but the search is approximate: a pair of
    just the needed similarity is missed if it is never among the nearest neighbours.
    Equal sets always link.

    A word is a run of non-blank characters with A-Z lower-cased. Texts with fewer
    than ``words`` words form one shingle of all their words. A null, empty or blank text
    has no shingles, links with nothing and is its own component. Repeated rows give
    repeated results. A row with a null doc_id takes part; alone, it has a null component
    and is kept. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", "text")
    sets = stored(signed_sets(docs, words), "signed-sets")
    classes = stored(sets.where("n > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.any_value("signature").alias("signature")), "signed-classes")
    pairs = stored(candidates(classes, percent), "neighbours")
    plain = spark.sparkContext.broadcast([])  # no shingle needs a place of its own in the sets' order

    joined, links = classes.select("set_key", "first_id").withColumn("component", F.col("set_key")), None
    # First each set's best pair; then all other pairs that would still join two components.
    for chosen in (_best_of_each, lambda rest: rest.select("a", "b")):
        own = joined.select("set_key", "component")
        rest = (pairs.join(own.toDF("a", "of_a"), "a").join(own.toDF("b", "of_b"), "b").where("of_a != of_b")
                .select("a", "b", "agree"))
        found = stored(verified_pairs(chosen(rest), classes, docs, words, percent, plain), "links")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            joined = stored(with_component(classes.select("set_key", "first_id"), links), "components")

    lowest = joined.withColumn("component_id", F.min("first_id").over(Window.partitionBy("component")))
    named = (sets.select("doc_id", F.col("n").alias("n_shingles"), "set_key")
             .join(lowest.select("set_key", "component_id"), "set_key", "left")
             .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    return named.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
