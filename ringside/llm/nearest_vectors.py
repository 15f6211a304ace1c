"""Nearest vectors by multi-index hashing of learned binary codes.

Vectors become binary codes by the sign of rotated coordinates, with a rotation
learned to lose little (Gong and Lazebnik, "Iterative Quantization", 2011). A
code is split into substrings of eight bits, each with an index of its own
(Norouzi et al., "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
Codes within the search radius agree with the query's in at least one substring
up to its share of the radius, so looking up near substrings finds every one of
them. What is found is ranked by the original vectors.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is searched in one task. Which block a vector falls into depends on its
id, so a large group of equal vectors is spread like any other.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.session import ship_package, stored

BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096
#: Vectors from which the rotation is learned.
SAMPLE = 10_000
#: Least search radius as a share of the code's bits.
RADIUS = 0.45
#: Share of the nearest vectors that the radius must hold for sampled queries, and
#: how many of these are tried. Uneven lengths need a wider radius than even ones.
FOUND, TRIED = 0.95, 500
#: Codes that a radius must hold per wanted neighbour. Where vectors are sparse,
#: the order of codes says too little about that of the nearest ones.
ENOUGH = 25

_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


def learn_rotation(sample: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation after which the signs of the coordinates lose least."""
    centre = sample.mean(0)
    centred = sample - centre
    _, axes = np.linalg.eigh(centred.T @ centred)
    flat = centred @ axes
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=axes.shape))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    return centre, axes @ turn


def _codes(vectors: np.ndarray, room: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Codes of vectors with ``room`` as one more coordinate, in whole 64-bit words."""
    bits = (np.column_stack([vectors, room]) - centre) @ turn > 0
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))


def _query_codes(queries: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> np.ndarray:
    """Codes of queries, which get the mean room: else its offset would outweigh them."""
    return _codes(queries, np.full(len(queries), centre[-1]), centre, turn)


def _needed_radius(vectors: np.ndarray, room: np.ndarray, centre: np.ndarray, turn: np.ndarray, k: int) -> int:
    """The bits within which ``FOUND`` of the ``k`` nearest vectors lie, tried on the first ones."""
    k = min(k, len(vectors) - 1)
    if k < 1:
        return 0
    queries = vectors[:TRIED]
    score = queries @ vectors.T
    np.fill_diagonal(score, -np.inf)
    nearest = np.argpartition(score, len(vectors) - k, axis=1)[:, -k:]
    codes = _codes(vectors, room, centre, turn).view(np.uint64)[nearest]
    differ = np.bitwise_count(_query_codes(queries, centre, turn).view(np.uint64)[:, None] ^ codes)
    return int(np.quantile(differ.sum(2, dtype=np.int64), FOUND, method="higher"))


def _within(queries: np.ndarray, codes: np.ndarray, substrings: int, radius: int) -> np.ndarray:
    """Which codes lie within the radius of each query's, by looking up substrings."""
    found = np.zeros((len(queries), len(codes)), bool)
    # If every substring differed by more than its share, the whole would exceed the radius.
    spare = radius - substrings + 1
    for j in range(substrings):
        share = spare // substrings + (j < spare % substrings)
        order = np.argsort(codes[:, j], kind="stable")
        bounds = np.searchsorted(codes[order, j], np.arange(257))
        for value in np.unique(queries[:, j]):
            lists = [order[bounds[v]:bounds[v + 1]] for v in np.flatnonzero(_NEAR[value] <= share)]
            if lists:
                found[np.ix_(queries[:, j] == value, np.concatenate(lists))] = True
    a, b = queries.view(np.uint64), codes.view(np.uint64)
    distance = sum(np.bitwise_count(a[:, None, k] ^ b[None, :, k]).astype(np.uint16) for k in range(a.shape[1]))
    return found & (distance <= radius)


def _usable(vector: Column) -> Column:
    """Not null, no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int, radius: float = RADIUS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    ``vectors`` needs ``vec_id`` (long) and ``embedding`` (array of numbers);
    ``is_query`` marks the rows that are also queries. A query is no neighbour of
    itself. Output: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller vec_id.

    The search is approximate: a neighbour is missed if its code lies beyond
    ``radius``, a share of the bits, which is widened if it misses too many
    neighbours of sampled vectors. Where a block has fewer than ``ENOUGH * k``
    codes in a query's radius, the query is compared with that whole block, so no
    query gets too few neighbours. Vectors that are null, empty, all zero or hold null or
    non-finite components take no part, nor do null ids and vectors of another
    length than most. Repeated rows are neighbours in their own right, but not of
    a row with their own id. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    named = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"),
                           F.coalesce(is_query, F.lit(False)).alias("is_query"))
    norm = F.aggregate("vector", F.lit(0.0), lambda t, x: t + x * x)
    usable = (named.where("vec_id is not null").where(_usable(F.col("vector")))
              .withColumn("size", F.size("vector")).withColumn("norm", norm))
    usual = (usable.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries"),
                                        F.max("norm").alias("norm")).orderBy(F.desc("n"), "size").first())
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    # With room up to the longest vector as one more coordinate, all are equally
    # long, and the largest inner product is the smallest angle.
    ready = stored(usable.where(F.col("size") == usual["size"])
                   .select("vec_id", "vector", "is_query",
                           F.sqrt(F.greatest(F.lit(usual["norm"]) - F.col("norm"), F.lit(0.0))).alias("room")),
                   "vectors")
    sample = ready.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector", "room").toPandas()
    known, room = np.stack(sample["vector"]), sample["room"].to_numpy()
    centre, turn = learn_rotation(np.column_stack([known, room]))
    substrings = -(-len(centre) // 8)
    reach = max(int(radius * len(centre)), _needed_radius(known, room, centre, turn, k))

    def search(members: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(members) and len(queries):
            ids, x = members["vec_id"].to_numpy(), np.stack(members["vector"])
            codes = _codes(x, members["room"].to_numpy(), centre, turn)
            for at in range(0, len(queries), 256):
                some = queries.iloc[at:at + 256]
                q = np.stack(some["vector"])
                near = _within(_query_codes(q, centre, turn), codes, substrings, reach)
                for own, vector, found in zip(some["vec_id"], q, near):
                    found &= ids != own
                    hits = np.flatnonzero(found if found.sum() >= ENOUGH * k else ids != own)
                    score = (x[hits] * vector).sum(1)
                    if len(hits) > k:
                        top = score >= np.partition(score, len(score) - k)[len(score) - k]
                        hits, score = hits[top], score[top]
                    best = np.lexsort((ids[hits], -score))[:k]
                    rows.append(pd.DataFrame({"query_id": own, "vec_id": ids[hits[best]], "score": score[best]}))
        return pd.concat(rows) if rows else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    v = -(-usual["n"] // BLOCK_VECTORS)
    q = max(1, -(-usual["queries"] // BLOCK_QUERIES))
    left = dealt(ready.select("vec_id", "vector", "room"), "v", v, "q", q).groupBy("v", "q")
    right = dealt(ready.where("is_query").select("vec_id", "vector").distinct(), "q", q, "v", v).groupBy("v", "q")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
