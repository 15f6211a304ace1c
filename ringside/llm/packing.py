"""Packing of tokenised documents into sequences of a fixed capacity.

What goes with what depends only on how many pieces there are of each length,
and there are at most ``capacity`` lengths. So the plan is made from that
histogram and has a bounded size, while the pieces themselves stay distributed
and look up their places by length and rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm import tokens
from ringside.session import ship_package, stored

PLAN = "length int, first long, last long, sequence long, per_bin long, place long"


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, as rows of ``PLAN``.

    Pieces of ``length`` with ranks ``first`` to ``last`` (exclusive) fill bins
    from ``sequence`` on, ``per_bin`` side by side in each, from offset
    ``place`` on. Lengths above a third of the capacity are matched first, each
    time the longest with the longest that fits beside it. Shorter lengths then
    go, longest first, into the tightest gap that takes them.
    """
    left, taken, rows = dict(counts), dict.fromkeys(counts, 0), []
    gaps: list[tuple[int, int, int]] = []  # (gap, first bin, bins), sorted
    bins = 0

    def put(length: int, n: int, bin_: int, per_bin: int, place: int) -> None:
        rows.append((length, taken[length], taken[length] + n, bin_, per_bin, place))
        taken[length] += n
        left[length] -= n

    large = sorted(length for length in counts if length * 3 > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and (not left[large[at]] or large[at] == length and left[length] < 2):
            at -= 1
        if at < 0:
            n, used = left[length], length
            put(length, n, bins, 1, 0)
        elif large[at] == length:
            n, used = left[length] // 2, 2 * length
            put(length, 2 * n, bins, 2, 0)
        else:
            other = large[at]
            n, used = min(left[length], left[other]), length + other
            put(length, n, bins, 1, 0)
            put(other, n, bins, 1, length)
        if used < capacity:
            insort(gaps, (capacity - used, bins, n))
        bins += n

    for length in sorted((k for k in counts if k * 3 <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, (length, -1, -1))
            if at < len(gaps):
                gap, first, n = gaps.pop(at)
            else:
                gap, first, n = capacity, bins, -(-left[length] // (capacity // length))
                bins += n
            per_bin = min(gap // length, left[length])
            full = min(n, left[length] // per_bin)
            put(length, full * per_bin, first, per_bin, capacity - gap)
            if gap > per_bin * length:
                insort(gaps, (gap - per_bin * length, first, full))
            if full < n:
                insort(gaps, (gap, first + full, n - full))
    return rows


def token_pieces(docs: DataFrame, vocabulary: dict, end_id: int, capacity: int) -> DataFrame:
    """Every document's pieces, and each one's rank among equal lengths of its task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.uint32).tobytes()
        for batch in batches:
            for first, last, ids, bounds in tokens.token_blocks(batch.column(1), vocabulary):
                total = np.diff(bounds) + 1
                pieces = -(-total // capacity)
                head = total - (pieces - 1) * capacity
                row = np.repeat(np.arange(last - first), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, head[row])
                a = bounds[row] + start
                b = np.minimum(a + length, bounds[row + 1])
                raw = ids.astype("<u4").tobytes()
                crc = [zlib.crc32(end, c) if last_one else c for c, last_one in zip(
                    (zlib.crc32(raw[4 * x:4 * y]) for x, y in zip(a.tolist(), b.tolist())),
                    (piece == pieces[row] - 1).tolist())]
                order = np.argsort(length, kind="stable")
                ranked = length[order]
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) - np.searchsorted(ranked, ranked) + seen[ranked]
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array(piece.astype(np.int32)),
                     pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                     pa.array(np.full(len(row), part, np.int32)), pa.array(nth)],
                    ["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Sequences of at most ``capacity`` tokens that hold all documents.

    ``docs`` needs ``doc_id`` (long) and ``text``; ``tokenizer`` is the path of
    a byte-level BPE vocabulary in the ``tokenizers`` JSON format. Each document
    ends with ``end_id``. Documents longer than ``capacity`` are cut into pieces
    of that length, of which only the first may be shorter.

    Output, one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of
    the document before it), ``length``, ``ids_crc32`` of its ids as unsigned
    little-endian 32-bit numbers, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is one piece that holds the end id. Repeated rows are
    packed repeatedly, and null doc_ids stay null. An empty table gives none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = tokens.read_vocabulary(spark, tokenizer)
    pieces = stored(token_pieces(docs, vocabulary, end_id, capacity), "pieces")
    counts = stored(pieces.groupBy("length", "part").count(), "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("count")).collect()  # at most ``capacity`` rows
    plan = spark.createDataFrame(plan_bins({int(k): n for k, n in totals}, capacity), PLAN)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(offsets, ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    rank = F.col("rank") - F.col("first")
    return (ranked.join(F.broadcast(plan), (ranked["length"] == plan["length"])
                        & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))
            .select("doc_id", "piece", "start", ranked["length"], "ids_crc32",
                    (F.col("sequence") + F.floor(rank / F.col("per_bin"))).alias("sequence_id"),
                    (F.col("place") + rank % F.col("per_bin") * ranked["length"]).alias("offset")))
