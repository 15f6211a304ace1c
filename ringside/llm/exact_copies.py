"""Exact copies of documents, found by merging sorted runs of text digests.

Every text is reduced to its SHA-256 digest once. The digests are dealt into
runs, each of which is sorted and merged in one task. Runs are then merged in
rounds like the legs of a binomial tree: in each round ``FAN_IN`` runs exchange
rows so that each goes on with one part of the digest range, merges what it
received, and keeps one survivor per digest with the number of rows it stands
for. The copies of one very frequent text leave every run as a single row, so no
task ever gathers them.

The main path uses DataFrame functions only.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringside.session import stored

#: Runs that exchange rows in one round.
FAN_IN = 16
#: Digests for which a run is meant. There are at least FAN_IN ** 2 runs, and FAN_IN
#: times as many, with one more round, wherever they would get longer than this.
RUN_ROWS = 4_000_000


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _merge(rows: DataFrame, survivor: Callable[[str], Column]) -> DataFrame:
    """Bring each run's rows together in one task, in order, and keep one per digest."""
    keys = ["run", "digest", "bytes"]
    return (rows.repartition("run").sortWithinPartitions(*keys).groupBy(*keys)
            .agg(survivor("row").alias("row"), F.sum("size").alias("size")))


def _exchange(runs: DataFrame, level: int, count: int) -> DataFrame:
    """Deal rows anew among the runs that differ in digit ``level`` only.

    Digit ``level`` of a row's run number gives way to the same digit of its
    digest. A run then meets the matching parts of FAN_IN - 1 other runs.
    """
    unit = FAN_IN ** level
    digit = F.floor(F.col("run") / unit) % FAN_IN
    wanted = F.floor(F.pmod(F.xxhash64("digest"), F.lit(count)) / unit) % FAN_IN
    return runs.withColumn("run", (F.col("run") + (wanted - digit) * unit).cast("int"))


def exact_copies(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which row stays of every group of equal texts.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.
    Texts are equal when they are identical after lower-casing A-Z only.
    ``keep`` says whether the row with the smallest or largest doc_id stays.
    Output, one row per input row: ``doc_id``, ``keep_id`` (doc_id of the row
    that stays), ``group_size``, ``kept`` and ``text_sha256``.

    A null text counts as empty, and empty texts equal each other. Of repeated
    rows with the same doc_id exactly one has ``kept`` set. A null doc_id sorts
    below all others. An empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    survivor = F.min if keep == "smallest" else F.max
    text = lower_ascii(F.col("text"))
    digests = stored(
        docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"),
                    F.octet_length(text).alias("bytes"),
                    F.monotonically_increasing_id().alias("nth")), "digests")

    rows, rounds = digests.count(), 2
    while rows > RUN_ROWS * FAN_IN ** rounds:
        rounds += 1
    count = FAN_IN ** rounds
    runs = _merge(digests.select(
        F.pmod(F.xxhash64("nth"), F.lit(count)).cast("int").alias("run"),
        "digest", "bytes", F.struct("doc_id", "nth").alias("row"), F.lit(1).cast("long").alias("size")), survivor)
    for level in range(rounds):
        runs = _merge(_exchange(runs, level, count), survivor)
    merged = runs.select("digest", "bytes", "row", "size")

    # Rows of one frequent text meet one merged row; the join splits such a key.
    return (digests.join(merged, ["digest", "bytes"])
            .select("doc_id", F.col("row.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
                    (F.col("nth") == F.col("row.nth")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
