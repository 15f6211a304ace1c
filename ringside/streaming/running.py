"""Running fighter records and per-fight round totals from scrape streams.

Scrapes arrive in any order and in any batches, and a key may be scraped
again later with corrected values. Both streams keep the latest scrape per key
in a streaming aggregate, so a late copy of an older scrape never undoes a newer
one, and restarting from the checkpoint resumes exactly where the stream stopped.

The keys are fine (a fight, or a fighter's round), so no fighter's state grows
with a career and no key is hot. Sums per fighter are taken when the result is
read.

Every micro-batch writes the keys that it changed to a folder of its own. The
latest scrape of a key over all folders is the current one, so a batch that is
replayed after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.functions import nan_to_null
from ringside.operators.appearances import fighter_appearances
from ringside.operators.ingest import conform_fights, fight_row_reason
from ringside.schema import RAW_FIGHTS, RAW_ROUNDS

ROUND_KEYS = ["fight_id", "fighter_id", "round_number"]
ROUND_MEASURES = ["sig_str_landed", "sig_str_attempts", "td_landed", "td_attempts", "kd",
                  "ctrl_time_s"]


def latest_scrapes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key ``latest``, a struct of the other columns from the latest scrape.

    Of different rows with the same scrape time, the one with the larger values
    counts, whatever the order of arrival.
    """
    values = [c for c in rows.columns if c not in [*keys, "scraped_at"]]
    return rows.groupBy(*keys).agg(F.max(F.struct("scraped_at", *values)).alias("latest"))


def current_scrapes(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The latest scrape per key over all batch folders of a stream."""
    rows = spark.read.parquet(out_dir).groupBy(*keys).agg(F.max("latest").alias("latest"))
    return rows.select(*keys, "latest.*")


def _follow(latest: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Process everything that has arrived, one output folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    (latest.writeStream.outputMode("update")
     .option("checkpointLocation", checkpoint)
     .foreachBatch(write)
     .trigger(availableNow=True)
     .start().awaitTermination())


def _arriving(spark: SparkSession, schema, source: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_round_totals(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every round file available under ``source``, then return current totals.

    Re-running with the same ``out_dir`` and ``checkpoint`` picks up only
    files that arrived since. Rows without a fight, fighter or round are left out.
    """
    rounds = _arriving(spark, RAW_ROUNDS, source, max_files_per_trigger)
    known = (rounds.where(F.col("fight_id").isNotNull() & F.col("fighter_id").isNotNull()
                          & F.col("round_number").isNotNull() & ~F.isnan("round_number"))
             .select(*ROUND_KEYS, "scraped_at", *[nan_to_null(F.col(m)).alias(m) for m in ROUND_MEASURES]))
    _follow(latest_scrapes(known, ROUND_KEYS), out_dir, checkpoint)
    return current_round_totals(spark, out_dir)


def current_round_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per fight and fighter: the number of rounds and the sums of their measures."""
    return (current_scrapes(spark, out_dir, ROUND_KEYS).groupBy("fight_id", "fighter_id")
            .agg(F.count(F.lit(1)).alias("n_rounds"), *[F.sum(m).alias(m) for m in ROUND_MEASURES]))


def run_fighter_records(spark: SparkSession, source: str, work_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every fight file available under ``source``, then return current records.

    Only rows passing the per-row checks of fight ingest count. ``work_dir``
    holds the latest scrapes and the checkpoint; re-running with the same folder
    picks up only new files.
    """
    fights = conform_fights(_arriving(spark, RAW_FIGHTS, source, max_files_per_trigger))
    valid = (fights.where(fight_row_reason().isNull())
             .select("fight_id", "scraped_at", "fighter1_id", "fighter2_id", "winner_id", "loser_id",
                     "fight_date", "method", "fight_format", "end_s", "weight_class"))
    _follow(latest_scrapes(valid, ["fight_id"]), f"{work_dir}/fights", f"{work_dir}/checkpoint")
    return current_fighter_records(spark, work_dir)


def current_fighter_records(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per fighter: wins, losses, other results and the date of the last fight."""
    fights = current_scrapes(spark, f"{work_dir}/fights", ["fight_id"])
    return fighter_appearances(fights).groupBy("fighter_id").agg(
        F.count_if(F.col("result") == "win").alias("wins"),
        F.count_if(F.col("result") == "loss").alias("losses"),
        F.count_if(F.col("result").isNull()).alias("n_other"),
        F.max("fight_date").alias("last_fight_date"))
