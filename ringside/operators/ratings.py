"""Sequential Elo ratings of every fighter.

Elo is defined by processing fights one at a time in date order, so a fight's
ratings depend on every earlier fight reachable through shared fighters. The
placeholder opponent alone links a large share of all fights into one chain,
so the work cannot be split by fighter or by component. Instead:

* fights are range-partitioned on ``(fight_date, fight_id)`` into ordered
  chunks of bounded size (a busy date is split by fight_id, so no chunk
  grows with a hot key);
* chunks are processed in order. Each chunk's task receives only the chunk's
  fights and the current ratings of the fighters in them (a cogroup), runs
  the updates in order and returns the pre-fight ratings plus the new ratings
  of the fighters it touched;
* the rating table (one row per fighter seen so far) is a distributed
  DataFrame, merged and checkpointed after each chunk, so a lost executor
  only repeats the current chunk and no task or the driver ever holds all
  fights.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.session import scratch_path, ship_package

START = 1500.0
K_FACTOR = 32.0
CHUNK_ROWS = 500_000

RESULT_SCHEMA = "fight_id string, f1_elo_pre double, f2_elo_pre double"
_CHUNK_OUT = ("kind string, id string, r1 double, r2 double")


def fight_scores(fights: DataFrame) -> DataFrame:
    """Clean fights with ``s1``: 1 if fighter 1 won, 0 if fighter 2 won, 0.5 for a draw.

    Other fights without a winner (no contests) get a null ``s1`` and leave
    ratings unchanged.
    """
    s1 = (F.when(F.col("winner_id") == F.col("fighter1_id"), F.lit(1.0))
          .when(F.col("winner_id") == F.col("fighter2_id"), F.lit(0.0))
          .when(F.col("winner_id").isNull() & (F.col("method") == "draw"), F.lit(0.5)))
    return fights.select("fight_id", "fight_date", "fighter1_id", "fighter2_id", s1.alias("s1"))


def expected_score(r1: float, r2: float) -> float:
    """Expected score of the side rated ``r1`` against ``r2``."""
    return 1.0 / (1.0 + math.pow(10.0, (r2 - r1) / 400.0))


def _run_chunk(start: float, k: float):
    def run(key, fights: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        ratings = dict(zip(known["fighter_id"], known["rating"]))
        fights = fights.sort_values(["fight_date", "fight_id"], kind="mergesort")
        out_id, out_r1, out_r2 = [], [], []
        for fid, a, b, s1 in zip(fights["fight_id"], fights["fighter1_id"],
                                 fights["fighter2_id"], fights["s1"]):
            r1 = ratings.get(a, start)
            r2 = ratings.get(b, start)
            out_id.append(fid)
            out_r1.append(r1)
            out_r2.append(r2)
            if s1 is None or (isinstance(s1, float) and math.isnan(s1)):
                ratings.setdefault(a, r1)
                ratings.setdefault(b, r2)
                continue
            delta = k * (float(s1) - expected_score(r1, r2))
            ratings[a] = r1 + delta
            ratings[b] = r2 - delta
        touched = set(fights["fighter1_id"]) | set(fights["fighter2_id"])
        rows = pd.DataFrame({"kind": "fight", "id": out_id, "r1": out_r1, "r2": out_r2})
        final = pd.DataFrame({"kind": "rating", "id": sorted(touched)})
        final["r1"] = [ratings[i] for i in final["id"]]
        final["r2"] = float("nan")
        return pd.concat([rows, final], ignore_index=True)
    return run


def elo_ratings(fights: DataFrame, start: float = START, k: float = K_FACTOR,
                chunk_rows: int = CHUNK_ROWS, work_dir: str | None = None) -> DataFrame:
    """Both corners' ratings going into every clean fight.

    Fights are processed in order of fight_date then fight_id; fights on the
    same day see each other's updates in that order. ``work_dir`` (default: a
    new folder under the session's checkpoint folder) receives the ordered
    fights partitioned by chunk and one result folder per chunk; the returned
    DataFrame reads the results.
    """
    spark = fights.sparkSession
    ship_package(spark)
    work_dir = work_dir or scratch_path(spark, "elo")
    scored = fight_scores(fights)
    n = scored.count()
    chunks = max(1, math.ceil(n / chunk_rows))
    # Stored partitioned by chunk: each step below reads only its own chunk.
    (scored.repartitionByRange(chunks, "fight_date", "fight_id")
     .withColumn("chunk", F.spark_partition_id())
     .write.partitionBy("chunk").parquet(f"{work_dir}/ordered"))
    ordered = spark.read.parquet(f"{work_dir}/ordered")
    state = spark.createDataFrame([], "fighter_id string, rating double")
    run = _run_chunk(start, k)
    for c in range(chunks):
        part = ordered.where(F.col("chunk") == c).drop("chunk")
        ids = (part.select(F.col("fighter1_id").alias("fighter_id"))
               .unionByName(part.select(F.col("fighter2_id").alias("fighter_id"))).distinct())
        known = state.join(ids, "fighter_id", "left_semi")
        out = (part.withColumn("_g", F.lit(c)).groupBy("_g")
               .cogroup(known.withColumn("_g", F.lit(c)).groupBy("_g"))
               .applyInPandas(run, _CHUNK_OUT)
               .checkpoint(eager=True))
        (out.where(F.col("kind") == "fight")
         .select(F.col("id").alias("fight_id"), F.col("r1").alias("f1_elo_pre"),
                 F.col("r2").alias("f2_elo_pre"))
         .write.mode("overwrite").parquet(f"{work_dir}/ratings/chunk={c}"))
        touched = out.where(F.col("kind") == "rating").select(
            F.col("id").alias("fighter_id"), F.col("r1").alias("rating"))
        state = (state.join(touched.select("fighter_id"), "fighter_id", "left_anti")
                 .unionByName(touched).checkpoint(eager=True))
    return spark.read.schema(RESULT_SCHEMA).parquet(f"{work_dir}/ratings").select(
        "fight_id", "f1_elo_pre", "f2_elo_pre")


def opponent_strength(appearances: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per fighter: fights rated, mean pre-fight rating of opponents, own peak.

    ``ratings`` is the output of :func:`elo_ratings`. Each fight's two
    pre-fight ratings are turned into one row per corner in one scan, joined
    to the appearances on (fight_id, corner) and averaged per fighter with a
    grouped aggregate that combines map-side.
    """
    sides = ratings.select("fight_id", F.inline(F.array(
        F.struct(F.lit(1).alias("corner"), F.col("f1_elo_pre").alias("own"),
                 F.col("f2_elo_pre").alias("opp")),
        F.struct(F.lit(2).alias("corner"), F.col("f2_elo_pre").alias("own"),
                 F.col("f1_elo_pre").alias("opp")))))
    return (appearances.select("fight_id", "corner", "fighter_id")
            .join(sides, ["fight_id", "corner"])
            .groupBy("fighter_id").agg(
                F.count(F.lit(1)).alias("n_fights"),
                F.avg("opp").alias("mean_opponent_elo"),
                F.max("own").alias("peak_elo_pre")))
