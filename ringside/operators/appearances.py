"""Per-fighter views of clean fights and per-fight statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.schema import OPP_STATS, STATS

APPEARANCE_COLUMNS = ["fight_id", "corner", "fighter_id", "opponent_id",
                      "fight_date", "result", "method", "fight_format", "end_s",
                      "weight_class"]


def fighter_appearances(fights: DataFrame) -> DataFrame:
    """Two rows per clean fight, one per corner, with opponent and result.

    Both rows come from one scan through ``inline`` of a two-element array,
    so the fight's partitioning carries over.
    """
    def side(corner: int, me: str, other: str):
        return F.struct(
            F.lit(corner).alias("corner"),
            F.col(me).alias("fighter_id"),
            F.col(other).alias("opponent_id"),
            F.when(F.col("winner_id") == F.col(me), F.lit("win"))
            .when(F.col("loser_id") == F.col(me), F.lit("loss")).alias("result"))

    return (fights
            .select("fight_id", "fight_date", "method", "fight_format", "end_s",
                    "weight_class",
                    F.inline(F.array(side(1, "fighter1_id", "fighter2_id"),
                                     side(2, "fighter2_id", "fighter1_id"))))
            .select(*APPEARANCE_COLUMNS))


def fight_totals(rounds: DataFrame) -> DataFrame:
    """Sum each fighter's rounds per fight; keep the last round and the count.

    ``rounds`` are clean rounds. Sums skip nulls and are null when every value
    is null, which is Spark's ``sum``.
    """
    return (rounds.groupBy("fight_id", "fighter_id")
            .agg(F.max("round_number").alias("last_round"),
                 F.count(F.lit(1)).alias("n_rounds"),
                 *[F.sum(s).alias(s) for s in STATS]))


def attach_fight_stats(appearances: DataFrame, totals: DataFrame,
                       round_seconds: int = 300) -> DataFrame:
    """Each appearance with its own fight totals and the opponent's as ``opp_*``.

    The totals of a fight's (at most two) fighters are folded into one row per
    fight first, so the appearances meet them in a single join on fight_id
    rather than in two joins on different keys, each with its own shuffle.
    Each measure becomes two columns, the value of the smaller and of the
    larger fighter hash, through separate ``min_by``/``max_by`` aggregates: a
    measure no query uses is pruned all the way down to the rounds scan. The two
    fighters of a fight are told apart by a 64-bit hash of their ids: aggregates
    over numbers alone hash, where text would make Spark sort.
    """
    cols = ["last_round", "n_rounds", *STATS]
    per_fight = totals.withColumn("_who", F.xxhash64("fighter_id")).groupBy("fight_id").agg(
        F.min("_who").alias("_lo"), F.max("_who").alias("_hi"),
        *[F.min_by(c, "_who").alias(f"_lo_{c}") for c in cols],
        *[F.max_by(c, "_who").alias(f"_hi_{c}") for c in cols])
    joined = appearances.join(per_fight, "fight_id", "left")

    def value(c: str, who: str):
        return (F.when(F.xxhash64(who) == F.col("_lo"), F.col(f"_lo_{c}"))
                .when(F.xxhash64(who) == F.col("_hi"), F.col(f"_hi_{c}")))

    last_round = value("last_round", "fighter_id")
    return joined.select(
        *APPEARANCE_COLUMNS,
        last_round.alias("last_round"),
        value("n_rounds", "fighter_id").alias("n_rounds"),
        ((last_round - 1) * round_seconds + F.col("end_s")).alias("duration_s"),
        *[value(s, "fighter_id").alias(s) for s in STATS],
        *[value(s, "opponent_id").alias(o) for s, o in zip(STATS, OPP_STATS)],
    )


def attach_profiles(fights: DataFrame, profiles: DataFrame) -> DataFrame:
    """Both corners' latest profile on each clean fight; missing profiles give nulls.

    Profiles are one row per fighter; the joins leave the broadcast decision to
    adaptive execution, which only broadcasts a side measured to be small.
    """
    cols = ["name", "height_in", "weight_lbs", "reach_in", "stance", "dob"]

    def corner(prefix: str, key: str) -> DataFrame:
        return profiles.select(F.col("fighter_id").alias(key),
                               *[F.col(c).alias(f"{prefix}_{c}") for c in cols])

    return (fights
            .join(corner("f1", "fighter1_id"), "fighter1_id", "left")
            .join(corner("f2", "fighter2_id"), "fighter2_id", "left"))


# SQL statements (DuckDB dialect) of the same results, for the tests.
def _stats_list(prefix: str, alias: str) -> str:
    return ", ".join(f"{prefix}.{s} AS {alias}{s}" for s in STATS)


APPEARANCES_CTE = """
apps AS (
  SELECT fight_id, 1 AS corner, fighter1_id AS fighter_id, fighter2_id AS opponent_id,
    fight_date,
    CASE WHEN winner_id = fighter1_id THEN 'win' WHEN loser_id = fighter1_id THEN 'loss' END AS result,
    method, fight_format, end_s, weight_class
  FROM clean
  UNION ALL
  SELECT fight_id, 2, fighter2_id, fighter1_id, fight_date,
    CASE WHEN winner_id = fighter2_id THEN 'win' WHEN loser_id = fighter2_id THEN 'loss' END,
    method, fight_format, end_s, weight_class
  FROM clean
)"""

TOTALS_CTE = """
totals AS (
  SELECT fight_id, fighter_id, max(round_number) AS last_round, count(*) AS n_rounds,
    """ + ", ".join(f"sum({s}) AS {s}" for s in STATS) + """
  FROM clean_rounds GROUP BY fight_id, fighter_id
)"""

STATS_CTE = APPEARANCES_CTE + "," + TOTALS_CTE + """,
stats AS (
  SELECT a.*, t.last_round, t.n_rounds, (t.last_round - 1) * 300 + a.end_s AS duration_s,
    """ + _stats_list("t", "") + """,
    """ + _stats_list("o", "opp_") + """
  FROM apps a
  LEFT JOIN totals t ON t.fight_id = a.fight_id AND t.fighter_id = a.fighter_id
  LEFT JOIN totals o ON o.fight_id = a.fight_id AND o.fighter_id = a.opponent_id
)"""
