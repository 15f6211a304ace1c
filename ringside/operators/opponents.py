"""Comparing two fighters by the opponents both have met.

A fight sees only results on strictly earlier dates. Two careers are never
multiplied out: for each fight the corner with the shorter history lists its
opponents, and each of them is looked up in the other corner's record, so a
fighter with a very long history costs no more than the opponents' own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringside.operators.appearances import APPEARANCES_CTE
from ringside.operators.ingest import PLACEHOLDER_NAME, PROFILES_CTE, TAGGED_FIGHTS_CTE


def _without(rows: DataFrame, excluded_ids: DataFrame | None, *columns: str) -> DataFrame:
    if excluded_ids is not None:
        for c in columns:
            rows = rows.join(excluded_ids.select(F.col("fighter_id").alias(c)), c, "left_anti")
    return rows


def records_by_opponent(appearances: DataFrame) -> DataFrame:
    """Wins and losses of each fighter against each opponent after every day they met.

    A row holds for fights later than ``met`` and up to ``until``, the day of their
    next meeting (null: ever after).
    """
    days = appearances.groupBy("fighter_id", "opponent_id", F.col("fight_date").alias("met")).agg(
        F.count_if(F.col("result") == "win").alias("w"), F.count_if(F.col("result") == "loss").alias("l"))
    pair = Window.partitionBy("fighter_id", "opponent_id").orderBy("met")
    return days.select(
        "fighter_id", "opponent_id", "met", F.lead("met").over(pair).alias("until"),
        F.sum("w").over(pair).alias("wins"), F.sum("l").over(pair).alias("losses"))


def common_opponent_record(fights: DataFrame, appearances: DataFrame,
                           excluded_ids: DataFrame | None = None) -> DataFrame:
    """Both corners' earlier wins and losses against opponents that both had met.

    One row per fight of ``fights``; ``appearances`` are those of the same clean
    fights. Fighters in ``excluded_ids`` (the placeholder) are nobody's common
    opponent and have none themselves. Every earlier meeting counts; one without a
    winner makes its opponent a common one but adds no win or loss.
    """
    records = records_by_opponent(_without(appearances, excluded_ids, "fighter_id", "opponent_id"))
    lengths = records.groupBy("fighter_id").agg(F.count(F.lit(1)).alias("n"))
    bouts = fights.select("fight_id", "fight_date", "fighter1_id", "fighter2_id")
    for corner in ("1", "2"):
        # Fighters without any record, the excluded ones among them, drop out here.
        bouts = bouts.join(lengths.select(F.col("fighter_id").alias(f"fighter{corner}_id"),
                                          F.col("n").alias(f"n{corner}")), f"fighter{corner}_id")
    first = F.col("n1") <= F.col("n2")
    bouts = bouts.select("fight_id", "fight_date", first.alias("first"),
                         F.when(first, F.col("fighter1_id")).otherwise(F.col("fighter2_id")).alias("short_id"),
                         F.when(first, F.col("fighter2_id")).otherwise(F.col("fighter1_id")).alias("long_id"))
    in_force = (F.col("met") < F.col("fight_date")) & (F.col("until").isNull() | (F.col("fight_date") <= F.col("until")))

    def side(fighter: str, prefix: str) -> DataFrame:
        return records.select(F.col("fighter_id").alias(fighter), "opponent_id", "met", "until",
                              F.col("wins").alias(f"{prefix}_wins"), F.col("losses").alias(f"{prefix}_losses"))

    met = bouts.join(side("short_id", "short"), "short_id").where(in_force).drop("met", "until")
    shared = met.join(side("long_id", "long"), ["long_id", "opponent_id"]).where(in_force)

    def total(own: str, other: str, what: str) -> F.Column:
        return F.sum(F.when(F.col("first"), F.col(f"{own}_{what}")).otherwise(F.col(f"{other}_{what}")))

    names = ["n_common", "f1_wins", "f1_losses", "f2_wins", "f2_losses"]
    found = shared.groupBy("fight_id").agg(
        F.count(F.lit(1)).alias("n_common"),
        total("short", "long", "wins").alias("f1_wins"), total("short", "long", "losses").alias("f1_losses"),
        total("long", "short", "wins").alias("f2_wins"), total("long", "short", "losses").alias("f2_losses"))
    return fights.select("fight_id").join(found, "fight_id", "left").select(
        "fight_id", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names])


# DuckDB statement of the same result, for the tests: both careers multiplied out.
COMMON_OPPONENT_RECORD_SQL = "WITH" + TAGGED_FIGHTS_CTE + "," + APPEARANCES_CTE + "," + PROFILES_CTE + f""",
placeholder AS (SELECT fighter_id FROM profiles WHERE trim(name) = '{PLACEHOLDER_NAME}'),
earlier AS (
  SELECT a.fight_id, a.corner, p.opponent_id,
    count(*) FILTER (WHERE p.result = 'win') AS wins,
    count(*) FILTER (WHERE p.result = 'loss') AS losses
  FROM apps a JOIN apps p ON p.fighter_id = a.fighter_id AND p.fight_date < a.fight_date
  WHERE a.fighter_id NOT IN (FROM placeholder) AND p.opponent_id NOT IN (FROM placeholder)
  GROUP BY ALL
),
shared AS (
  SELECT x.fight_id, count(*) AS n_common, sum(x.wins) AS f1_wins, sum(x.losses) AS f1_losses,
    sum(y.wins) AS f2_wins, sum(y.losses) AS f2_losses
  FROM earlier x JOIN earlier y USING (fight_id, opponent_id)
  WHERE x.corner = 1 AND y.corner = 2 GROUP BY x.fight_id
)
SELECT fight_id, coalesce(n_common, 0) AS n_common, coalesce(f1_wins, 0) AS f1_wins,
  coalesce(f1_losses, 0) AS f1_losses, coalesce(f2_wins, 0) AS f2_wins, coalesce(f2_losses, 0) AS f2_losses
FROM clean LEFT JOIN shared USING (fight_id)"""
