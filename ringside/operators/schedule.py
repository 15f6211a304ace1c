"""Ratings that weigh every result by the strength of the whole schedule.

A fighter's rating depends on the opponents' ratings, theirs on their own
opponents', and so on: one linear equation per fighter,

    (2 + fights) * rating - sum of opponents' ratings = 3000 + 500 * (wins - losses)

(Colley, "Colley's Bias Free College Football Ranking Method", 2002). The order
of fights does not matter. With one row per fighter there is no matrix to hold:
Spark multiplies by it with a join over the pairs who met and a grouped sum, and
the conjugate gradient method needs one such product per step. Its steps grow with
the square root of the longest career, not with the number of fighters. The pairs are
stored by fighter, and each step sends them one number per fighter; so what a step
moves grows with the fighters, not with the fights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.session import stored

MEAN_RATING = 1500.0
RESULT_POINTS = 500.0
#: Ratings below this size are exact to this size rather than to a share of it.
SMALLEST = 1e-6
#: Up to so many fighters, a step broadcasts their numbers to the pairs; more are joined.
BROADCAST_FIGHTERS = 5_000_000


def decided_bouts(fights: DataFrame, excluded_ids: DataFrame | None = None) -> DataFrame:
    """Winner and other corner of every clean fight with a winner.

    Fights of the fighters in ``excluded_ids`` (the placeholder) are left out.
    """
    other = F.when(F.col("winner_id") == F.col("fighter1_id"), F.col("fighter2_id")).otherwise(
        F.col("fighter1_id"))
    bouts = fights.where("winner_id is not null").select("winner_id", other.alias("other_id"))
    if excluded_ids is not None:
        for corner in ("winner_id", "other_id"):
            bouts = bouts.join(excluded_ids.select(F.col("fighter_id").alias(corner)), corner, "left_anti")
    return bouts.select("winner_id", "other_id")


def _times_matrix(rows: DataFrame, meetings: DataFrame, few: bool, column: str, name: str) -> DataFrame:
    """``rows`` with the product of the equations' matrix and ``column`` as ``name``."""
    sent = rows.select(F.col("no").alias("other"), column)
    if few:
        sent = F.broadcast(sent)
    pulls = meetings.join(sent, "other").groupBy("no").agg(F.sum(F.col("n") * F.col(column)).alias("_pull"))
    return (rows.join(pulls, "no")
            .withColumn(name, F.col("weight") * F.col(column) - F.col("_pull")).drop("_pull"))


def _sums(state: DataFrame) -> tuple[float, float, float, float]:
    """Products of the step, the largest residual and the smallest rating's size."""
    u = F.col("r") / F.col("weight")
    return tuple(state.agg(F.sum(F.col("r") * u), F.sum(F.col("w") * u), F.max(F.abs("r")),
                           F.min(F.abs(F.col("x") + MEAN_RATING))).first())


def schedule_adjusted_ratings(bouts: DataFrame, accuracy: float = 1e-5) -> DataFrame:
    """Fights, wins, losses and rating of every fighter of ``decided_bouts`` rows.

    Ratings are solved to within ``accuracy`` of their own size. The matrix exceeds
    its off-diagonal row sums by 2, so no rating is off by more than half of the
    largest residual; that bound, taken from the equations themselves at the end,
    decides when to stop. Every step is stored, so a lost executor repeats one step
    at most. An empty table gives an empty result.

    Fighters are told apart by a number, which takes less room in every step than the id.
    """
    sides = F.inline(F.array(
        F.struct(F.col("winner_id").alias("fighter_id"), F.col("other_id").alias("opponent_id"),
                 F.lit(1).alias("won")),
        F.struct(F.col("other_id").alias("fighter_id"), F.col("winner_id").alias("opponent_id"),
                 F.lit(0).alias("won"))))
    pairs = stored(bouts.select(sides).groupBy("fighter_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("won").alias("wins")), "meetings")
    records = stored(pairs.groupBy("fighter_id").agg(F.sum("n").alias("n_fights"), F.sum("wins").alias("wins"))
                     .withColumns({"losses": F.col("n_fights") - F.col("wins"),
                                   "no": F.monotonically_increasing_id()}), "records")
    few = records.count() <= BROADCAST_FIGHTERS
    meetings = stored(pairs.join(records.select("fighter_id", "no"), "fighter_id")
                      .join(records.select(F.col("fighter_id").alias("opponent_id"), F.col("no").alias("other")),
                            "opponent_id").select("no", "other", "n").repartition("no"), "meetings")
    weight = 2.0 + F.col("n_fights")
    points = RESULT_POINTS * (F.col("wins") - F.col("losses"))
    # Unknowns are distances from the mean rating, so every fighter starts at 0.
    equations = records.select("no", weight.alias("weight"), points.alias("b"))
    solved = equations.withColumn("x", F.lit(0.0))
    while True:
        start = stored(_times_matrix(solved, meetings, few, "x", "ax")
                       .select("no", "weight", "x", (F.col("b") - F.col("ax")).alias("r")), "ratings")
        if _close(*start.agg(F.max(F.abs("r")), F.min(F.abs(F.col("x") + MEAN_RATING))).first(), accuracy):
            break
        solved = equations.join(_descend(start, meetings, few, accuracy), "no")
    return records.join(start, "no").select(
        "fighter_id", "n_fights", "wins", "losses", (F.col("x") + MEAN_RATING).alias("rating"))


def _close(residual: float | None, rating: float | None, accuracy: float) -> bool:
    return residual is None or residual / 2 <= max(accuracy * rating, SMALLEST)


def _descend(start: DataFrame, meetings: DataFrame, few: bool, accuracy: float) -> DataFrame:
    """``no`` and ``x`` after conjugate gradient steps from ``start``, once its own residual is small enough.

    The variant of Chronopoulos and Gear (1989) takes both products of a step at
    once, so each step is one stored table and one aggregate over it.
    """
    def with_product(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("u", F.col("r") / F.col("weight"))
        return stored(_times_matrix(rows, meetings, few, "u", "w").drop("u"), "ratings")

    state = with_product(start.withColumns({"p": F.lit(0.0), "s": F.lit(0.0)}))
    before, step = None, None
    while True:
        ru, wu, residual, rating = _sums(state)
        if _close(residual, rating, accuracy / 2):
            return state.select("no", "x")
        turn = ru / before if before else 0.0
        step = ru / (wu - turn * ru / step if before else wu)
        before = ru
        p = F.col("r") / F.col("weight") + turn * F.col("p")
        s = F.col("w") + turn * F.col("s")
        state = with_product(state.select(
            "no", "weight", (F.col("x") + step * p).alias("x"),
            (F.col("r") - step * s).alias("r"), p.alias("p"), s.alias("s")))
