"""Matchup features: both corners' pre-fight measures side by side.

Everything here is keyed by fight_id. Corner rows are folded into one row per
fight by a grouped pivot (one shuffle) instead of two self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.operators.history import PRIOR_MEASURES

LABEL_COLUMNS = ["fight_id", "fight_date", "label"]


def with_outcomes(fights: DataFrame) -> DataFrame:
    """``fights`` with ``label``: 1.0 when fighter 1 won, 0.0 when fighter 2 won; undecided ones dropped."""
    label = (F.when(F.col("winner_id") == F.col("fighter1_id"), F.lit(1.0))
             .when(F.col("winner_id") == F.col("fighter2_id"), F.lit(0.0)))
    return fights.withColumn("label", label).where(F.col("label").isNotNull())


def label_outcome(fights: DataFrame) -> DataFrame:
    """Decided fights with their date and label."""
    return with_outcomes(fights).select(*LABEL_COLUMNS)


def corner_measures(measures: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per fight with ``f1_*`` and ``f2_*`` copies of per-corner measures.

    ``measures`` has fight_id, corner and the named measure columns, one row per
    corner. These rows are dealt out by fight first: the two corners of a fight come
    from different tasks, so combining before that would only make the rows wider.
    """
    names = names or PRIOR_MEASURES
    return measures.repartition("fight_id").groupBy("fight_id").agg(
        *[F.max(F.when(F.col("corner") == c, F.col(m))).alias(f"f{c}_{m}") for c in (1, 2) for m in names])


def with_win_rates(df: DataFrame) -> DataFrame:
    """Add ``f1_win_rate`` and ``f2_win_rate`` from the corners' win and loss."""
    for c in ("f1", "f2"):
        decided = F.col(f"{c}_win") + F.col(f"{c}_loss")
        df = df.withColumn(f"{c}_win_rate",
                           F.when(decided > 0, F.col(f"{c}_win") / decided))
    return df


def diff(name: str) -> F.Column:
    """Corner 1 minus corner 2; null when either is null."""
    return (F.col(f"f1_{name}") - F.col(f"f2_{name}")).alias(f"diff_{name}")


def age_years(dob: str, on: str = "fight_date") -> F.Column:
    """Age in years at a date: days since birth / 365.25."""
    return F.datediff(F.col(on), F.col(dob)) / 365.25


def win_rate(corners: DataFrame) -> DataFrame:
    """Each corner's share of decided earlier fights won, and the difference."""
    w = with_win_rates(corners)
    return w.select("fight_id", "f1_win_rate", "f2_win_rate",
                    diff("win_rate").alias("win_rate_diff"))


def experience_gap(corners: DataFrame) -> DataFrame:
    """Earlier fights of each corner and their difference."""
    return corners.select(
        "fight_id",
        F.col("f1_prior_cnt").alias("prior_cnt_f1"),
        F.col("f2_prior_cnt").alias("prior_cnt_f2"),
        (F.col("f1_prior_cnt") - F.col("f2_prior_cnt")).alias("experience_gap"))


PHYSICAL = ["height_in", "weight_lbs", "reach_in", "age"]
RATE_DIFFS = ["slpm", "str_acc", "sapm", "str_def", "td_avg", "td_acc", "td_def", "sub_avg"]


def fight_frame(profiled: DataFrame, corners: DataFrame) -> DataFrame:
    """Clean fights with both corners' measures, profiles and ages.

    ``profiled`` is the output of attach_profiles, one row per clean fight.
    """
    frame = profiled.select(
        "fight_id", "fight_date", "fighter1_id", "fighter2_id", "winner_id",
        "weight_class", "fight_format", "fight_type",
        *[F.col(f"{c}_{p}") for c in ("f1", "f2")
          for p in ("height_in", "weight_lbs", "reach_in", "stance", "dob")]).join(corners, "fight_id", "left")
    frame = with_win_rates(frame)
    for c in ("f1", "f2"):
        frame = frame.withColumn(f"{c}_age", age_years(f"{c}_dob"))
    return frame


def stat_differentials(frame: DataFrame) -> DataFrame:
    """Corner 1 minus corner 2 for the eight rates and the physical values."""
    return frame.select("fight_id", *[diff(m) for m in RATE_DIFFS + PHYSICAL])


# Per-corner features of the model input, in column order.
MATCHUP_MEASURES = ["win_rate", "form_3", "form_5", *RATE_DIFFS, "prior_cnt",
                    "height_in", "reach_in", "age"]
DIFF_FEATURES = [f"diff_{m}" for m in MATCHUP_MEASURES]
CATEGORICAL_FEATURES = ["f1_stance", "f2_stance", "weight_class", "title"]


def matchup_features(frame: DataFrame) -> DataFrame:
    """Model input: one labelled row per decided fight of ``fight_frame``, no outcome fields.

    Besides the label, only pre-fight measures and fixed fight attributes enter; winner, loser,
    method, end time and the fight's own rounds never do.
    """
    cols = []
    for m in MATCHUP_MEASURES:
        cols += [F.col(f"f1_{m}"), F.col(f"f2_{m}"), diff(m)]
    return (with_outcomes(frame)
            .select("fight_id", "fight_date", "label", "weight_class", "fight_format",
                    F.coalesce(F.col("fight_type") == "title", F.lit(False)).alias("title"),
                    "f1_stance", "f2_stance", *cols))


def temporal_split(df: DataFrame, cutoff: str = "2021-01-01") -> DataFrame:
    """Tag rows before the cutoff date 'train' and the rest 'test'."""
    return df.withColumn(
        "split", F.when(F.col("fight_date") < F.to_date(F.lit(cutoff)), F.lit("train"))
        .otherwise(F.lit("test")))


# SQL statements (DuckDB dialect) of the same results, for the tests.
_CORNER_MEASURES = ["prior_cnt", "win", "loss", "win_rate", "form_3", "form_5", *RATE_DIFFS]
_PROFILE = ["name", "height_in", "weight_lbs", "reach_in", "stance", "dob"]


def _frame_cte() -> str:
    from ringside.operators.appearances import STATS_CTE
    from ringside.operators.history import MEASURES_CTE
    from ringside.operators.ingest import CLEAN_ROUNDS_CTE, PROFILES_CTE
    corner_cols = ",\n    ".join(
        f"k{c}.{m} AS f{c}_{m}" for c in (1, 2) for m in _CORNER_MEASURES)
    profile_cols = ",\n    ".join(
        f"p{c}.{m} AS f{c}_{m}" for c in (1, 2) for m in _PROFILE)
    ages = ",\n    ".join(
        f"date_diff('day', p{c}.dob, c.fight_date) / 365.25 AS f{c}_age" for c in (1, 2))
    return ("WITH" + CLEAN_ROUNDS_CTE + "," + STATS_CTE + "," + MEASURES_CTE + "," + PROFILES_CTE
            + """,
corner_rows AS (
  SELECT m.*, f.form_3, f.form_5, m.win / nullif(m.win + m.loss, 0) AS win_rate
  FROM measures m JOIN form f USING (fight_id, fighter_id)
),
frame AS (
  SELECT c.fight_id, c.fight_date, c.fighter1_id, c.fighter2_id, c.winner_id, c.weight_class,
    c.fight_format, c.fight_type,
    """ + corner_cols + """,
    """ + profile_cols + """,
    """ + ages + """
  FROM clean c
  LEFT JOIN corner_rows k1 ON k1.fight_id = c.fight_id AND k1.fighter_id = c.fighter1_id
  LEFT JOIN corner_rows k2 ON k2.fight_id = c.fight_id AND k2.fighter_id = c.fighter2_id
  LEFT JOIN profiles p1 ON p1.fighter_id = c.fighter1_id
  LEFT JOIN profiles p2 ON p2.fighter_id = c.fighter2_id
),
labelled AS (
  SELECT fight_id, fight_date,
    CASE WHEN winner_id = fighter1_id THEN 1.0 WHEN winner_id = fighter2_id THEN 0.0 END AS label
  FROM clean
  WHERE winner_id = fighter1_id OR winner_id = fighter2_id
)""")


def _d(m: str) -> str:
    return f"f1_{m} - f2_{m} AS diff_{m}"


FRAME_CTE = _frame_cte()

LABEL_OUTCOME_SQL = FRAME_CTE + "\nSELECT fight_id, fight_date, label FROM labelled"
WIN_RATE_SQL = FRAME_CTE + """
SELECT fight_id, f1_win_rate, f2_win_rate, f1_win_rate - f2_win_rate AS win_rate_diff FROM frame"""
EXPERIENCE_GAP_SQL = FRAME_CTE + """
SELECT fight_id, f1_prior_cnt AS prior_cnt_f1, f2_prior_cnt AS prior_cnt_f2,
  f1_prior_cnt - f2_prior_cnt AS experience_gap FROM frame"""
STAT_DIFFERENTIALS_SQL = FRAME_CTE + "\nSELECT fight_id, " + ", ".join(
    _d(m) for m in RATE_DIFFS + PHYSICAL) + " FROM frame"
ATTACH_PROFILES_SQL = FRAME_CTE + "\nSELECT fight_id, fighter1_id, fighter2_id, " + ", ".join(
    f"f{c}_{m}" for c in (1, 2) for m in _PROFILE) + " FROM frame"
MATCHUP_FEATURES_SQL = FRAME_CTE + """
SELECT l.fight_id, l.fight_date, l.label, f.weight_class, f.fight_format,
  coalesce(f.fight_type = 'title', false) AS title, f.f1_stance, f.f2_stance,
  """ + ",\n  ".join(f"f1_{m}, f2_{m}, {_d(m)}" for m in MATCHUP_MEASURES) + """
FROM labelled l JOIN frame f USING (fight_id)"""
TEMPORAL_SPLIT_SQL = FRAME_CTE + """
SELECT fight_id, fight_date,
  CASE WHEN fight_date < DATE '2021-01-01' THEN 'train' ELSE 'test' END AS split
FROM labelled"""
