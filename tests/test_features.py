"""Matchup features and preprocessing against independent SQL statements."""

import pytest
from pyspark.sql import functions as F
from ringside.operators import features
from ringside.plans.fightdata import FightData
from ringside.schema import STATS


def test_swapping_corners_negates_differentials(spark, sf_small):
    from pyspark.sql import functions as F
    from ringside.plans.fightdata import FightData
    d = FightData(spark, sf_small)
    swapped = FightData(spark, sf_small)
    swapped.__dict__["raw_fights"] = d.raw_fights.select(
        *[F.col("fighter2_id").alias("fighter1_id") if c == "fighter1_id"
          else F.col("fighter1_id").alias("fighter2_id") if c == "fighter2_id"
          else F.col(c) for c in d.raw_fights.columns])
    a = {r["fight_id"]: r for r in features.stat_differentials(d.frame).collect()}
    b = {r["fight_id"]: r for r in features.stat_differentials(swapped.frame).collect()}
    assert a.keys() == b.keys()
    for k, row in a.items():
        for c in row.asDict():
            if c != "fight_id" and row[c] is not None:
                assert b[k][c] == pytest.approx(-row[c], abs=1e-9)


def test_matchup_features_know_nothing_of_the_day_or_later(spark, sf_small):
    """Made-up change: from one fight day on, every result turned round and every round rewritten."""
    d, changed = FightData(spark, sf_small), FightData(spark, sf_small)
    dates = sorted(r["fight_date"] for r in d.fights.select("fight_date").collect())
    day = dates[len(dates) * 3 // 4]
    late = F.trim("fight_date") >= str(day)
    changed.raw_fights = d.raw_fights.withColumns({
        "winner_id": F.when(late, F.col("loser_id")).otherwise(F.col("winner_id")),
        "loser_id": F.when(late, F.col("winner_id")).otherwise(F.col("loser_id")),
        "end_time": F.when(late, "0:01").otherwise(F.col("end_time"))})
    later = d.fights.where(F.col("fight_date") >= day).select("fight_id", F.lit(True).alias("later"))
    changed.raw_rounds = d.raw_rounds.join(later, "fight_id", "left").withColumns(
        {s: F.when(F.col("later"), 99.0).otherwise(F.col(s)) for s in STATS}).select(d.raw_rounds.columns)

    def known(data):
        rows = data.matchups.where(F.col("fight_date") <= day).drop("label").collect()
        return {r["fight_id"]: tuple(r) for r in rows}

    before, after = known(d), known(changed)
    assert before == after and any(r[1] == day for r in before.values())
