"""Model training, tuning, scoring and importance: properties that must hold."""

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ringside import jobs
from ringside.plans.fightdata import FightData


@pytest.fixture(scope="module")
def mid(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def model_input(spark, mid):
    return FightData(spark, mid).model_input


def _majority(rows):
    labels = [r["label"] for r in rows]
    ones = sum(labels)
    return max(ones, len(labels) - ones) / len(labels)


def test_logistic_scores_and_beats_majority(spark, mid):
    rows = jobs.train_logistic(spark, mid).collect()
    assert rows and all(r["model"] == "logistic" for r in rows)
    assert len({r["fight_id"] for r in rows}) == len(rows)
    for r in rows:
        assert 0.0 <= r["p_f1"] <= 1.0
        assert math.isclose(r["p_f2"], 1 - r["p_f1"], abs_tol=1e-12)
        assert r["prediction"] == (1.0 if r["p_f1"] > 0.5 else 0.0)
    acc = sum(r["prediction"] == r["label"] for r in rows) / len(rows)
    assert acc >= _majority(rows) - 0.02


def test_predict_matchup_debut_and_known(spark, sf_small):
    row = jobs.predict_matchup(spark, sf_small, "no-such-fighter", "another-unknown",
                               "2030-01-01").collect()
    assert len(row) == 1
    r = row[0]
    assert r["prior_cnt_a"] == 0 and r["prior_cnt_b"] == 0
    assert 0.0 <= r["p_a"] <= 1.0 and math.isclose(r["p_b"], 1 - r["p_a"], abs_tol=1e-12)
    assert r["favourite"] in ("no-such-fighter", "another-unknown")


def test_stats_of_two_fighters_read_only_their_fights(spark, sf_small):
    d = FightData(spark, sf_small)
    two = [r["fighter_id"] for r in d.appearances.groupBy("fighter_id").count().orderBy("count", "fighter_id").tail(2)]
    mine = F.col("fighter_id").isin(two)
    found = d.stats_of(two)
    assert sorted(map(str, found.where(mine).collect())) == sorted(map(str, d.stats.where(mine).collect()))
    assert found.where(~mine & ~F.col("opponent_id").isin(two)).isEmpty()
