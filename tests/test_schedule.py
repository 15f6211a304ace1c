"""Ratings over the whole schedule, and records against common opponents."""

import numpy as np
from pyspark.sql import functions as F

from ringside import jobs
from ringside.operators import appearances, ingest, opponents, schedule
from ringside.plans.fightdata import FightData
from tests.oracle import assert_same


def dense_ratings(bouts):
    """The ratings by a dense solver; ``bouts`` are (winner, other) pairs."""
    ids = sorted({f for pair in bouts for f in pair})
    at = {f: i for i, f in enumerate(ids)}
    a, b = 2.0 * np.eye(len(ids)), np.full(len(ids), 3000.0)
    for winner, other in bouts:
        i, j = at[winner], at[other]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] -= 1
        a[j, i] -= 1
        b[i] += 500
        b[j] -= 500
    return dict(zip(ids, np.linalg.solve(a, b))) if ids else {}


def check_ratings(rows, bouts):
    want = dense_ratings(bouts)
    assert {r["fighter_id"] for r in rows} == want.keys() and len(rows) == len(want)
    for r in rows:
        mine = [b for b in bouts if r["fighter_id"] in b]
        assert r["n_fights"] == len(mine) == r["wins"] + r["losses"]
        assert r["wins"] == sum(b[0] == r["fighter_id"] for b in mine)
        assert abs(r["rating"] - want[r["fighter_id"]]) <= 1e-4 * abs(want[r["fighter_id"]])


def test_ratings_solve_the_equations(spark, data_dir):
    d = FightData(spark, data_dir)
    hidden = {r[0] for r in ingest.placeholder_ids(d.profiles).collect()}
    bouts = []
    for f in d.fights.where("winner_id is not null").collect():
        pair = (f.fighter1_id, f.fighter2_id)
        if not hidden & set(pair):
            bouts.append(pair if f.winner_id == f.fighter1_id else pair[::-1])
    rows = jobs.schedule_adjusted_ratings(spark, data_dir).collect()
    check_ratings(rows, bouts)
    assert abs(np.mean([r["rating"] for r in rows]) - 1500) < 0.01


def test_ratings_of_a_hub_a_chain_and_an_island(spark):
    # Made-up fights: one fighter met by 60 others, a chain of upsets, and a pair that met three times.
    bouts = [("hub", f"a{i}") for i in range(40)] + [(f"a{i}", "hub") for i in range(40, 60)]
    bouts += [(f"c{i}", f"c{i + 1}") for i in range(30)]
    bouts += [("x", "y"), ("x", "y"), ("y", "x")]
    rows = schedule.schedule_adjusted_ratings(
        spark.createDataFrame(bouts, "winner_id string, other_id string")).collect()
    check_ratings(rows, bouts)


def test_a_step_moves_fighters_but_not_their_meetings(spark):
    # Made-up numbers: three fighters, of whom the first met both others.
    rows = spark.createDataFrame([(1, 4.0, 1.0), (2, 3.0, 2.0), (3, 3.0, 5.0)], "no long, weight double, x double")
    meetings = spark.createDataFrame([(1, 2, 1), (2, 1, 1), (1, 3, 1), (3, 1, 1)], "no long, other long, n long")
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for few in (True, False):
            product = schedule._times_matrix(rows, meetings, few, "x", "ax")
            plan = product._jdf.queryExecution().executedPlan().toString()
            assert ("hashpartitioning(other" in plan) != few
            assert {r["no"]: r["ax"] for r in product.collect()} == {1: -3.0, 2: 5.0, 3: 14.0}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def test_ratings_without_fights(spark):
    none = spark.createDataFrame([], "winner_id string, other_id string")
    assert schedule.schedule_adjusted_ratings(none).collect() == []


def test_common_opponents_match_both_careers_multiplied_out(spark, data_dir, con):
    assert_same(jobs.common_opponent_record(spark, data_dir), con, opponents.COMMON_OPPONENT_RECORD_SQL)


def _record(fights):
    found = opponents.common_opponent_record(fights, appearances.fighter_appearances(fights))
    return {r["fight_id"]: tuple(r)[1:] for r in found.collect()}


def test_swapped_corners_swap_records_and_later_results_change_nothing(spark):
    # Made-up fights: a and b both met c, c twice against a, once without a winner; d met only b.
    rows = [("1", "2020-01-01", "a", "c", "a", "c"), ("2", "2020-02-01", "c", "a", None, None),
            ("3", "2020-03-01", "b", "c", "c", "b"), ("4", "2020-03-02", "b", "d", "b", "d"),
            ("5", "2020-04-01", "a", "b", "a", "b"), ("6", "2020-04-01", "a", "c", "a", "c"),
            ("7", "2020-05-01", "b", "a", "b", "a")]
    fights = spark.createDataFrame(
        rows, "fight_id string, fight_date string, fighter1_id string, fighter2_id string, "
              "winner_id string, loser_id string").withColumns({
                  "fight_date": F.col("fight_date").cast("date"), "method": F.lit("sub"),
                  "fight_format": F.lit(3), "end_s": F.lit(60), "weight_class": F.lit("x")})
    got = _record(fights)
    assert got["5"] == (1, 1, 0, 0, 1)
    assert got["7"] == (1, 0, 1, 2, 0)
    swapped = fights.withColumns({"fighter1_id": F.col("fighter2_id"), "fighter2_id": F.col("fighter1_id")})
    assert _record(swapped) == {k: (v[0], v[3], v[4], v[1], v[2]) for k, v in got.items()}
    assert _record(fights.where("fight_id <= '5'"))["5"] == got["5"]
