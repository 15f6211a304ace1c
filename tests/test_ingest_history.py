"""Ingest and point-in-time measures against independent SQL statements."""

import pytest

from ringside import jobs
from ringside.operators import appearances, history, ingest
from tests.oracle import assert_same

CASES = [
    ("conform_fights", ingest.CONFORM_FIGHTS_SQL),
    ("clean_fights", ingest.CLEAN_FIGHTS_SQL),
    ("ingest_fights", ingest.INGEST_FIGHTS_SQL),
    ("ingest_rounds", ingest.INGEST_ROUNDS_SQL),
    ("upsert_fighter_profiles", ingest.UPSERT_FIGHTER_PROFILES_SQL),
    ("prior_record", history.PRIOR_RECORD_SQL),
    ("striking_rates", history.STRIKING_RATES_SQL),
    ("grappling_rates", history.GRAPPLING_RATES_SQL),
    ("recent_form", history.RECENT_FORM_SQL),
    ("layoff_days", history.LAYOFF_DAYS_SQL),
    ("strength_of_schedule", history.STRENGTH_OF_SCHEDULE_SQL),
    ("win_streaks", history.WIN_STREAKS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, con, name, sql):
    assert_same(getattr(jobs, name)(spark, data_dir), con, sql)


def test_appearance_stats_sql(spark, data_dir, con):
    df = jobs.attach_fight_stats(spark, data_dir)
    sql = ("WITH" + ingest.CLEAN_ROUNDS_CTE + "," + appearances.STATS_CTE
           + "\nSELECT fight_id, corner, fighter_id, opponent_id, last_round, duration_s, "
           + ", ".join(appearances.STATS) + ", "
           + ", ".join(f"opp_{s}" for s in appearances.STATS) + " FROM stats")
    assert_same(df, con, sql)


def test_long_histories_are_listed_after_the_last_shuffle(spark):
    # Made-up career: 200 fights on 100 days.
    fights = spark.range(200).selectExpr(
        "format_string('x%03d', id) AS fight_id", "date_add(DATE'2000-01-01', CAST(id div 2 AS INT)) AS fight_date",
        "'a' AS fighter_id", "concat('o', id) AS opponent_id", "'win' AS result", "'KO' AS method")
    found = history.prior_history(fights)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("slice(")]
    for row in found.collect():
        assert [p.fight_id for p in row.prior] == [f"x{i:03d}" for i in range(int(row.fight_id[1:]) // 2 * 2)]
