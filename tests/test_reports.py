"""Reports against SQL statements; approximate ones against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from ringside import jobs
from ringside.operators import analytics, ingest, quality
from ringside.plans.fightdata import FightData
from tests.oracle import assert_same

CASES = [
    ("fighter_career_summary", analytics.FIGHTER_CAREER_SUMMARY_SQL),
    ("head_to_head", analytics.HEAD_TO_HEAD_SQL),
    ("method_mix_by_class_year", analytics.METHOD_MIX_BY_CLASS_YEAR_SQL),
    ("finish_time_profile", analytics.FINISH_TIME_PROFILE_SQL),
    ("referee_stoppage_rates", analytics.REFEREE_STOPPAGE_RATES_SQL),
    ("round_pace_profile", analytics.ROUND_PACE_PROFILE_SQL),
    ("upset_rate", analytics.UPSET_RATE_SQL),
    ("event_card_summary", analytics.EVENT_CARD_SUMMARY_SQL),
    ("label_balance_by_year", analytics.LABEL_BALANCE_BY_YEAR_SQL),
    ("top_strikers", analytics.TOP_STRIKERS_SQL),
    ("rematch_outcomes", analytics.REMATCH_OUTCOMES_SQL),
    ("stance_matchup_rates", analytics.STANCE_MATCHUP_RATES_SQL),
    ("round_leader_by_strikes", analytics.ROUND_LEADER_BY_STRIKES_SQL),
    ("title_fight_history", analytics.TITLE_FIGHT_HISTORY_SQL),
    ("attribute_edge_win_rates", analytics.ATTRIBUTE_EDGE_WIN_RATES_SQL),
    ("fight_revisions", ingest.FIGHT_REVISIONS_SQL),
    ("profile_columns", quality.PROFILE_COLUMNS_SQL),
    ("rounds_quality_report", quality.ROUNDS_QUALITY_REPORT_SQL),
    ("fights_rounds_reconciliation", quality.FIGHTS_ROUNDS_RECONCILIATION_SQL),
    ("late_arrivals_report", quality.LATE_ARRIVALS_REPORT_SQL),
    ("duplicate_scrapes_report", quality.DUPLICATE_SCRAPES_REPORT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, con, name, sql):
    assert_same(getattr(jobs, name)(spark, data_dir), con, sql, tol=1e-9)


def test_approx_distinct_opponents_within_bounds(spark, data_dir):
    d = FightData(spark, data_dir)
    exact = {r.fighter_id: r.c for r in d.appearances.groupBy("fighter_id")
             .agg(F.count_distinct("opponent_id").alias("c")).collect()}
    rows = jobs.approx_distinct_opponents(spark, data_dir).collect()
    assert len(rows) == len(exact)
    bad = 0
    for r in rows:
        e = exact[r.fighter_id]
        ok = abs(r.approx_opponents - e) <= (1 if e < 20 else 0.05 * e)
        bad += not ok
        assert r.approx_opponents <= r.n_fights
    assert bad <= 0.01 * len(rows)


def test_strike_quantiles_ranks(spark, data_dir):
    d = FightData(spark, data_dir)
    vals = {}
    for r in (d.totals.where(F.col("sig_str_landed").isNotNull())
              .join(d.fights.select("fight_id", "weight_class"), "fight_id").collect()):
        vals.setdefault(r.weight_class, []).append(r.sig_str_landed)
    for r in jobs.approx_strike_quantiles(spark, data_dir).collect():
        v = sorted(vals[r.weight_class])
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - q * len(v)) for k in ranks) <= max(0.01 * len(v), 1)


def test_stratified_sample_counts_and_repeatability(spark, data_dir):
    d = FightData(spark, data_dir)
    sizes = {r.weight_class: r.n for r in d.fights.groupBy("weight_class")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    a = jobs.stratified_fight_sample(spark, data_dir).collect()
    b = jobs.stratified_fight_sample(spark, data_dir).collect()
    assert sorted(a) == sorted(b)
    assert len({r.fight_id for r in a}) == len(a)
    got = {}
    for r in a:
        got[r.weight_class] = got.get(r.weight_class, 0) + 1
    for wc, n in sizes.items():
        assert abs(got.get(wc, 0) - 0.1 * n) <= 3 * math.sqrt(0.1 * n) + 1


def test_opponents_of_ordinary_careers_are_counted_exactly(spark):
    rows = spark.range(3000 * 80).selectExpr(
        "concat('f', id % 3000) AS fighter_id", "concat('o', id % 3000, '-', id div 6000) AS opponent_id")
    found = analytics.approx_distinct_opponents(rows)
    assert found.where("n_fights = 80 AND approx_opponents = 40").count() == 3000
