"""Physical-plan properties of the main feature queries."""

import re

import pytest

from ringside import jobs
from ringside.functions import whole_int


def _plan(df) -> str:
    """The text that ``df.explain("formatted")`` prints."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", ["matchup_features", "prior_record", "striking_rates",
                                  "fighter_career_summary", "stat_differentials"])
def test_no_python_and_no_cartesian(spark, sf_small, name):
    plan = _plan(getattr(jobs, name)(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plan has {node}"


def test_rounds_scan_reads_only_used_measures(spark, sf_small):
    text = _plan(jobs.matchup_features(spark, sf_small))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    rounds = [s for s in schemas if "round_number" in s]
    assert rounds, "no rounds scan found"
    for s in rounds:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert "sig_str_landed" in cols
        assert not cols & {"head_landed", "leg_attempts", "clinch_landed", "ground_attempts"}


def test_round_leaders_take_the_latest_scrape_in_one_aggregate(spark, sf_small):
    text = _plan(jobs.round_leader_by_strikes(spark, sf_small))
    assert not re.search(r"Keys \[\d+\]: \[fight_id#\d+, fighter_id#", text)


def test_matchups_scan_the_clean_fights_four_times(spark, sf_small):
    text = _plan(jobs.matchup_features(spark, sf_small))
    assert len(re.findall(r"Location: .*clean-fights", text)) <= 4


def test_recent_form_keeps_no_lists(spark, sf_small):
    assert "collect_list" not in _plan(jobs.matchup_features(spark, sf_small))


def test_fight_scans_push_filters(spark, sf_small):
    df = jobs.fight_totals(spark, sf_small)
    text = _plan(df)
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(fight_id\)", text)


def test_fight_totals_are_combined_by_hashing(spark, sf_small):
    assert "SortAggregate" not in _plan(jobs.striking_rates(spark, sf_small))


def test_category_text_is_not_shuffled(spark, sf_small):
    text = _plan(jobs.encode_categoricals(spark, sf_small))
    assert not re.search(r"hashpartitioning\(_t_", text)


@pytest.mark.parametrize("text,number", [("3", 3), ("3.0", 3), ("3d", None), ("3.5", None), ("", None)])
def test_scheduled_rounds_are_plain_numbers(spark, text, number):
    rows = spark.createDataFrame([(text,)], "x string")
    assert rows.select(whole_int(rows["x"])).first()[0] == number
