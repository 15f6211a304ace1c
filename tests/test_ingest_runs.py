"""Stored ingest runs: clean tables, quarantines, idempotent re-runs."""

from datetime import datetime

from pyspark.sql import functions as F

from ringside.plans import ingest_runs as ir
from ringside.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_fight_ingest_writes_both_tables_and_reruns_identically(spark, data_dir, tmp_path):
    raw = read_table(spark, data_dir, "fights")
    clean = ir.ingest_fights(spark, raw, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "fights_quarantine"))
    assert clean.count() + quarantine.count() == raw.count()
    assert quarantine.where(F.col("reject_reason").isNull()).count() == 0
    assert clean.select("fight_id").distinct().count() == clean.count()
    first = _rows(clean)
    again = ir.ingest_fights(spark, raw, str(tmp_path))
    assert _rows(again) == first


def test_round_ingest_accounts_for_every_row(spark, data_dir, tmp_path):
    raw = read_table(spark, data_dir, "rounds")
    fights = ir.ingest_fights(spark, read_table(spark, data_dir, "fights"), str(tmp_path))
    clean = ir.ingest_rounds(spark, raw, fights, str(tmp_path))
    quarantine = spark.read.parquet(str(tmp_path / "rounds_quarantine"))
    reasons = {r[0] for r in quarantine.select("reject_reason").distinct().collect()}
    assert reasons <= {"orphan_fight", "not_in_fight", "bad_round"}
    kept_raw = raw.count() - quarantine.count()
    assert clean.count() <= kept_raw
    assert clean.groupBy("fight_id", "fighter_id", "round_number").count().where("count > 1").count() == 0


def test_profile_upsert_keeps_newest_and_reruns_change_nothing(spark, tmp_path):
    schema = ("fighter_id string, name string, height_in double, weight_lbs double, "
              "reach_in double, stance string, dob date, scraped_at timestamp_ntz")
    # Made-up scrapes: a newer one for "a", an older one for "a" arriving later, a new id "b".
    first = spark.createDataFrame(
        [("a", "Ann", 70.0, 155.0, None, "orthodox", None, datetime(2020, 1, 1))], schema)
    second = spark.createDataFrame(
        [("a", "Ann", 70.0, 0.0, 72.0, " Southpaw", None, datetime(2019, 1, 1)),
         ("b", "Bo ", 68.0, 135.0, 70.0, "ORTHODOX", None, datetime(2019, 6, 1))], schema)
    path = str(tmp_path / "dim")
    ir.upsert_profiles(spark, first, path)
    dim = {r["fighter_id"]: r for r in ir.upsert_profiles(spark, second, path).collect()}
    assert dim["a"]["weight_lbs"] == 155.0 and dim["a"]["reach_in"] is None
    assert dim["b"]["stance"] == "Orthodox" and dim["b"]["name"] == "Bo"
    before = _rows(spark.read.parquet(path))
    after = _rows(ir.upsert_profiles(spark, second, path))
    assert after == before
