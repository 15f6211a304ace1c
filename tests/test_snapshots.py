"""Snapshot table: invariants, agreement with the flat queries, and refresh."""
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ringside import jobs
from ringside.plans.fightdata import FightData
from ringside.operators import ingest


def _plain(v):
    if hasattr(v, "asDict"):
        return tuple(_plain(x) for x in v)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and v != v:
        return "nan"
    return v


@pytest.fixture(scope="module")
def built(spark, data_dir):
    return jobs.build_snapshot_table(spark, data_dir)


def test_history_invariants(spark, data_dir, built):
    placeholder = {r["fighter_id"] for r in
                   ingest.placeholder_ids(FightData(spark, data_dir).profiles).collect()}
    rows = built.select("fight_id", "fight_date", "fighter1_id", "fighter2_id", "prior_cnt_f1",
                        "prior_cnt_f2", "prior_f1", "prior_f2").collect()
    for r in rows:
        for k, me in ((1, r["fighter1_id"]), (2, r["fighter2_id"])):
            prior = r[f"prior_f{k}"]
            if me in placeholder:
                assert prior == []
                continue
            assert len(prior) == r[f"prior_cnt_f{k}"]
            keys = [(p["fight_date"], p["fight_id"]) for p in prior]
            assert keys == sorted(keys)
            assert all(p["fight_date"] < r["fight_date"] for p in prior)
            for p in prior:
                rounds = [(x["round_number"], x["fighter_id"]) for x in p["rounds"]]
                assert rounds == sorted(rounds)
                assert {x["fighter_id"] for x in p["rounds"]} <= {me, p["opponent_id"]}


def test_history_agrees_with_prior_history(spark, data_dir, built):
    fields = ["fight_id", "fight_date", "opponent_id", "result", "method"]
    flat = {(r["fight_id"], r["fighter_id"]): [tuple(p[f] for f in fields) for p in r["prior"]]
            for r in jobs.prior_history(spark, data_dir).collect()}
    for r in built.select("fight_id", "fighter1_id", "fighter2_id", "prior_f1",
                          "prior_f2").collect():
        for k, me in ((1, r["fighter1_id"]), (2, r["fighter2_id"])):
            got = [tuple(p[f] for f in fields) for p in r[f"prior_f{k}"]]
            assert got == flat[(r["fight_id"], me)]


def test_records_agree_with_prior_record(spark, data_dir, built):
    rec = jobs.prior_record(spark, data_dir)
    f1 = (built.select("fight_id", F.col("fighter1_id").alias("fighter_id"),
                       F.col("prior_cnt_f1").alias("n"), F.col("f1_win").alias("w"),
                       F.col("f1_loss").alias("l"))
          .join(rec, ["fight_id", "fighter_id"]))
    bad = f1.where((F.col("n") != F.col("prior_cnt")) | (F.col("w") != F.col("win"))
                   | (F.col("l") != F.col("loss")))
    assert f1.count() == built.count() and bad.count() == 0


def _bytes(folder):
    return sum(f.stat().st_size for f in Path(folder).rglob("*") if f.is_file())
