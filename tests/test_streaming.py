"""Streaming records and round totals equal their batch results.

The raw tables are cut into files in a shuffled order and streamed in two
runs with a restart in between; the second run also receives a made-up stale
copy of a scrape that was already replaced.
"""

import os
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from ringside.operators import ingest
from ringside.schema import RAW_FIGHTS
from ringside.streaming import running
from tests.oracle import assert_same


def _write_parts(table: pa.Table, folder: str, parts: int, seed: int) -> list[str]:
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    size = -(-len(order) // parts)
    paths = []
    for i in range(parts):
        chunk = table.take(pa.array(order[i * size:(i + 1) * size], pa.int64()))
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def _stage(all_parts: list[str], source: str, names: list[str]) -> None:
    for p in all_parts:
        if os.path.basename(p) in names:
            os.link(p, os.path.join(source, os.path.basename(p)))


def _stale_copy(table: pa.Table, key_cols: list[str], change: str) -> pa.Table:
    """One row of the table with an earlier scrape time and a changed value."""
    row = table.slice(0, 1).to_pylist()[0]
    row["scraped_at"] = row["scraped_at"] - timedelta(days=3)
    row[change] = "stale" if isinstance(row[change], str) or row[change] is None else -1.0
    return pa.Table.from_pylist([row], schema=table.schema)


def test_round_totals_stream_equals_batch(spark, data_dir, con, tmp_path):
    table = pq.read_table(os.path.join(data_dir, "rounds.parquet"))
    parts_dir, source = tmp_path / "parts", tmp_path / "source"
    parts_dir.mkdir()
    source.mkdir()
    parts = _write_parts(table, str(parts_dir), 5, seed=3)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(parts, str(source), ["part-000.parquet", "part-001.parquet"])
    running.run_round_totals(spark, str(source), out, ckpt, max_files_per_trigger=1)
    _stage(parts, str(source), ["part-002.parquet", "part-003.parquet", "part-004.parquet"])
    pq.write_table(_stale_copy(table, ["fight_id"], "sig_str_landed"),
                   str(source / "part-999.parquet"))
    got = running.run_round_totals(spark, str(source), out, ckpt, max_files_per_trigger=2)
    m = running.ROUND_MEASURES
    sql = f"""
    WITH r AS (
      SELECT fight_id, fighter_id, round_number, scraped_at,
        {", ".join(ingest.sql_nan_to_null(x) + " AS " + x for x in m)}
      FROM rounds
      WHERE fight_id IS NOT NULL AND fighter_id IS NOT NULL AND round_number IS NOT NULL
    ), latest AS (
      SELECT * FROM r QUALIFY row_number() OVER (
        PARTITION BY fight_id, fighter_id, round_number ORDER BY scraped_at DESC) = 1
    )
    SELECT fight_id, fighter_id, count(*) AS n_rounds, {", ".join(f"sum({x})" for x in m)}
    FROM latest GROUP BY fight_id, fighter_id"""
    assert_same(got, con, sql)


def test_fighter_records_stream_equals_batch(spark, data_dir, con, tmp_path):
    table = pq.read_table(os.path.join(data_dir, "fights.parquet"))
    parts_dir, source = tmp_path / "parts", tmp_path / "source"
    parts_dir.mkdir()
    source.mkdir()
    parts = _write_parts(table, str(parts_dir), 4, seed=11)
    work = str(tmp_path / "work")
    _stage(parts, str(source), ["part-002.parquet", "part-000.parquet"])
    running.run_fighter_records(spark, str(source), work, max_files_per_trigger=1)
    _stage(parts, str(source), ["part-001.parquet", "part-003.parquet"])
    pq.write_table(_stale_copy(table, ["fight_id"], "referee"),
                   str(source / "part-999.parquet"))
    got = running.run_fighter_records(spark, str(source), work)
    sql = f"""
    WITH clean AS ({ingest.INGEST_FIGHTS_SQL}),
    apps AS (
      SELECT fighter1_id AS fighter_id, fight_date, coalesce(winner_id = fighter1_id, false) AS w,
             coalesce(winner_id IS DISTINCT FROM fighter1_id AND loser_id = fighter1_id, false) AS l
      FROM clean
      UNION ALL
      SELECT fighter2_id, fight_date, coalesce(winner_id = fighter2_id, false),
             coalesce(winner_id IS DISTINCT FROM fighter2_id AND loser_id = fighter2_id, false)
      FROM clean
    )
    SELECT fighter_id,
      count(*) FILTER (WHERE w) AS wins,
      count(*) FILTER (WHERE l) AS losses,
      count(*) - count(*) FILTER (WHERE w) - count(*) FILTER (WHERE l) AS n_other,
      max(fight_date) AS last_fight_date
    FROM apps GROUP BY fighter_id"""
    assert_same(got, con, sql)


def test_fighter_records_late_overturn(spark, tmp_path):
    """A result overturned to no contest moves a win to other; an older copy does not undo it."""
    cols = [f.name for f in RAW_FIGHTS.fields]
    base = dict(fight_id="f1", event_id="e1", fight_date="2020-05-01", fight_link="x",
                fighter1_id="a", fighter2_id="b", winner_id="a", loser_id="b", method="ko_tko",
                fight_format="3", fight_type=None, referee="r", end_time="1:00",
                weight_class="w")
    # Made-up scrapes of one fight: the result, its overturn, then a stale copy of the result.
    first = {**base, "scraped_at": datetime(2020, 5, 2)}
    overturned = {**base, "winner_id": None, "loser_id": None, "method": "nc",
                  "scraped_at": datetime(2021, 1, 1)}
    source = tmp_path / "source"
    source.mkdir()
    schema = spark.createDataFrame([], RAW_FIGHTS).toArrow().schema
    for i, rows in enumerate([[first], [overturned], [first]]):
        pq.write_table(pa.Table.from_pylist([{c: r[c] for c in cols} for r in rows], schema),
                       str(source / f"part-{i}.parquet"))
        got = {r["fighter_id"]: (r["wins"], r["losses"], r["n_other"]) for r in
               running.run_fighter_records(spark, str(source), str(tmp_path / "work")).collect()}
        want = {"a": (1, 0, 0), "b": (0, 1, 0)} if i == 0 else {"a": (0, 0, 1), "b": (0, 0, 1)}
        assert got == want
