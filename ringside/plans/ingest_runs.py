"""Ingest runs that store their results: clean tables and quarantines.

Each run tags every input row once, stores the tagged rows in the checkpoint
folder, and writes the kept rows and the rejected rows (with their reason)
from that stored copy, so both tables come from one evaluation. Tables are
written in overwrite mode: running again on the same input yields the same
tables.
"""

from __future__ import annotations

import os

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import ingest as ig
from ringside.schema import RAW_FIGHTS, RAW_ROUNDS
from ringside.session import filesystem_for
from ringside.sources import snapshots as sn


def _store(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def ingest_fights(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    """Write ``out_dir/fights`` (one current row per fight) and ``out_dir/fights_quarantine``.

    ``raw`` is read with the all-text schema; returns the stored clean table.
    """
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_FIGHTS.fields])
    tagged = ig.tag_fight_rejects(raw).checkpoint(eager=True)
    _store(tagged.where(F.col("reject_reason").isNotNull()),
           os.path.join(out_dir, "fights_quarantine"))
    return _store(tagged.where(F.col("reject_reason").isNull())
                  .select(*ig.CONFORMED_FIGHT_COLUMNS), os.path.join(out_dir, "fights"))


def ingest_rounds(spark: SparkSession, raw: DataFrame, fights: DataFrame,
                  out_dir: str) -> DataFrame:
    """Write ``out_dir/rounds`` (latest scrape per fighter round) and ``out_dir/rounds_quarantine``.

    ``fights`` are clean fights; returns the stored clean table.
    """
    raw = raw.select(*[F.col(f.name).cast(f.dataType) for f in RAW_ROUNDS.fields])
    tagged = ig.tag_round_rejects(raw, fights).checkpoint(eager=True)
    _store(tagged.where(F.col("reject_reason").isNotNull()),
           os.path.join(out_dir, "rounds_quarantine"))
    kept = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return _store(ig.latest_rounds(kept), os.path.join(out_dir, "rounds"))


def upsert_profiles(spark: SparkSession, scrapes: DataFrame, path: str) -> DataFrame:
    """Merge profile scrapes into the fighter dimension stored at ``path``.

    New ids are inserted and ids with a later scrape updated; an older scrape
    never overwrites a newer one, so re-running with the same input changes
    nothing. The merged table is stored in the checkpoint folder before it
    replaces the old one, since the old one is among its inputs.
    """
    fs, inner = filesystem_for(path)
    exists = fs.get_file_info(inner).type != pafs.FileType.NotFound
    current = spark.read.parquet(path) if exists else None
    merged = ig.merge_profiles(current, scrapes).checkpoint(eager=True)
    return _store(merged, path)


def load_snapshot_docs(spark: SparkSession, docs: DataFrame, out_dir: str) -> DataFrame:
    """Write valid documents to ``out_dir/snapshots`` and the others to ``out_dir/snapshot_docs_quarantine``.

    Returns the stored snapshot table.
    """
    parsed = sn.parse_documents(docs).checkpoint(eager=True)
    _store(sn.invalid_documents(parsed), os.path.join(out_dir, "snapshot_docs_quarantine"))
    return _store(sn.typed_snapshots(parsed), os.path.join(out_dir, "snapshots"))
