"""Sync runs between a local dataset folder and a remote store.

Each run lists both roots, plans with manifest joins, checkpoints the plan so
a retried task never sees a different plan, performs the transfers on
executors, appends one status row per file to the transfer log and returns
those rows. Running an upload or download twice plans nothing the second time.
"""

from __future__ import annotations

import logging
import posixpath
import time

from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.operators import filesets as fsets
from ringside.operators import transfer as tr
from ringside.schema import TRANSFER_LOG
from ringside.session import filesystem_for


def remote_folder(remote_root: str, prefix: str = "") -> str:
    """The remote location of the dataset: the root plus an optional key prefix."""
    p = fsets.trim_slashes(prefix)
    return posixpath.join(remote_root.rstrip("/"), p) if p else remote_root


LOG = logging.getLogger(__name__)


def _new_run_id() -> int:
    return int(time.time() * 1000)


def _record(spark: SparkSession, results: DataFrame, run_id: int, action: str,
            log_path: str | None) -> DataFrame:
    # The checkpoint runs the transfers exactly once; the log and the caller
    # then read the same stored rows.
    rows = tr.with_run(results, run_id, action).checkpoint(eager=True)
    if log_path is not None:
        rows.write.mode("append").parquet(log_path)
    for r in summary(rows).collect():
        LOG.info("%s run %s: %s succeeded, %s skipped, %s failed, %.1f MiB", action, run_id,
                 r["n_success"], r["n_skip"], r["n_error"], r["total_mib"])
    return rows


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(TRANSFER_LOG).parquet(log_path)


def _planned_deletes(spark: SparkSession, log_path: str) -> DataFrame | None:
    """Run, root and key of every planned delete, or None if none was ever logged here."""
    fs, path = filesystem_for(_plan_path(log_path))
    if fs.get_file_info(path).type == FileType.NotFound:
        return None
    return spark.read.schema("run_id long, root string, key string").parquet(_plan_path(log_path))


def _plan_path(log_path: str) -> str:
    # Readers of the log skip folders whose name starts with an underscore.
    return posixpath.join(log_path, "_planned", "deletes")


def _manifests(spark: SparkSession, local_root: str, remote_dir: str):
    local = fsets.normalize_local(tr.list_manifest(spark, local_root))
    remote = fsets.normalize_listing(tr.list_manifest(spark, remote_dir))
    return local, remote


def _not_copied(plan: DataFrame) -> DataFrame:
    """Status rows of planned keys that are skipped or refused."""
    return plan.where(F.col("action") != "copy").select(
        "key", F.col("action").alias("status"), F.lit(None).cast("long").alias("size_bytes"),
        F.when(F.col("action") == "error", F.lit("key escapes the root")).alias("error"))


def sync_upload(spark: SparkSession, local_root: str, remote_root: str, prefix: str,
                log_path: str, run_id: int | None = None) -> DataFrame:
    """Upload local files the remote lacks, documentation excluded."""
    remote_dir = remote_folder(remote_root, prefix)
    local, remote = _manifests(spark, local_root, remote_dir)
    plan = fsets.plan_upload(local, remote).checkpoint(eager=True)
    results = tr.copy_files(plan, local_root, remote_dir)
    return _record(spark, results, run_id or _new_run_id(), "upload", log_path)


def sync_download(spark: SparkSession, remote_root: str, prefix: str, local_root: str,
                  log_path: str, run_id: int | None = None) -> DataFrame:
    """Download remote files missing locally; keys escaping the root are errors."""
    remote_dir = remote_folder(remote_root, prefix)
    local, remote = _manifests(spark, local_root, remote_dir)
    plan = fsets.plan_download(remote, local).checkpoint(eager=True)
    copied = tr.copy_files(plan.where(F.col("action") == "copy"), remote_dir, local_root)
    return _record(spark, copied.unionByName(_not_copied(plan)), run_id or _new_run_id(), "download",
                   log_path)


def mirror(spark: SparkSession, local_root: str, remote_root: str, prefix: str, log_path: str,
           run_id: int | None = None) -> DataFrame:
    """Bring both roots level in one run; returns counts and transferred MiB per direction.

    Both directions are planned before the first file is copied, so nothing that arrives
    on one side is sent back. Every planned file has one status row in the log, under one
    run id; a file that fails is an error there and stops no other. Content that differs
    under the same key is left alone.
    """
    remote_dir, run_id = remote_folder(remote_root, prefix), run_id or _new_run_id()
    plan = fsets.plan_mirror(tr.list_manifest(spark, local_root),
                             tr.list_manifest(spark, remote_dir)).checkpoint(eager=True)
    done = []
    for direction, source, target in (("upload", local_root, remote_dir), ("download", remote_dir, local_root)):
        mine = plan.where(F.col("direction") == direction)
        results = tr.copy_files(mine.where("action = 'copy'"), source, target).unionByName(_not_copied(mine))
        done.append(_record(spark, results, run_id, direction, log_path))
    return fsets.mirror_summary(
        done[0].unionByName(done[1]).select(F.col("action").alias("direction"), F.col("status").alias("action"),
                                            "size_bytes"), done="success")


def delete_remote_folder(spark: SparkSession, remote_root: str, path: str, confirm: bool,
                         log_path: str | None = None, run_id: int | None = None) -> DataFrame:
    """Preview, or with ``confirm`` delete, the remote keys at or under ``path``.

    A confirmed delete runs at once and returns one status row per key. With a log,
    the planned keys are stored before the first one goes, so that an interrupted
    run can be resumed with exactly those.
    """
    remote = fsets.normalize_listing(tr.list_manifest(spark, remote_root))
    plan = fsets.plan_delete(remote, path)
    if not confirm:
        return plan
    plan = plan.checkpoint(eager=True)
    if log_path is None:
        results = tr.delete_files(plan, remote_root, confirm=True)
        return _record(spark, results, run_id or _new_run_id(), "delete", None).select(*results.columns)
    run_id = run_id or _new_run_id()
    (plan.select(F.lit(run_id).cast("long").alias("run_id"), F.lit(remote_root).alias("root"), "key")
     .write.mode("append").parquet(_plan_path(log_path)))
    results = tr.delete_files(plan, remote_root, confirm=True)
    return _record(spark, results, run_id, "delete", log_path)


def resume_interrupted_sync(spark: SparkSession, log_path: str, local_root: str,
                            remote_root: str, prefix: str = "",
                            delete_path: str | None = None) -> DataFrame:
    """Finish the latest run: only its planned keys without success or skip rows.

    New result rows are appended under the same run id. A delete goes on with the keys
    and the root stored when it began, whatever root and prefix are given now.
    For a log without stored keys ``delete_path`` must name the folder again; without
    it an interrupted delete is an error rather than a guess.
    """
    remote_dir = remote_folder(remote_root, prefix)
    log = read_log(spark, log_path)
    latest, action = log.agg(F.max("run_id"), F.max_by("action", "run_id")).first()
    planned = _planned_deletes(spark, log_path)
    if planned is not None:
        last_delete, root = planned.agg(F.max("run_id"), F.max_by("root", "run_id")).first()
        if last_delete is not None and (latest is None or last_delete >= latest):
            mine = F.col("run_id") == last_delete
            finished = log.where(mine & F.col("status").isin("success", "skip")).select("key")
            todo = planned.where(mine).join(finished, "key", "left_anti").checkpoint(eager=True)
            results = tr.delete_files(todo, root, confirm=True)
            return _record(spark, results, last_delete, "delete", log_path)
    if action == "delete" and delete_path is None:
        raise ValueError("the latest run is a delete; pass the delete_path it was for")
    local, remote = _manifests(spark, local_root, remote_dir)
    todo = fsets.resume_plan(log, local, remote, delete_path or "models").checkpoint(eager=True)
    head = todo.select("run_id", "action").limit(1).collect()
    if not head:
        return read_log(spark, log_path).limit(0)
    run_id, action = head[0]["run_id"], head[0]["action"]
    if action == "upload":
        results = tr.copy_files(todo, local_root, remote_dir)
    elif action == "download":
        results = tr.copy_files(todo, remote_dir, local_root)
    else:
        results = tr.delete_files(todo, remote_dir, confirm=True)
    return _record(spark, results, run_id, action, log_path)


def summary(results: DataFrame) -> DataFrame:
    """Counts and transferred size of result rows, per run."""
    return fsets.transfer_summary(results)
