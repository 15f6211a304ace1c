"""Dataset file sets as manifest tables.

A manifest has one row per file: a root-relative key with '/' separators and
its size. Syncing two storage roots is planned with joins of their
manifests (an anti-join for what is missing, a left join to mark skips) and
carried out by executor tasks (see :mod:`ringside.operators.transfer`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringside.functions import is_unsafe_key, last_part, normalise_key, trim_slashes

DOC_SUFFIX = ".md"


def normalize_local(listing: DataFrame) -> DataFrame:
    """Local listing with normalised keys (already one row per key)."""
    return listing.select(normalise_key(F.col("key")).alias("key"), "size_bytes", "modified_at")


def normalize_listing(listing: DataFrame) -> DataFrame:
    """A raw object-store listing as a clean manifest.

    Keys are normalised, folder markers (keys ending in '/') dropped, and a
    key listed several times keeps its latest row (ties: larger size). The
    grouped ``max_by`` combines map-side, so a repeated listing page costs
    no more than one copy of it.
    """
    rows = (listing.select(normalise_key(F.col("key")).alias("key"), "size_bytes", "modified_at")
            .where(~F.col("key").endswith("/")))
    latest = (rows.groupBy("key")
              .agg(F.max_by(F.struct("size_bytes", "modified_at"),
                            F.struct("modified_at", "size_bytes")).alias("_r")))
    return latest.select("key", F.col("_r.size_bytes").alias("size_bytes"),
                         F.col("_r.modified_at").alias("modified_at"),
                         is_unsafe_key(F.col("key")).alias("unsafe"))


def under_folder(key: F.Column, folder: str) -> F.Column:
    """True for the folder itself or any key below it (path boundary respected)."""
    if folder == "":
        return F.lit(True)
    return (key == folder) | key.startswith(folder + "/")


def rebase_manifest(manifest: DataFrame, old: str = "raw", new: str = "archive/raw") -> DataFrame:
    """Move keys under folder ``old`` to folder ``new``; other keys are dropped."""
    old, new = trim_slashes(old), trim_slashes(new)
    key = F.col("key")
    rest = F.when(key == old, F.lit("")).otherwise(
        F.substring(key, len(old) + 2, 1 << 30) if old else key)
    if new:
        new_key = F.when(rest == "", F.lit(new)).otherwise(F.concat(F.lit(new + "/"), rest))
    else:
        new_key = rest
    return (manifest.where(under_folder(key, old))
            .select("key", new_key.alias("new_key"), "size_bytes"))


def filter_prefix(manifest: DataFrame, prefix: str = "models/") -> DataFrame:
    """Keys starting with ``prefix`` as given, as an object-store prefix listing."""
    return manifest.where(F.col("key").startswith(prefix)).select("key", "size_bytes")


def is_documentation(key: F.Column, suffix: str = DOC_SUFFIX) -> F.Column:
    """True where the last part of the key ends with ``suffix`` and is longer than it."""
    name = last_part(key)
    return name.endswith(suffix) & (F.length(name) > len(suffix))


def exclude_suffix(manifest: DataFrame, suffix: str = DOC_SUFFIX) -> DataFrame:
    """Drop keys whose last part ends with ``suffix`` and is longer than it."""
    return manifest.where(~is_documentation(F.col("key"), suffix)).select("key", "size_bytes")


def plan_upload(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Local files, documentation excluded, whose key the remote lacks."""
    return (exclude_suffix(local)
            .join(remote.select("key"), "key", "left_anti")
            .select("key", "size_bytes"))


def plan_download(remote: DataFrame, local: DataFrame) -> DataFrame:
    """Every remote key marked copy, skip (present locally) or error (escapes the root)."""
    escapes = F.exists(F.split(F.col("key"), "/"), lambda p: p == "..")
    present = local.select("key", F.lit(True).alias("_local"))
    return (remote.join(present, "key", "left")
            .select("key",
                    F.when(escapes, F.lit("error"))
                    .when(F.col("_local").isNotNull(), F.lit("skip"))
                    .otherwise(F.lit("copy")).alias("action"),
                    "size_bytes"))


def plan_mirror(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Both directions of a sync, planned from the two listings by one full outer join.

    Output: ``direction`` ('upload' or 'download'), ``key``, ``action`` (copy, skip, or
    error for a remote key that escapes the root) and the ``size_bytes`` of the side that
    is read. Keys are normalised and count once. Documentation is never uploaded.
    """
    def side(listing: DataFrame, name: str) -> DataFrame:
        return normalize_listing(listing).select("key", F.struct("size_bytes").alias(name))

    both = side(local, "_local").join(side(remote, "_remote"), "key", "full")
    missing_there, missing_here = F.col("_remote").isNull(), F.col("_local").isNull()
    escapes = F.exists(F.split(F.col("key"), "/"), lambda p: p == "..")
    up = F.when(~missing_here & ~is_documentation(F.col("key")), F.when(missing_there, "copy").otherwise("skip"))
    down = F.when(~missing_there, F.when(escapes, "error").when(missing_here, "copy").otherwise("skip"))
    sides = F.array(*[F.struct(F.lit(d).alias("direction"), a.alias("action"), F.col(f"{s}.size_bytes").alias("size_bytes"))
                      for d, a, s in (("upload", up, "_local"), ("download", down, "_remote"))])
    return both.select("key", F.inline(sides)).where("action is not null").select(
        "direction", "key", "action", "size_bytes")


def mirror_summary(rows: DataFrame, done: str = "copy") -> DataFrame:
    """Counts and MiB per direction, with a row for each even if nothing was planned.

    ``rows`` are those of :func:`plan_mirror`, or with ``done='success'`` the results of a
    run in the same columns.
    """
    def of(direction: str) -> F.Column:
        here = F.col("direction") == direction
        counts = [F.count_if(here & (F.col("action") == a)).alias(n)
                  for a, n in ((done, "n_copy"), ("skip", "n_skip"), ("error", "n_error"))]
        size = F.sum(F.when(here & (F.col("action") == done), F.col("size_bytes")))
        return F.struct(F.lit(direction).alias("direction"), *counts,
                        (F.coalesce(size, F.lit(0)) / 1048576.0).alias("total_mib"))

    return rows.agg(F.array(of("upload"), of("download")).alias("sides")).select(F.inline("sides"))


def plan_delete(manifest: DataFrame, path: str = "models") -> DataFrame:
    """Keys equal to ``path`` or under ``path/``; case-sensitive.

    Only slashes around the path are removed. A path without anything else would
    name every key and is an error.
    """
    p = path.strip("/")
    if not p:
        raise ValueError("name a folder or key to delete; an empty path would select everything")
    return manifest.where(under_folder(F.col("key"), p)).select("key", "size_bytes")


def transfer_summary(log: DataFrame) -> DataFrame:
    """Success, skip and error counts and transferred MiB per run."""
    rows = log.distinct()
    return rows.groupBy("run_id").agg(
        F.min("action").alias("action"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        F.count_if(F.col("status") == "skip").alias("n_skip"),
        F.count_if(F.col("status") == "error").alias("n_error"),
        (F.coalesce(F.sum(F.when(F.col("status") == "success", F.col("size_bytes"))), F.lit(0))
         / 1048576.0).alias("total_mib"))


def changed_content(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Keys on both sides whose sizes differ, and which side is newer."""
    lo = local.select("key", F.col("size_bytes").alias("local_size"),
                      F.col("modified_at").alias("_lm"))
    re = remote.select("key", F.col("size_bytes").alias("remote_size"),
                       F.col("modified_at").alias("_rm"))
    return (lo.join(re, "key")
            .where(F.col("local_size").isNotNull() & F.col("remote_size").isNotNull()
                   & (F.col("local_size") != F.col("remote_size")))
            .select("key", "local_size", "remote_size",
                    F.when(F.col("_lm") > F.col("_rm"), "local")
                    .when(F.col("_lm") < F.col("_rm"), "remote")
                    .otherwise("same").alias("newer_side")))


def storage_by_folder(manifest: DataFrame) -> DataFrame:
    """File counts and bytes per top folder and second-level folder, with rollups."""
    key = F.col("key")
    parts = F.split(key, "/")
    level1 = F.when(F.instr(key, "/") == 0, F.lit("(root)")).otherwise(parts[0])
    level2 = F.when(F.size(parts) < 3, F.lit("(files)")).otherwise(parts[1])
    return (manifest.select(level1.alias("level1"), level2.alias("level2"), "size_bytes")
            .rollup("level1", "level2")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").alias("total_bytes")))


def resume_plan(log: DataFrame, local: DataFrame, remote: DataFrame,
                delete_path: str = "models") -> DataFrame:
    """Planned keys of the latest run that it had not finished.

    The latest run and its action come from a one-row aggregate, which is
    broadcast to pick the matching plan without collecting anything.
    """
    rows = log.distinct().select("run_id", "action", normalise_key(F.col("key")).alias("key"),
                                 "status")
    latest = rows.agg(F.max("run_id").alias("run_id"))
    run = (rows.join(F.broadcast(latest), "run_id")
           .groupBy("run_id").agg(F.min("action").alias("action")))
    plans = (plan_upload(local, remote).select("key", F.lit("upload").alias("action"))
             .unionByName(plan_download(remote, local).where(F.col("action") == "copy")
                          .select("key", F.lit("download").alias("action")))
             .unionByName(plan_delete(remote, delete_path)
                          .select("key", F.lit("delete").alias("action"))))
    finished = (rows.join(F.broadcast(latest), "run_id")
                .where(F.col("status").isin("success", "skip")).select("key").distinct())
    return (plans.join(F.broadcast(run), "action")
            .join(finished, "key", "left_anti")
            .select("run_id", "action", "key"))


# SQL statements (DuckDB dialect) of the same results, for the tests.
def _norm_sql(col: str = "key") -> str:
    slashed = f"replace({col}, '\\', '/')"
    return f"CASE WHEN starts_with({slashed}, './') THEN substr({slashed}, 3) ELSE {slashed} END"


LISTINGS_CTE = f"""
local AS (SELECT {_norm_sql()} AS key, size_bytes, modified_at FROM local_files),
remote AS (
  SELECT key, size_bytes, modified_at,
    list_contains(string_split(key, '/'), '..') OR starts_with(key, '/') AS unsafe
  FROM (SELECT *, row_number() OVER (PARTITION BY key
                   ORDER BY modified_at DESC, size_bytes DESC NULLS LAST) AS rk
        FROM (SELECT {_norm_sql()} AS key, size_bytes, modified_at FROM remote_objects)
        WHERE NOT ends_with(key, '/'))
  WHERE rk = 1
)"""

_IS_DOC = ("(ends_with(string_split(key, '/')[-1], '.md') "
           "AND length(string_split(key, '/')[-1]) > 3)")

NORMALIZE_LISTING_SQL = "WITH" + LISTINGS_CTE + "\nSELECT key, size_bytes, modified_at, unsafe FROM remote"
REBASE_MANIFEST_SQL = "WITH" + LISTINGS_CTE + """
SELECT key, CASE WHEN key = 'raw' THEN 'archive/raw' ELSE 'archive/raw/' || substr(key, 5) END AS new_key,
  size_bytes
FROM local WHERE key = 'raw' OR starts_with(key, 'raw/')"""
FILTER_PREFIX_SQL = "WITH" + LISTINGS_CTE + \
    "\nSELECT key, size_bytes FROM remote WHERE starts_with(key, 'models/')"
EXCLUDE_SUFFIX_SQL = "WITH" + LISTINGS_CTE + \
    f"\nSELECT key, size_bytes FROM local WHERE NOT {_IS_DOC}"
SYNC_UPLOAD_SQL = "WITH" + LISTINGS_CTE + f"""
SELECT key, size_bytes FROM local
WHERE NOT {_IS_DOC} AND key NOT IN (SELECT key FROM remote)"""
SYNC_DOWNLOAD_SQL = "WITH" + LISTINGS_CTE + """
SELECT key,
  CASE WHEN list_contains(string_split(key, '/'), '..') THEN 'error'
       WHEN key IN (SELECT key FROM local) THEN 'skip' ELSE 'copy' END AS action,
  size_bytes
FROM remote"""
DELETE_REMOTE_FOLDER_SQL = "WITH" + LISTINGS_CTE + """
SELECT key, size_bytes FROM remote WHERE key = 'models' OR starts_with(key, 'models/')"""
TRANSFER_SUMMARY_SQL = """
SELECT run_id, min(action) AS action,
  count(*) FILTER (WHERE status = 'success') AS n_success,
  count(*) FILTER (WHERE status = 'skip') AS n_skip,
  count(*) FILTER (WHERE status = 'error') AS n_error,
  coalesce(sum(size_bytes) FILTER (WHERE status = 'success'), 0) / 1048576.0 AS total_mib
FROM (SELECT DISTINCT * FROM transfer_log) GROUP BY run_id"""
MIRROR_DATASET_SQL = "WITH" + LISTINGS_CTE + f""",
plan AS (
  SELECT 'upload' AS direction, size_bytes,
    CASE WHEN key IN (SELECT key FROM remote) THEN 'skip' ELSE 'copy' END AS action
  FROM (SELECT DISTINCT ON (key) * FROM local ORDER BY key, modified_at DESC, size_bytes DESC NULLS LAST)
  WHERE NOT {_IS_DOC}
  UNION ALL
  SELECT 'download', size_bytes,
    CASE WHEN list_contains(string_split(key, '/'), '..') THEN 'error'
         WHEN key IN (SELECT key FROM local) THEN 'skip' ELSE 'copy' END
  FROM remote
)
SELECT direction, count(*) FILTER (WHERE action = 'copy') AS n_copy,
  count(*) FILTER (WHERE action = 'skip') AS n_skip, count(*) FILTER (WHERE action = 'error') AS n_error,
  coalesce(sum(size_bytes) FILTER (WHERE action = 'copy'), 0) / 1048576.0 AS total_mib
FROM (VALUES ('upload'), ('download')) AS d(direction) LEFT JOIN plan USING (direction)
GROUP BY direction"""
CHANGED_CONTENT_REPORT_SQL = "WITH" + LISTINGS_CTE + """
SELECT l.key, l.size_bytes AS local_size, r.size_bytes AS remote_size,
  CASE WHEN l.modified_at > r.modified_at THEN 'local'
       WHEN l.modified_at < r.modified_at THEN 'remote' ELSE 'same' END AS newer_side
FROM local l JOIN remote r USING (key)
WHERE l.size_bytes <> r.size_bytes"""
STORAGE_BY_FOLDER_SQL = "WITH" + LISTINGS_CTE + """,
levels AS (
  SELECT CASE WHEN strpos(key, '/') = 0 THEN '(root)' ELSE split_part(key, '/', 1) END AS level1,
    CASE WHEN len(string_split(key, '/')) < 3 THEN '(files)' ELSE split_part(key, '/', 2) END AS level2,
    size_bytes
  FROM remote
)
SELECT level1, level2, count(*) AS n_files, sum(size_bytes) AS total_bytes
FROM levels GROUP BY ROLLUP (level1, level2)"""
RESUME_INTERRUPTED_SYNC_SQL = "WITH" + LISTINGS_CTE + f""",
log AS (SELECT DISTINCT run_id, action, {_norm_sql()} AS key, status FROM transfer_log),
run AS (SELECT run_id, min(action) AS action FROM log
        WHERE run_id = (SELECT max(run_id) FROM log) GROUP BY run_id),
plans AS (
  SELECT key, 'upload' AS action FROM local
    WHERE NOT {_IS_DOC} AND key NOT IN (SELECT key FROM remote)
  UNION ALL
  SELECT key, 'download' FROM remote
    WHERE NOT list_contains(string_split(key, '/'), '..') AND key NOT IN (SELECT key FROM local)
  UNION ALL
  SELECT key, 'delete' FROM remote WHERE key = 'models' OR starts_with(key, 'models/')
)
SELECT r.run_id, p.action, p.key FROM plans p JOIN run r USING (action)
WHERE p.key NOT IN (SELECT key FROM log WHERE run_id = r.run_id AND status IN ('success', 'skip'))"""
