"""File transfers carried out by executor tasks.

Plans are manifests; each task opens one filesystem handle and works through
its share of keys, streaming bytes with ``pyarrow.fs``. Every key yields one
status row (success, skip or error) so a failed file never stops the others.
Tasks may be re-run by Spark, so writes go to a temporary name that is then
moved into place, and a delete of a key that is already gone succeeds. Copies in a
local folder keep runs of zeros as holes, so sparse files take no more disk there than
their source.
"""

from __future__ import annotations

import posixpath
import uuid
from collections import deque
from collections.abc import Iterator
from functools import reduce
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.session import ship_package

RESULT_SCHEMA = "key string, status string, size_bytes long, error string"
LISTING_SCHEMA = "key string, size_bytes long, modified_at timestamp_ntz"
CHUNK = 8 << 20
#: A block of a local file; one of zeros need not be written.
ZEROS = bytes(4096)


def _filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(root)


def _escapes(key: str) -> bool:
    return key.startswith("/") or ".." in key.split("/")


def _result_batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, status, sizes, errors = (list(c) for c in zip(*rows)) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.string()), pa.array(status, pa.string()),
         pa.array(sizes, pa.int64()), pa.array(errors, pa.string())],
        names=["key", "status", "size_bytes", "error"])


def _list_dirs(root: str, most: int):
    """List each given folder and those below it; hand back what is left after ``most`` folders."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(root)
        for batch in batches:
            for start in batch.column("key").to_pylist():
                waiting, listed = deque([start]), 0
                while waiting and listed < most:
                    infos = fs.get_file_info(pafs.FileSelector(posixpath.join(base, waiting.popleft())))
                    listed += 1
                    waiting.extend(posixpath.relpath(i.path, base) for i in infos if i.type == pafs.FileType.Directory)
                    yield _listing([i for i in infos if i.type == pafs.FileType.File], base)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(waiting, pa.string()), pa.nulls(len(waiting), pa.int64()),
                     pa.nulls(len(waiting), pa.timestamp("us")), pa.array([True] * len(waiting), pa.bool_())],
                    names=["key", "size_bytes", "modified_at", "folder"])
    return run


def _listing(files: list[pafs.FileInfo], base: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([posixpath.relpath(i.path, base) for i in files], pa.string()),
         pa.array([i.size for i in files], pa.int64()),
         pa.array([i.mtime.replace(tzinfo=None) if i.mtime else None for i in files], pa.timestamp("us")),
         pa.array([False] * len(files), pa.bool_())],
        names=["key", "size_bytes", "modified_at", "folder"])


def list_manifest(spark: SparkSession, root: str, folders_per_task: int = 100) -> DataFrame:
    """Recursive listing of ``root``: files only, empty and hidden ones included.

    Executors do all the listing. A task follows its folder downwards and hands back what
    it has not reached after ``folders_per_task`` folders; these are dealt to new tasks. A
    deep or uneven tree is thus spread like a flat one.
    """
    ship_package(spark)
    found, waiting, n = [], spark.createDataFrame([("",)], "key string"), 1
    while n:
        tasks = min(n, spark.sparkContext.defaultParallelism * 4)
        # Stored, so that a folder is not listed again when its files are read.
        listed = waiting.repartition(tasks).mapInArrow(
            _list_dirs(root, folders_per_task), f"{LISTING_SCHEMA}, folder boolean").checkpoint(eager=True)
        found.append(listed.where("not folder").drop("folder"))
        waiting = listed.where("folder").select("key")
        n = waiting.count()
    return reduce(DataFrame.unionByName, found)


def _write_sparse(inp: pa.NativeFile, out: BinaryIO) -> int:
    """Copy ``inp`` to the new local file ``out``, leaving holes for blocks of zeros; returns the size."""
    size = 0
    while chunk := inp.read(CHUNK):
        for at in range(0, len(chunk), len(ZEROS)):
            block = chunk[at:at + len(ZEROS)]
            if not ZEROS.startswith(block):
                out.seek(size + at)
                out.write(block)
        size += len(chunk)
    out.truncate(size)
    return size


def _write_all(inp: pa.NativeFile, out: pa.NativeFile) -> int:
    """Copy ``inp`` to ``out``; returns the size."""
    size = 0
    while chunk := inp.read(CHUNK):
        out.write(chunk)
        size += len(chunk)
    return size


def _copy(src_root: str, dst_root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        src_fs, src_base = _filesystem(src_root)
        dst_fs, dst_base = _filesystem(dst_root)
        for batch in batches:
            rows = []
            for key in batch.column("key").to_pylist():
                if key is None or _escapes(key):
                    rows.append((key, "error", None, "key escapes the root"))
                    continue
                target = posixpath.join(dst_base, key)
                temp = f"{target}.part-{uuid.uuid4().hex}"
                try:
                    with src_fs.open_input_stream(posixpath.join(src_base, key)) as inp:
                        dst_fs.create_dir(posixpath.dirname(target), recursive=True)
                        if isinstance(dst_fs, pafs.LocalFileSystem):
                            with open(temp, "wb") as out:
                                size = _write_sparse(inp, out)
                        else:
                            with dst_fs.open_output_stream(temp) as out:
                                size = _write_all(inp, out)
                    dst_fs.move(temp, target)
                    rows.append((key, "success", size, None))
                except (OSError, pa.ArrowException) as exc:
                    try:
                        if dst_fs.get_file_info(temp).type == pafs.FileType.File:
                            dst_fs.delete_file(temp)
                    except (OSError, pa.ArrowException):
                        pass
                    rows.append((key, "error", None, f"{type(exc).__name__}: {exc}"))
            yield _result_batch(rows)
    return run


def copy_files(plan: DataFrame, src_root: str, dst_root: str,
               partitions: int | None = None) -> DataFrame:
    """Copy each planned key from ``src_root`` to ``dst_root`` on executors.

    Parents are created; a missing source or a key escaping the root gives an
    error row. Keys are spread by hash over ``partitions`` tasks.
    """
    ship_package(plan.sparkSession)
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    keys = plan.select("key").repartition(n, "key")
    return keys.mapInArrow(_copy(src_root, dst_root), RESULT_SCHEMA)


def _delete(root: str, confirm: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _filesystem(root)
        for batch in batches:
            rows = []
            for key in batch.column("key").to_pylist():
                if key is None or _escapes(key):
                    rows.append((key, "error", None, "key escapes the root"))
                    continue
                path = posixpath.join(base, key)
                if not confirm:
                    rows.append((key, "skip", None, None))
                    continue
                try:
                    info = fs.get_file_info(path)
                    if info.type == pafs.FileType.File:
                        fs.delete_file(path)
                    rows.append((key, "success", info.size if info.size is not None
                                 and info.type == pafs.FileType.File else None, None))
                except (OSError, pa.ArrowException) as exc:
                    rows.append((key, "error", None, f"{type(exc).__name__}: {exc}"))
            yield _result_batch(rows)
    return run


def delete_files(plan: DataFrame, root: str, confirm: bool = False,
                 partitions: int | None = None) -> DataFrame:
    """Delete planned keys under ``root``; without ``confirm`` only a preview.

    A dry run returns status 'skip' for every key and touches nothing. A key
    already gone counts as success, so a re-run task is harmless.
    """
    ship_package(plan.sparkSession)
    n = partitions or plan.sparkSession.sparkContext.defaultParallelism
    keys = plan.select("key").repartition(n, "key")
    return keys.mapInArrow(_delete(root, confirm), RESULT_SCHEMA)


def with_run(results: DataFrame, run_id: int, action: str) -> DataFrame:
    """Result rows in the shape of the transfer log."""
    return results.select(F.lit(run_id).cast("long").alias("run_id"),
                          F.lit(action).alias("action"), "key", "status", "size_bytes",
                          "error", F.localtimestamp().alias("finished_at"))
