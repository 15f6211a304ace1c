"""File-set planning against SQL statements, and real transfers in temp folders."""

import os

import pytest
from pyspark.sql import functions as F

from ringside import jobs
from ringside.operators import filesets, transfer
from ringside.plans import sync
from tests.oracle import assert_same

CASES = [
    ("normalize_listing", filesets.NORMALIZE_LISTING_SQL),
    ("rebase_manifest", filesets.REBASE_MANIFEST_SQL),
    ("filter_prefix", filesets.FILTER_PREFIX_SQL),
    ("exclude_suffix", filesets.EXCLUDE_SUFFIX_SQL),
    ("sync_upload", filesets.SYNC_UPLOAD_SQL),
    ("sync_download", filesets.SYNC_DOWNLOAD_SQL),
    ("mirror_dataset", filesets.MIRROR_DATASET_SQL),
    ("delete_remote_folder", filesets.DELETE_REMOTE_FOLDER_SQL),
    ("transfer_summary", filesets.TRANSFER_SUMMARY_SQL),
    ("changed_content_report", filesets.CHANGED_CONTENT_REPORT_SQL),
    ("storage_by_folder", filesets.STORAGE_BY_FOLDER_SQL),
    ("resume_interrupted_sync", filesets.RESUME_INTERRUPTED_SYNC_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, con, name, sql):
    assert_same(getattr(jobs, name)(spark, data_dir), con, sql)


def _write(root, key, data=b"x"):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_path_boundaries(spark):
    m = spark.createDataFrame(
        [("raw/a", 1), ("raw2/b", 2), ("raw", 3), ("models/x.pkl", 4), ("models_old/x.pkl", 5),
         ("notes.md", 6), ("UPPER.MD", 7), (".md", 8), ("a.md/b", 9)], "key string, size_bytes long")
    assert {r.key for r in filesets.rebase_manifest(m, "/raw/", "arch").collect()} == {"raw/a", "raw"}
    assert {r.new_key for r in filesets.rebase_manifest(m, "raw", "").collect()} == {"a", ""}
    assert {r.key for r in filesets.filter_prefix(m, "models").collect()} == {
        "models/x.pkl", "models_old/x.pkl"}
    assert {r.key for r in filesets.plan_delete(m, "models/").collect()} == {"models/x.pkl"}
    assert {r.key for r in filesets.exclude_suffix(m).collect()} == {
        "raw/a", "raw2/b", "raw", "models/x.pkl", "models_old/x.pkl", "UPPER.MD", ".md", "a.md/b"}


def test_copies_keep_holes_and_bytes(spark, tmp_path):
    # Made-up contents: data around long runs of zeros, and files that end in them.
    contents = {"middle": b"a" * 5000 + bytes(3 << 20) + b"b", "end": b"c" + bytes(9 << 20), "zeros": bytes(100_001),
                "none": b"", "dense": bytes(range(256)) * 100}
    for key, data in contents.items():
        _write(str(tmp_path / "src"), key, data)
    plan = spark.createDataFrame([(k,) for k in contents], "key string")
    done = transfer.copy_files(plan, str(tmp_path / "src"), str(tmp_path / "dst")).collect()
    assert {r.key: r.size_bytes for r in done} == {k: len(v) for k, v in contents.items()}
    for key, data in contents.items():
        assert (tmp_path / "dst" / key).read_bytes() == data
    assert sum((tmp_path / "dst" / k).stat().st_blocks * 512 for k in contents) < 100_000


def test_golden_sync_round_trip(spark, tmp_path):
    local, remote = str(tmp_path / "local"), str(tmp_path / "remote")
    log = str(tmp_path / "log")
    for key in ["sample_fight.json", "models/model1.pkl", "SCHEMA.md", "UPPER.MD", ".md",
                "a b/c.bin"]:
        _write(local, key, b"local " + key.encode())
    _write(local, "out/_SUCCESS", b"")
    for key in ["sample_fight.json", "models/model1.pkl", "models/old_model.pkl",
                "models_old/x.pkl", "notes.md"]:
        _write(remote, key, b"remote bytes of " + key.encode())

    listed = {r.key: r.size_bytes for r in transfer.list_manifest(spark, local).collect()}
    assert listed["out/_SUCCESS"] == 0 and ".md" in listed and "a b/c.bin" in listed

    up = {r.key: r.status for r in sync.sync_upload(spark, local, remote, "", log).collect()}
    assert up == {"UPPER.MD": "success", ".md": "success", "out/_SUCCESS": "success",
                  "a b/c.bin": "success"}
    assert os.path.getsize(os.path.join(remote, "out/_SUCCESS")) == 0
    assert sync.sync_upload(spark, local, remote, "", log).count() == 0

    down = {r.key: r.status for r in sync.sync_download(spark, remote, "", local, log).collect()}
    assert down["models/old_model.pkl"] == "success" and down["notes.md"] == "success"
    assert down["models_old/x.pkl"] == "success" and down["sample_fight.json"] == "skip"
    with open(os.path.join(local, "sample_fight.json"), "rb") as f:
        assert f.read() == b"local sample_fight.json"
    again = sync.sync_download(spark, remote, "", local, log)
    assert again.where(F.col("status") == "success").count() == 0

    preview = {r.key for r in sync.delete_remote_folder(spark, remote, "models", False).collect()}
    assert preview == {"models/model1.pkl", "models/old_model.pkl"}
    assert os.path.exists(os.path.join(remote, "models/model1.pkl"))
    done = {r.key: r.status for r in
            sync.delete_remote_folder(spark, remote, "/models/", True, log).collect()}
    assert done == {"models/model1.pkl": "success", "models/old_model.pkl": "success"}
    assert os.path.exists(os.path.join(remote, "models_old/x.pkl"))
    assert not os.path.exists(os.path.join(remote, "models/model1.pkl"))

    summary = {r.action: r for r in sync.summary(sync.read_log(spark, log)).collect()}
    assert summary["delete"].n_success == 2


def test_copy_errors_do_not_stop_others(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    _write(src, "ok/file.bin", b"abc")
    plan = spark.createDataFrame([("ok/file.bin",), ("missing.bin",), ("../x",)], "key string")
    res = {r.key: (r.status, r.size_bytes) for r in transfer.copy_files(plan, src, dst).collect()}
    assert res["ok/file.bin"] == ("success", 3)
    assert res["missing.bin"][0] == "error" and res["../x"][0] == "error"
    assert not os.path.exists(os.path.join(str(tmp_path), "x"))


def test_resume_finishes_latest_run(spark, tmp_path):
    local, remote, log = str(tmp_path / "l"), str(tmp_path / "r"), str(tmp_path / "log")
    for k in ["a.bin", "b.bin", "c.bin"]:
        _write(local, k)
    os.makedirs(remote)
    first = spark.createDataFrame(
        [(7, "upload", "a.bin", "success", 1, None), (7, "upload", "b.bin", "error", None, "boom")],
        "run_id long, action string, key string, status string, size_bytes long, error string")
    first.withColumn("finished_at", F.localtimestamp()).write.parquet(log)
    _write(remote, "a.bin")
    out = {r.key: r.status for r in sync.resume_interrupted_sync(spark, log, local, remote).collect()}
    assert out == {"b.bin": "success", "c.bin": "success"}
    assert sync.resume_interrupted_sync(spark, log, local, remote).count() == 0


@pytest.mark.parametrize("path", ["", "/", "//"])
def test_delete_needs_a_path(spark, path):
    keys = spark.createDataFrame([("models/a", 1), ("b", 2)], "key string, size_bytes long")
    with pytest.raises(ValueError):
        filesets.plan_delete(keys, path)


def test_delete_path_keeps_inner_slashes(spark):
    keys = spark.createDataFrame([("models//y/a", 1), ("models/y/a", 2)], "key string, size_bytes long")
    assert [r["key"] for r in filesets.plan_delete(keys, "/models//y/").collect()] == ["models//y/a"]


def test_interrupted_delete_resumes_with_its_own_keys(spark, tmp_path, monkeypatch):
    for folder in ("old", "models", "data/old"):
        (tmp_path / "store" / folder).mkdir(parents=True)
        (tmp_path / "store" / folder / "x.bin").write_bytes(b"x")
    (tmp_path / "local").mkdir()
    root, log = str(tmp_path / "store"), str(tmp_path / "log")

    def stopped(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(transfer, "delete_files", stopped)
        with pytest.raises(KeyboardInterrupt):
            sync.delete_remote_folder(spark, root, "old", confirm=True, log_path=log)
    assert (tmp_path / "store/old/x.bin").exists()
    done = sync.resume_interrupted_sync(spark, log, str(tmp_path / "local"), root, "data").collect()
    assert [(r["key"], r["status"]) for r in done] == [("old/x.bin", "success")]
    assert not (tmp_path / "store/old/x.bin").exists()
    assert (tmp_path / "store/models/x.bin").exists() and (tmp_path / "store/data/old/x.bin").exists()
    assert sync.resume_interrupted_sync(spark, log, str(tmp_path / "local"), root).count() == 0


def test_confirmed_delete_without_a_log_runs_at_once(spark, tmp_path):
    (tmp_path / "store/old").mkdir(parents=True)
    (tmp_path / "store/old/x.bin").write_bytes(b"x")
    sync.delete_remote_folder(spark, str(tmp_path / "store"), "old", confirm=True)
    assert not (tmp_path / "store/old/x.bin").exists()


def test_resuming_a_delete_without_stored_keys_needs_its_folder(spark, tmp_path):
    (tmp_path / "store").mkdir()
    (tmp_path / "local").mkdir()
    log = str(tmp_path / "log")
    row = spark.createDataFrame([(7, "delete", "old/x.bin", "error", None, "boom")],
                                "run_id long, action string, key string, status string, size_bytes long, error string")
    row.withColumn("finished_at", F.localtimestamp()).write.parquet(log)
    with pytest.raises(ValueError):
        sync.resume_interrupted_sync(spark, log, str(tmp_path / "local"), str(tmp_path / "store"))


def _fill(root, files):
    for key, text in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)


def _files(root):
    return {str(p.relative_to(root)): p.read_text() for p in root.rglob("*") if p.is_file()}


def test_mirror_copies_both_ways_once(spark, tmp_path):
    # Made-up files on either side, with content that differs under one key.
    local, store, log = tmp_path / "local", tmp_path / "store", str(tmp_path / "log")
    _fill(local, {"a/one.csv": "1", "both.txt": "here", "notes.md": "not uploaded"})
    _fill(store / "data", {"b/c/two.csv": "22", "both.txt": "there", "read.md": "kept"})

    def run():
        return {r["direction"]: tuple(r)[1:] for r in sync.mirror(spark, str(local), str(store), "data", log).collect()}

    assert run() == {"upload": (1, 1, 0, 1 / 1048576), "download": (2, 1, 0, 6 / 1048576)}
    assert _files(local) == {"a/one.csv": "1", "both.txt": "here", "notes.md": "not uploaded",
                             "b/c/two.csv": "22", "read.md": "kept"}
    assert _files(store / "data") == {"a/one.csv": "1", "both.txt": "there", "b/c/two.csv": "22", "read.md": "kept"}
    assert run() == {"upload": (0, 3, 0, 0), "download": (0, 4, 0, 0)}
    rows = sync.read_log(spark, log).collect()
    assert len({r["run_id"] for r in rows}) == 2 and len(rows) == 5 + 7


def test_one_failed_file_stops_no_other(spark, tmp_path):
    local, store = tmp_path / "local", tmp_path / "store"
    _fill(local, {f"x/{k}": "data" for k in range(5)} | {"blocked/file": "data"})
    _fill(store, {"blocked": "a file where a folder is needed", "y": "data"})
    counts = sync.mirror(spark, str(local), str(store), "", str(tmp_path / "log")).collect()
    # The store's file 'blocked' meets a local folder of that name, so both directions have one error.
    assert {r["direction"]: (r["n_copy"], r["n_error"]) for r in counts} == {"upload": (5, 1), "download": (1, 1)}


@pytest.mark.parametrize("folders", [1, 3, 100])
def test_deep_and_uneven_trees_are_listed_whole(spark, tmp_path, folders):
    root = tmp_path / "tree"
    _fill(root, {"/".join(f"d{k}" for k in range(n)) + f"/f{n}": "x" * n for n in range(1, 7)}
           | {f"wide/{k}/.hidden": "" for k in range(12)} | {"top": "t"})
    (root / "empty" / "folder").mkdir(parents=True)
    found = transfer.list_manifest(spark, str(root), folders_per_task=folders).collect()
    assert {r["key"]: r["size_bytes"] for r in found} == {k: len(v) for k, v in _files(root).items()}
    assert len(found) == len(_files(root))
