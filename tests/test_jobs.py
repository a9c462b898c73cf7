"""Jobs with outputs: ordering, idempotent replays and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tillflow.plans import incremental, jobs, loading
from tillflow.sources.tables import Tables
from tillflow.sources.warehouse import TARGET_TABLE, Warehouse, outbox


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_direct_load_replay_and_restart(spark, tiny_dir, tmp_path):
    wh_root = str(tmp_path / "wh")
    counts = jobs.run_direct_load(spark, tiny_dir, wh_root, "load-1")
    want = {(r["upload_id"], r["target"]): r["appended"] for r in
            incremental.direct_load_uploads(spark, tiny_dir).collect()}
    assert {(r["upload_id"], r["target"]): r["appended"] for r in counts.collect()} == want
    t = Tables(spark, tiny_dir)
    wh = Warehouse(spark, wh_root)
    before = {name: _rows(wh.table(name)) for name in TARGET_TABLE.values()}
    assert len(before["dw_transactions"]) == t.dw_transactions.count() + sum(
        v for (u, tg), v in want.items() if tg == "transactions")
    # Replaying the same uploads under a new load appends nothing.
    again = jobs.run_direct_load(spark, tiny_dir, wh_root, "load-2")
    assert (again.agg(F.sum("appended")).first()[0] or 0) == 0
    assert {name: _rows(wh.table(name)) for name in TARGET_TABLE.values()} == before
    # So does repeating the load itself, which still reports what it did.
    assert _rows(jobs.run_direct_load(spark, tiny_dir, wh_root, "load-1")) == _rows(counts)
    assert wh.history().count() == t.uploads.count() + 1


def test_message_load_replay_appends_nothing(spark, tiny_dir, tmp_path):
    wh_root = str(tmp_path / "wh")
    first = jobs.run_message_load(spark, tiny_dir, wh_root, "m-1")
    assert sorted(tuple(r) for r in first.collect()) == sorted(
        tuple(r) for r in loading.load_staged_messages(spark, tiny_dir).collect())
    second = jobs.run_message_load(spark, tiny_dir, wh_root, "m-2")
    assert second.agg(F.sum("rows_appended")).first()[0] == 0
    rejects = Warehouse(spark, wh_root).read("rejected_objects", "m-1")
    assert rejects.where("kind = 'message'").count() == first.where("rejected").count() > 0


def test_staged_load_appends_each_object_once(spark, tiny_dir, tmp_path):
    wh_root = str(tmp_path / "wh")
    first = jobs.run_staged_load(spark, tiny_dir, wh_root, "s-1")
    want = sum(job(spark, tiny_dir).count() for job in (loading.load_products, loading.load_basket,
                                                        loading.load_transactions))
    assert (first.agg(F.sum("appended")).first()[0] or 0) == want
    wh = Warehouse(spark, wh_root)
    before = {name: _rows(wh.table(name)) for name in TARGET_TABLE.values()}
    again = jobs.run_staged_load(spark, tiny_dir, wh_root, "s-2")
    assert (again.agg(F.sum("appended")).first()[0] or 0) == 0
    assert {name: _rows(wh.table(name)) for name in TARGET_TABLE.values()} == before


def test_binary_archive_keeps_each_file_version_once(spark, tmp_path):
    from tillflow.sources.warehouse import archive_raw_files
    raw = tmp_path / "raw"
    raw.mkdir()
    # Made-up raw file contents.
    (raw / "a.csv").write_bytes(b"13/03/2022 08:00,Northgate,Test,Tea - 1.50,1.5,CASH,\n")
    (raw / "b.csv").write_bytes(b"13/03/2022 09:00,Northgate,Test,Tea - 1.50,1.5,CARD,TEST-1\n")
    archive = str(tmp_path / "archive")
    assert archive_raw_files(spark, str(raw), archive).count() == 2
    assert archive_raw_files(spark, str(raw), archive).count() == 0
    (raw / "a.csv").write_bytes(b"13/03/2022 08:00,Northgate,Test,Tea - 1.50,1.6,CASH,\n")
    assert archive_raw_files(spark, str(raw), archive).count() == 1
    assert spark.read.parquet(archive).count() == 3


def test_command_line_runner_writes_a_job_result(spark, tiny_dir, tmp_path):
    from tillflow.__main__ import jobs as available
    from tillflow.__main__ import main
    assert {"best_branches", "clean_sales", "direct_load_uploads"} <= set(available())
    out = str(tmp_path / "best")
    main(["best_branches", tiny_dir, out])
    back = spark.read.parquet(out)
    assert back.count() == dashboards_best(spark, tiny_dir).count()


def dashboards_best(spark, base):
    from tillflow.plans.dashboards import best_branches
    return best_branches(spark, base)
