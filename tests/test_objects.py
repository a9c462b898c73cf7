"""Staged objects in storage: exact keys, whole texts, replacement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillflow.plans import jobs
from tillflow.sources.objects import get_objects, put_objects
from tillflow.sources.staged import read_staged_files

SCHEMA = "bucket_key string, line_no int, line string"
KEYS = ["2022/03/14/north gate_products.csv", "a+b%20c=d&e.csv", "x/ä—'\"$.csv", "x/y.csv"]
NO_FILE = ["../up.csv", "/top.csv", "a//b.csv", "folder/", "a/./b.csv", "", None]


@pytest.fixture
def lines(spark):
    rows = [(key, n, f"{key}, line {n}") for key in KEYS + NO_FILE for n in (2, 10, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_each_file_has_exactly_its_key(spark, lines, tmp_path):
    root = tmp_path / "staged objects+"
    sizes = {r.bucket_key: r.bytes for r in put_objects(lines, str(root)).collect()}
    want = {key: "".join(f"{key}, line {n}\r\n" for n in (1, 2, 10)) for key in KEYS}
    assert sizes == {key: len(text.encode()) for key, text in want.items()}
    files = [path for path in root.rglob("*") if path.is_file() and path.suffix == ".csv"]
    assert {str(path.relative_to(root)): path.read_bytes().decode() for path in files} == want
    assert list(tmp_path.iterdir()) == [root]  # nothing landed beside the folder
    back = get_objects(spark.createDataFrame([(k, 1) for k in KEYS], "bucket_key string, `a b` int"), str(root))
    assert {r.bucket_key: r.content for r in back.collect()} == want
    assert {r.bucket_key: r.content for r in read_staged_files(spark, str(root)).collect()} == want


def test_a_later_object_replaces_only_its_own_key(spark, lines, tmp_path):
    put_objects(lines, str(tmp_path))
    put_objects(spark.createDataFrame([("x/y.csv", 1, "new")], SCHEMA), f"file:{tmp_path}")
    assert (tmp_path / "x/y.csv").read_bytes() == b"new\r\n"
    assert (tmp_path / KEYS[0]).read_text().startswith(KEYS[0])


def test_messages_wait_for_their_objects(spark, tiny_dir, monkeypatch, tmp_path):
    def broken(*_):
        raise OSError("storage is away")
    monkeypatch.setattr(jobs, "put_objects", broken)
    with pytest.raises(OSError):
        jobs.run_staging(spark, tiny_dir, str(tmp_path), "run-1")
    assert jobs.outbox(spark, str(tmp_path)).read("queue").count() == 0


def test_a_repeated_run_without_rejects_shows_none(spark, tmp_path):
    box = jobs.outbox(spark, str(tmp_path))
    rejects = spark.createDataFrame([(1, 2, "bad_time")], "upload_id long, line_no int, reason string")
    box.add("monday", {"rejects": rejects})
    box.add("tuesday", {"rejects": rejects})
    box.add("monday", {"rejects": rejects.where(F.lit(False))})
    assert box.read("rejects").count() == box.read("rejects", "tuesday").count() == 1
