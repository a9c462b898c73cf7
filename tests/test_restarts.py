"""Jobs that were stopped leave the same tables as uninterrupted ones."""

from __future__ import annotations

from tillflow.plans.jobs import run_staging
from tillflow.sources.warehouse import archive_uploads, outbox
from tillflow.sources.tables import Tables


def test_archive_after_a_stop_between_its_writes(spark, tiny_dir, tmp_path):
    t = Tables(spark, tiny_dir)
    whole, stopped = str(tmp_path / "whole"), str(tmp_path / "stopped")
    archive_uploads(spark, t.uploads, t.till_rows, whole)
    lines = spark.read.parquet(f"{whole}/lines")
    lines.write.parquet(f"{stopped}/lines")  # the index was never written
    assert archive_uploads(spark, t.uploads, t.till_rows, stopped).count() > 0
    assert spark.read.parquet(f"{stopped}/lines").count() == lines.count()


def test_staging_twice_announces_once_and_rejects_no_loaded_line(spark, tiny_dir, tmp_path):
    for _ in range(2):
        datasets = run_staging(spark, tiny_dir, str(tmp_path), "run-1").count()
    assert outbox(spark, str(tmp_path)).read("queue").count() == datasets
    rejected = outbox(spark, str(tmp_path)).read("rejects").where("reason = 'bad_time'").select("upload_id", "line_no")
    lines = Tables(spark, tiny_dir).till_rows.join(rejected, ["upload_id", "line_no"])
    assert lines.where(r"order_time rlike '^(0?[1-9]|1[0-2])/(0?[1-9]|1[0-9]|2[0-8])/2022 ([01]?[0-9]|2[0-3]):[0-5][0-9]$'").count() == 0
