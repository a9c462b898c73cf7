"""Runnable jobs with outputs: staging, one-step load and queue load.

Each job reads the project tables from ``base_dir`` and writes under the
folders it is given. Writes go in the order the pipeline requires: the raw
archive before any staged or warehouse output; staged files before the
messages announcing them; products, then basket, then transactions, which
then become visible together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.positions import number_rows
from tillflow.operators.staged_rows import staged_rows
from tillflow.plans import incremental, loading, staging
from tillflow.plans.normalizing import rejected_lines
from tillflow.schemas import STAGED_BUCKET
from tillflow.session import checkpoint_root, work_folder
from tillflow.sources.objects import get_objects, put_objects
from tillflow.sources.tables import Tables
from tillflow.sources.warehouse import TARGET_TABLE, Warehouse, archive_uploads, outbox


def publish(uploads: DataFrame, till_rows: DataFrame, folder: str, bucket: str = STAGED_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Write every staged dataset to ``folder``/``bucket_key``.

    Returns the summary of all datasets and the messages that announce them. Once
    this returns all objects are in place. A dataset whose key names no file below
    the folder isn't written, so it has no message.
    """
    written = put_objects(staging.staged_file_lines(uploads, till_rows), folder).select("bucket_key")
    summary = staging.staged_summary(uploads, till_rows).checkpoint()
    messages = summary.join(written, "bucket_key", "left_semi").select(
        "upload_id", "bucket_key", "data_type",
        F.current_timestamp().cast("timestamp_ntz").alias("sent_at"),
        staging.manifest_body(F.lit(bucket), F.col("bucket_key"), F.col("data_type")).alias("body"))
    return summary, messages


def run_staging(spark: SparkSession, base_dir: str, out_root: str, run_id: str,
                bucket: str = STAGED_BUCKET) -> DataFrame:
    """Archive, normalise (legacy mode), publish and announce every upload.

    Under ``out_root``, ``archive/`` holds the raw lines and ``staged/`` one CSV
    object for each key, under exactly that key. The messages and the rejected
    lines are read with :func:`tillflow.sources.warehouse.outbox`; a run that is
    repeated replaces its own. Returns the per-upload dataset summary.
    """
    checkpoint_root(spark)
    t = Tables(spark, base_dir)
    root = out_root.rstrip("/")
    archive_uploads(spark, t.uploads, t.till_rows, f"{root}/archive")
    summary, messages = publish(t.uploads, t.till_rows, f"{root}/staged", bucket)
    outbox(spark, root).add(run_id, {"queue": messages, "rejects": rejected_lines(t.till_rows, legacy=True)})
    return summary.select("upload_id", "data_type", "bucket_key", "rows")


def deliver_staged_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staged CSV object, read back from the key that its load message names."""
    t, folder = Tables(spark, base_dir), work_folder(spark, "staged_objects")
    _, messages = publish(t.uploads, t.till_rows, f"{folder}/staged")
    outbox(spark, folder).add("staging", {"queue": messages})
    announced = outbox(spark, folder).read("queue").select("bucket_key", "data_type").distinct()
    return get_objects(announced, f"{folder}/staged")


def open_warehouse(t: Tables, root: str) -> Warehouse:
    """The warehouse under ``root``, started from the base tables if it is new."""
    checkpoint_root(t.spark)
    warehouse = Warehouse(t.spark, root)
    warehouse.seed({name: getattr(t, name) for name in TARGET_TABLE.values()})
    return warehouse


def run_direct_load(spark: SparkSession, base_dir: str, warehouse_root: str, load_id: str) -> DataFrame:
    """Normalise the uploads that the warehouse under ``warehouse_root`` hasn't
    loaded yet (legacy mode) and append their new rows in arrival order.

    The warehouse starts from the base tables in ``base_dir`` the first time. Each
    upload makes one version of it, and readers see all of the load or nothing.
    A load that stopped is run again from its start; one that was committed isn't
    repeated. Returns the rows offered and appended by this load's uploads.
    """
    t = Tables(spark, base_dir)
    warehouse = open_warehouse(t, warehouse_root)
    if load_id not in warehouse.runs():
        last = warehouse.version()
        new = t.uploads.select("upload_id", "uploaded_at").join(warehouse.read("versions"), "upload_id", "left_anti")
        uploads = number_rows(new, "version", "uploaded_at", "upload_id", after=last).checkpoint()
        lines = t.till_rows.join(uploads.select("upload_id"), "upload_id", "left_semi")
        held = {target: warehouse.table(table) for target, table in TARGET_TABLE.items()}
        batches = uploads.select("upload_id", F.col("version").alias("batch"))
        rows = incremental.stored_load(lines, batches, held)
        appended = rows.where("appended").withColumnRenamed("batch", "version")
        tables = {table: appended.where(F.col("target") == target) for target, table in TARGET_TABLE.items()}
        warehouse.add(load_id, tables | {
            "rejected_lines": rejected_lines(lines, legacy=True),
            "upload_counts": incremental.load_counts(uploads, rows),
            "versions": uploads,
        }, version=last + uploads.count())
    return warehouse.read("upload_counts", load_id)


def commit_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    """The warehouse's size and revenue as it was given and after each upload."""
    folder = work_folder(spark, "commit_loads")
    run_direct_load(spark, base_dir, folder, "uploads")
    return Warehouse(spark, folder).history()


def _bad_rows(staged_files: DataFrame) -> DataFrame:
    """Rows of staged objects that no table can take, with the reason."""
    bad = [staged_rows(staged_files, dt).where(F.col("reason").isNotNull()).select(
        F.lit("row").alias("kind"), F.lit(None).cast("string").alias("ref"), "bucket_key", "line_no", "reason")
        for dt in loading.WAREHOUSE_TABLE]
    return bad[0].unionByName(bad[1]).unionByName(bad[2])


def run_message_load(spark: SparkSession, base_dir: str, warehouse_root: str, load_id: str) -> DataFrame:
    """Apply the queue's messages to the warehouse under ``warehouse_root``.

    Rejected messages and unloadable staged rows are kept with a reason. Readers
    and repeated loads are served as by :func:`run_direct_load`.
    """
    t = Tables(spark, base_dir)
    warehouse = open_warehouse(t, warehouse_root)
    if load_id in warehouse.runs():
        return warehouse.read("message_counts", load_id)
    held = {dt: warehouse.table(table) for dt, table in loading.WAREHOUSE_TABLE.items()}
    out = loading.message_loads(t.load_messages, t.staged_files, held, materialize=True)
    summary = out["summary"].checkpoint()
    bad_messages = summary.where("rejected").select(
        F.lit("message").alias("kind"), F.col("message_id").cast("string").alias("ref"),
        "bucket_key", F.lit(None).cast("int").alias("line_no"),
        F.when(F.col("target").isNull(), F.lit("unrouted")).otherwise(F.lit("missing_object")).alias("reason"))
    warehouse.load(load_id, {table: out[target] for target, table in TARGET_TABLE.items()} | {
        "rejected_objects": bad_messages.unionByName(_bad_rows(t.staged_files)), "message_counts": summary})
    return warehouse.read("message_counts", load_id)


def run_staged_load(spark: SparkSession, base_dir: str, warehouse_root: str, load_id: str) -> DataFrame:
    """Apply every staged object, in (written_at, bucket_key) order, to the
    warehouse under ``warehouse_root``. Unloadable rows are kept with a reason.

    Returns the appended rows counted per object. Readers and repeated loads are
    served as by :func:`run_direct_load`.
    """
    t = Tables(spark, base_dir)
    warehouse = open_warehouse(t, warehouse_root)
    if load_id not in warehouse.runs():
        appended = {dt: loading.staged_appends(t.staged_files, warehouse.table(table), dt).checkpoint()
                    for dt, table in loading.WAREHOUSE_TABLE.items()}
        counts = [rows.groupBy("bucket_key").agg(F.count("*").alias("appended")).withColumn("data_type", F.lit(dt))
                  for dt, rows in appended.items()]
        warehouse.load(load_id, {table: appended[dt] for dt, table in loading.WAREHOUSE_TABLE.items()} | {
            "rejected_objects": _bad_rows(t.staged_files), "object_counts": counts[0].unionByName(counts[1]).unionByName(counts[2])})
    return warehouse.read("object_counts", load_id)
