"""The load job with redelivery: messages wait for objects that come late."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators.dedupe import deliver_messages
from tillflow.operators.positions import number_rows
from tillflow.operators.redelivery import redeliver
from tillflow.plans import loading
from tillflow.plans.jobs import open_warehouse
from tillflow.session import work_folder
from tillflow.sources.tables import Tables
from tillflow.sources.warehouse import TARGET_TABLE, Warehouse

WINDOW_SECONDS = 300


def _zoneless(at: datetime) -> Column:
    return F.lit(at.isoformat(" ")).cast("timestamp_ntz")


def _new_messages(warehouse: Warehouse, messages: DataFrame, until: datetime | None) -> tuple[DataFrame, DataFrame, DataFrame, datetime | None]:
    """Messages delivered since the last run, those it left open, those whose
    repeats are still held back, and up to when messages have now been taken."""
    last = warehouse.read("queue_runs").orderBy(F.desc("until")).first()
    earlier = warehouse.read("recent_messages", last.load_id if last else "")
    left_open = warehouse.read("open_messages", last.load_id if last else "")
    if last:
        messages = messages.where(F.col("sent_at") > _zoneless(last.until))
    if until is None:
        until = messages.agg(F.max("sent_at")).first()[0] or (last.until if last else None)
    else:
        messages = messages.where(F.col("sent_at") <= _zoneless(until))
    columns = ["message_id", "group_id", "sent_at", "body"]
    # Messages of earlier runs only hold repeats back; negative ids tell them apart.
    before = earlier.withColumn("message_id", -F.col("message_id") - 1).select(columns)
    new = deliver_messages(messages.select(columns).unionByName(before), WINDOW_SECONDS).where("message_id >= 0").checkpoint()
    recent = earlier.unionByName(new)
    if until is not None:
        recent = recent.where(F.col("sent_at") >= _zoneless(until - timedelta(seconds=WINDOW_SECONDS)))
    return new, left_open, recent, until


def run_message_retries(spark: SparkSession, base_dir: str, warehouse_root: str, load_id: str,
                        until: datetime | None = None) -> DataFrame:
    """Load the objects of all messages sent up to ``until`` (zoneless).

    A message whose object isn't there is tried again every two minutes and set
    aside with a reason after ten tries; meanwhile the next ones of its group wait. What
    is still open at ``until`` is taken up by the next run, with its tries. Without
    ``until``, all messages are followed to their end. Objects are applied in the
    order in which their messages finish, so it doesn't matter how runs divide the time.

    Returns every finished message of this and earlier runs. Readers and repeated
    loads are served as by :func:`tillflow.plans.jobs.run_direct_load`.
    """
    t = Tables(spark, base_dir)
    warehouse = open_warehouse(t, warehouse_root)
    if load_id in warehouse.runs():
        return warehouse.read("message_outcomes")
    new, left_open, recent, clock = _new_messages(warehouse, t.load_messages, until)
    queue = left_open.unionByName(new, allowMissingColumns=True)
    written = t.staged_files.select("bucket_key", "written_at")
    routed = (loading.routed_messages(queue, t.staged_files).join(written, "bucket_key", "left")
              .join(queue.select("message_id", "group_id", "first_try", "tries"), "message_id")
              .withColumn("ready_at", F.when(~F.col("rejected"), F.col("written_at"))).checkpoint())
    groups = warehouse.read("message_outcomes").groupBy("group_id").agg(F.max("finished_at").alias("free_at"))
    until_us = None if until is None else (until.replace(tzinfo=timezone.utc) - datetime.fromtimestamp(0, timezone.utc)) // timedelta(microseconds=1)
    fate = redeliver(routed, groups, until_us).checkpoint()

    good = routed.drop("tries", "first_try").join(fate.where("loaded"), "message_id")
    order = number_rows(good, "batch", "finished_at", "sent_at", "message_id")
    held = {dt: warehouse.table(table) for dt, table in loading.WAREHOUSE_TABLE.items()}
    appended = loading.applied_rows(order.select("message_id", "bucket_key", "batch"), t.staged_files, held, materialize=True)

    counts = appended.groupBy("message_id").agg(F.count("*").alias("rows_appended"))
    reason = (F.when(~F.col("well_formed"), "malformed").when(F.col("target").isNull(), "unrouted")
              .when(F.col("rejected"), "missing_object").when(~F.col("loaded"), "late_object"))
    outcomes = (routed.drop("tries", "first_try").join(fate.where("finished_at IS NOT NULL"), "message_id")
                .join(counts, "message_id", "left").fillna(0, "rows_appended").withColumn("reason", reason))
    still_open = queue.drop("first_try", "tries").join(fate.where("finished_at IS NULL"), "message_id")
    warehouse.load(load_id, {table: appended.where(F.col("target") == target) for target, table in TARGET_TABLE.items()} | {
        "message_outcomes": outcomes, "open_messages": still_open, "recent_messages": recent,
        "queue_runs": spark.createDataFrame([(load_id, clock)], "load_id string, until timestamp_ntz")})
    return warehouse.read("message_outcomes")


def retry_load_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each delivered message was tried, and what it appended in the end."""
    done = run_message_retries(spark, base_dir, work_folder(spark, "retries"), "queue")
    return done.select("message_id", "bucket_key", "tries", "loaded", "finished_at", "rows_appended")
