"""Writers: the raw archive, the outbox of the staging job and the insert-only warehouse.

Every write can be repeated. The archive adds an upload only if no archived
upload has the same key and content. Warehouse and outbox tables show a run's
rows in all tables at once, see :class:`tillflow.sources.commits.CommittedTables`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.operators import content
from tillflow.operators.positions import running_totals
from tillflow.session import checkpoint_root
from tillflow.sources.commits import CommittedTables, path_exists

WAREHOUSE_SCHEMAS = {
    "dw_products": "product_id string, product_name string, product_price double",
    "dw_basket": "order_id string, product_id string, quantity int",
    "dw_transactions": ("branch_name string, order_id string, order_time timestamp_ntz, "
                        "total_price double, payment_method string"),
}
TARGET_TABLE = {"products": "dw_products", "basket": "dw_basket", "transactions": "dw_transactions"}
#: What loads report and set aside, kept beside the warehouse tables.
LOAD_SCHEMAS = {
    "versions": "version long, upload_id long",
    "upload_counts": "upload_id long, target string, offered long, appended long",
    "object_counts": "bucket_key string, data_type string, appended long",
    "message_counts": "message_id long, bucket_key string, target string, rejected boolean, rows_read long, rows_appended long",
    "message_outcomes": ("message_id long, group_id string, bucket_key string, tries int, loaded boolean, "
                         "finished_at timestamp_ntz, rows_appended long, reason string"),
    "open_messages": "message_id long, group_id string, sent_at timestamp_ntz, body string, first_try timestamp_ntz, tries int",
    "recent_messages": "message_id long, group_id string, sent_at timestamp_ntz, body string",
    "queue_runs": "load_id string, until timestamp_ntz",
    "rejected_lines": "upload_id long, line_no int, reason string",
    "rejected_objects": "kind string, ref string, bucket_key string, line_no int, reason string",
}
OUTBOX_SCHEMAS = {
    "queue": "upload_id long, bucket_key string, data_type string, sent_at timestamp_ntz, body string",
    "rejects": "upload_id long, line_no int, reason string",
}
SEED = "initial"


def outbox(spark: SparkSession, root: str) -> CommittedTables:
    """Messages and rejected lines of the staging job."""
    return CommittedTables(spark, root, OUTBOX_SCHEMAS)


class Warehouse(CommittedTables):
    """The products, basket and sales tables under ``root``, readable in every version.

    Version 0 holds the tables that the warehouse started from. Each upload that is
    loaded makes one more, as does each run of another job.
    """

    def __init__(self, spark: SparkSession, root: str):
        versioned = {name: f"{schema}, version long" for name, schema in WAREHOUSE_SCHEMAS.items()}
        super().__init__(spark, root, versioned | LOAD_SCHEMAS)

    def seed(self, tables: dict[str, DataFrame]) -> None:
        """Start the warehouse from existing tables, unless that has been done."""
        if SEED not in self.runs():
            self.load(SEED, tables, version=0)

    def load(self, load_id: str, tables: dict[str, DataFrame], version: int | None = None) -> None:
        """Add a load's rows to all tables at once, as one new version."""
        version = self.version() + 1 if version is None else version
        rows = {name: df.withColumn("version", F.lit(version)) if name in WAREHOUSE_SCHEMAS else df for name, df in tables.items()}
        rows["versions"] = self.spark.createDataFrame([(version, None)], LOAD_SCHEMAS["versions"])
        self.add(load_id, rows, version)

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """A warehouse table as it is, or as it was in an earlier version."""
        rows = self.read(name)
        return (rows if version is None else rows.where(F.col("version") <= version)).drop("version")

    def history(self) -> DataFrame:
        """Each version with the upload that made it (null for other jobs), the
        rows that each table holds in it, and its ``revenue``."""
        names = {"products": "dw_products", "basket_rows": "dw_basket", "transactions": "dw_transactions"}
        parts = [self.read(table).select("version", *[F.lit(int(n == name)).cast("long").alias(n) for n in names], (
            F.col("total_price").try_cast("decimal(20,6)") if name == "transactions" else F.lit(None).cast("decimal(20,6)")).alias("revenue"))
            for name, table in names.items()]
        columns = [*names, "revenue"]
        added = parts[0].unionByName(parts[1]).unionByName(parts[2]).groupBy("version").agg(*[F.sum(c).alias(c) for c in columns])
        every = self.read("versions").join(added, "version", "left").fillna(0, columns)
        return running_totals(every, "version", columns).select("version", "upload_id", *names, F.col("revenue").cast("double").alias("revenue"))


def archive_uploads(spark: SparkSession, uploads: DataFrame, till_rows: DataFrame, archive_root: str) -> DataFrame:
    """Keep each raw upload unchanged, once per object key and content.

    Appends the new uploads' lines (personal fields included: the archive is
    the only output that keeps them) and their fingerprints, and returns the
    uploads archived by this call. Running again archives nothing new.
    """
    checkpoint_root(spark)
    index_path = f"{archive_root.rstrip('/')}/uploads"
    lines_path = f"{archive_root.rstrip('/')}/lines"
    fps = content.with_fingerprints(uploads, till_rows).select(
        "upload_id", "object_key", "uploaded_at", "lines", "fp")
    first = content.first_of_group(fps, ["object_key", "lines", "fp"]).where(
        F.col("upload_id") == F.col("first.upload_id")).drop("first")
    if path_exists(spark, index_path):
        known = spark.read.parquet(index_path).select("object_key", "lines", "fp")
        first = first.join(known, ["object_key", "lines", "fp"], "left_anti")
    first = first.checkpoint()
    missing = first.select("upload_id")
    if path_exists(spark, f"{lines_path}/_SUCCESS"):  # a run may have stopped between the two writes
        missing = missing.join(spark.read.parquet(lines_path).select("upload_id"), "upload_id", "left_anti").checkpoint()
    till_rows.join(missing, "upload_id", "left_semi").write.mode("append").parquet(lines_path)
    first.write.mode("append").parquet(index_path)
    return first.select("upload_id", "object_key", "uploaded_at", "lines")


def jdbc_append(
    spark: SparkSession,
    rows: DataFrame,
    url: str,
    table: str,
    key: list[str],
    properties: dict[str, str] | None = None,
    partitions: int = 8,
) -> DataFrame:
    """Append to a SQL table over JDBC the rows whose key it does not hold.

    The target's keys are read with a projection query (the database does
    the column pruning), rows are anti-joined on the key, and the new rows
    are inserted in batches over at most ``partitions`` connections. Values
    are bound as statement parameters by the JDBC writer, never spliced into
    SQL text. Returns the rows that were inserted.
    """
    props = dict(properties or {})
    cols = ", ".join(key)
    held = spark.read.jdbc(url, f"(SELECT {cols} FROM {table}) held_keys", properties=props)
    new = rows.join(held, key, "left_anti").select(*rows.columns)
    new.coalesce(partitions).write.jdbc(url, table, mode="append", properties={**props, "batchsize": "1000"})
    return new


def archive_raw_files(spark: SparkSession, path: str, archive_path: str) -> DataFrame:
    """Keep an unchanged binary copy of every raw file under ``path``.

    Files are read with the ``binaryFile`` source and identified by path and
    SHA-256 of their bytes; a file is appended only if the archive holds no
    entry with the same path and digest, so re-running adds nothing and a
    corrected upload to the same path is kept as a new version. Returns the
    entries archived by this call.
    """
    files = spark.read.format("binaryFile").load(path).select(
        "path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"), "length",
        F.sha2("content", 256).alias("digest"), "content")
    if path_exists(spark, archive_path):
        known = spark.read.parquet(archive_path).select("path", "digest")
        files = files.join(known, ["path", "digest"], "left_anti")
    checkpoint_root(spark)
    new = files.checkpoint()
    new.write.mode("append").parquet(archive_path)
    return new.drop("content")
