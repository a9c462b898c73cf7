"""Staged CSV objects: the products, baskets and transactions files that the
staging job writes and the load job reads.

An object's whole text is held in ``staged_files.content``. It is split into
lines at CRLF or LF (an empty piece after the final line end is not a line),
each line is split into CSV fields, and a first line equal to the table's
header is skipped. Files written by some tills lack the header line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.paths import route_key
from tillflow.functions.text import csv_fields
from tillflow.schemas import STAGED_COLUMNS, STAGED_HEADER


def split_lines(content: Column) -> Column:
    """Lines of a text at CRLF or LF, without a trailing empty piece."""
    parts = F.split(content, "\r?\n", -1)
    return F.when(
        F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)
    ).otherwise(parts)


def staged_lines(staged_files: DataFrame, keep_header: bool = False) -> DataFrame:
    """One row per line of every routed staged object.

    Columns: bucket_key, bucket, written_at, data_type, line_no (1-based,
    header included), line, is_header. Objects routed to no table are left
    out. Header lines are dropped unless ``keep_header``.
    """
    routed = staged_files.select(
        "bucket_key", "bucket", "written_at",
        route_key("bucket_key").alias("data_type"),
        "content",
    ).where(F.col("data_type").isNotNull())
    lines = routed.select(
        "bucket_key", "bucket", "written_at", "data_type",
        F.posexplode(split_lines(F.col("content"))).alias("pos", "line"),
    )
    header = (
        F.when(F.col("data_type") == "products", F.lit(STAGED_HEADER["products"]))
        .when(F.col("data_type") == "baskets", F.lit(STAGED_HEADER["baskets"]))
        .otherwise(F.lit(STAGED_HEADER["transactions"]))
    )
    out = lines.select(
        "bucket_key", "bucket", "written_at", "data_type",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "line",
        ((F.col("pos") == 0) & (F.col("line") == header)).alias("is_header"),
    )
    return out if keep_header else out.where(~F.col("is_header")).drop("is_header")


def _field(values: Column, i: int) -> Column:
    return F.try_element_at(values, F.lit(i + 1))


def staged_records(staged_files: DataFrame, data_type: str | None = None) -> DataFrame:
    """Data lines of staged objects with their fields as named text columns.

    With ``data_type`` set, only objects of that type are read and the
    result has that table's columns. Otherwise a ``fields`` map from column
    name to value is returned. An empty field is an empty string; values
    beyond the table's columns are ignored and absent ones are null.
    """
    lines = staged_lines(staged_files)
    if data_type is not None:
        lines = lines.where(F.col("data_type") == data_type)
        values = csv_fields(F.col("line"))
        cols = STAGED_COLUMNS[data_type]
        return lines.select(
            "bucket_key", "bucket", "written_at", "line_no",
            *[_field(values, i).alias(c) for i, c in enumerate(cols)],
        )
    with_values = lines.withColumn("_values", csv_fields(F.col("line")))

    def as_map(dt: str) -> Column:
        cols = STAGED_COLUMNS[dt]
        return F.map_from_arrays(
            F.array(*[F.lit(c) for c in cols]),
            F.array(*[_field(F.col("_values"), i) for i in range(len(cols))]),
        )

    fields = (
        F.when(F.col("data_type") == "products", as_map("products"))
        .when(F.col("data_type") == "baskets", as_map("baskets"))
        .otherwise(as_map("transactions"))
    )
    return with_values.select("bucket_key", "line_no", "data_type", fields.alias("fields"))


def scan_staged_csv(staged_files: DataFrame) -> DataFrame:
    """Staged data lines as (bucket_key, line_no, data_type, fields map)."""
    return staged_records(staged_files)


def read_staged_files(spark, path: str, root: str | None = None) -> DataFrame:
    """Staged CSV objects in storage as (bucket_key, bucket, written_at, content).

    Each file is read whole (one row per object, the text untouched, CRLF
    kept), so every staged job runs on objects in a bucket as it does on
    the ``staged_files`` table. ``bucket_key`` is the path below ``root``
    (default ``path``). Spark passes over files whose names start with ``_`` or ``.``.
    """
    base = (root or path).rstrip("/")
    df = spark.read.option("recursiveFileLookup", "true").text(path, wholetext=True)
    # The file path is a URI, in which a plus sign stands for itself.
    file_path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    local = "://" not in base or base.startswith("file:")
    prefix = "^(file:)?/*" + re.escape(base.removeprefix("file:").lstrip("/")) if local else "^" + re.escape(base)
    return df.select(
        F.regexp_replace(file_path, prefix + "/+", "").alias("bucket_key"),
        F.lit(base).alias("bucket"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("written_at"),
        F.col("value").alias("content"),
    )
