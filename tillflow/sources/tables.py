"""Access to the project's tables, stored as ``<name>.parquet`` under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "uploads", "till_rows", "upload_events", "staged_files", "load_messages",
    "dw_products", "dw_basket", "dw_transactions",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(path: str) -> str:
    """A path a file stream can watch for a table.

    A table written by Spark is a folder and is watched as is. A table
    stored as one local file is matched by a glob naming exactly that file,
    since a stream source watches folders.
    """
    if "://" in path or os.path.isdir(path):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, f"[{name[0]}]{name[1:]}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazily opened tables of one folder: ``Tables(spark, d).till_rows``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
