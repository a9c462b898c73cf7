"""Session helpers: the shared working folder for checkpoints and outputs.

Jobs that cut lineage or write intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a
cluster). Only a local session without that setting gets a fresh private
temporary folder; a cluster session without it is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting a private one only for a
    local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="tillflow-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "tillflow", f"{name}-{uuid.uuid4().hex}")
    if "://" not in root or root.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new work folder that is removed at the end of the block."""
    folder = work_folder(spark, name)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, name: str, parent: str | None = None) -> DataFrame:
    """``rows``, worked out once and read back from Parquet files in a work folder,
    or in ``parent``/``name``.

    For rows with many columns this takes a fraction of a checkpoint's space.
    """
    folder = f"{parent}/{name}" if parent else work_folder(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
