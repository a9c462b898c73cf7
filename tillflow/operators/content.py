"""Content fingerprints of raw uploads, for replay and copy detection.

Two uploads have equal content when they have the same number of lines and,
line by line, all seven fields are equal (two nulls are equal). Each line is
encoded canonically (JSON of its line number and fields, where an absent key
marks a null), hashed with SHA-256, and the digest's four leading 32-bit
words are summed per upload. Sums are order-free, so the fingerprint is a
plain aggregation -- partial sums per task, one small row per upload --
while the line number inside each line hash keeps positions distinct. Equal
content always gives equal fingerprints; unequal content collides only with
probability around 2^-100.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.schemas import RAW_FIELDS

_LANES = 4


def _lane(h: Column, i: int) -> Column:
    return F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("bigint")


def upload_fingerprints(till_rows: DataFrame) -> DataFrame:
    """(upload_id, lines, fp) for every upload that has lines."""
    h = F.sha2(F.to_json(F.struct("line_no", *RAW_FIELDS)), 256)
    hashed = till_rows.select("upload_id", h.alias("h"))
    return hashed.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.struct(*[F.sum(_lane(F.col("h"), i)).alias(f"w{i}") for i in range(_LANES)]).alias("fp"),
    )


def with_fingerprints(uploads: DataFrame, till_rows: DataFrame) -> DataFrame:
    """Uploads with ``lines`` and ``fp``; uploads without lines get lines 0
    and an all-zero fingerprint."""
    zero = F.struct(*[F.lit(0).cast("bigint").alias(f"w{i}") for i in range(_LANES)])
    fps = upload_fingerprints(till_rows)
    return uploads.join(fps, "upload_id", "left").select(
        uploads["*"],
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("fp", zero).alias("fp"),
    )


def first_of_group(df: DataFrame, group: list[str]) -> DataFrame:
    """Each row with the earliest (uploaded_at, upload_id, object_key) of its group
    as ``first``; a partial aggregation, then a join on the group key."""
    first = df.groupBy(*group).agg(
        F.min(F.struct("uploaded_at", "upload_id", "object_key")).alias("first"))
    return df.join(first, group)


def archived_uploads(uploads: DataFrame, till_rows: DataFrame) -> DataFrame:
    """Uploads the archive keeps: the first of each (object_key, content)."""
    f = first_of_group(with_fingerprints(uploads, till_rows), ["object_key", "lines", "fp"])
    return f.where(F.col("upload_id") == F.col("first.upload_id")).select(
        "upload_id", "object_key", "uploaded_at", "lines")


def duplicate_uploads(uploads: DataFrame, till_rows: DataFrame) -> DataFrame:
    """Uploads whose content repeats an earlier upload's, with that earliest
    upload and whether the object keys are equal."""
    f = first_of_group(with_fingerprints(uploads, till_rows).where(F.col("lines") > 0), ["lines", "fp"])
    return f.where(F.col("upload_id") != F.col("first.upload_id")).select(
        "upload_id",
        F.col("first.upload_id").alias("first_upload_id"),
        (F.col("object_key") == F.col("first.object_key")).alias("same_key"),
    )
