"""Bucket notifications: one JSON body per delivery, possibly several records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.json import parse_object, string_field



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_time(text: Column) -> Column:
    """An ISO-8601 instant (with zone or 'Z') as its UTC wall time, zoneless.

    The instant is taken as microseconds since the epoch and added to the
    zoneless epoch, so the session time zone never enters the result.
    """
    # A text without a zone designator is a UTC time, never a session-zone one.
    # Only a time part can carry a designator: the day of a bare date looks like one.
    zoned = (F.when(text.rlike(r"^\d{4}-\d{1,2}-\d{1,2}\z"), F.concat(text, F.lit("T00:00:00Z")))
             .when(text.rlike(r":.*(Z|z|[+-]\d{2}(:?\d{2})?)\z"), text).otherwise(F.concat(text, F.lit("Z"))))
    instant = F.try_to_timestamp(zoned)
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def arrival_records(events: DataFrame) -> DataFrame:
    """One row per record of every notification that has a Records array."""
    v = parse_object("body")
    records = F.try_variant_get(v, "$.Records", "array<variant>")
    exploded = events.select("event_id", F.posexplode(records).alias("pos", "rec"))
    rec = F.col("rec")
    return exploded.select(
        "event_id",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        string_field(rec, "$.s3.bucket.name").alias("bucket"),
        string_field(rec, "$.s3.object.key").alias("object_key"),
        F.try_variant_get(rec, "$.s3.object.size", "bigint").alias("size"),
        utc_wall_time(string_field(rec, "$.eventTime")).alias("event_time"),
    )
