"""Bucket notification jobs: unpack records and match them to uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.events import arrival_records
from tillflow.sources.tables import Tables


def parse_arrival_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every record of every notification, not just the first."""
    return arrival_records(Tables(spark, base_dir).upload_events)


def event_upload_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upload each notification record announces, null if none.

    A record matches an upload with the same bucket and key whose arrival
    time, truncated to milliseconds, equals the record's event time. The
    join is an equi-join on all three, so it needs no range condition.
    """
    t = Tables(spark, base_dir)
    recs = arrival_records(t.upload_events)
    # Truncate to milliseconds by arithmetic on zoneless microseconds, so no
    # session time zone (or daylight-saving gap) can shift the value.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("uploaded_at"))
    millis = F.floor(micros / F.lit(1000)) * F.lit(1000)
    ups = t.uploads.select(
        F.col("upload_id"), F.col("bucket"), F.col("object_key"),
        F.timestamp_add("MICROSECOND", millis, epoch).alias("event_time"))
    matched = recs.join(ups, ["bucket", "object_key", "event_time"], "left")
    return matched.groupBy("event_id", "record_no").agg(F.min("upload_id").alias("upload_id"))


PARSE_ARRIVAL_EVENTS_SQL = """
WITH r AS (
  SELECT event_id, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS rec,
         generate_subscripts(CAST(json_extract(body, '$.Records') AS JSON[]), 1) AS record_no
  FROM upload_events
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.Records') = 'ARRAY')
SELECT event_id, CAST(record_no AS INTEGER) AS record_no,
       CASE WHEN json_type(rec, '$.s3.bucket.name') = 'VARCHAR' THEN rec ->> '$.s3.bucket.name' END AS bucket,
       CASE WHEN json_type(rec, '$.s3.object.key') = 'VARCHAR' THEN rec ->> '$.s3.object.key' END AS object_key,
       TRY_CAST(rec ->> '$.s3.object.size' AS BIGINT) AS size,
       CAST(timezone('UTC', TRY_CAST(rec ->> '$.eventTime' AS TIMESTAMPTZ)) AS TIMESTAMP) AS event_time
FROM r
"""

EVENT_UPLOAD_MATCH_SQL = f"""
WITH r AS ({PARSE_ARRIVAL_EVENTS_SQL})
SELECT r.event_id, r.record_no, min(u.upload_id) AS upload_id
FROM r LEFT JOIN uploads u ON u.bucket = r.bucket AND u.object_key = r.object_key
     AND date_trunc('millisecond', u.uploaded_at) = r.event_time
GROUP BY r.event_id, r.record_no
"""
