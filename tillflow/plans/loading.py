"""The load job: staged CSV objects and queue messages into the warehouse.

Staged objects are applied in (written_at, bucket_key) order, or in message
order when the queue drives the load. Either way the ordered insert-only
rule is evaluated by :func:`tillflow.operators.first_wins.first_batch_rows`
as one distributed step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.json import parse_object, string_field
from tillflow.functions.paths import route_key
from tillflow.operators.dedupe import deliver_messages
from tillflow.operators.first_wins import batch_order, first_batch_rows
from tillflow.operators.staged_rows import conform_types as conform
from tillflow.operators.staged_rows import loadable, loadable_all
from tillflow.plans.incremental import KEY_COLUMNS, held_keys
from tillflow.schemas import MATCH_KEY, STAGED_COLUMNS, STAGED_HEADER
from tillflow.session import stored
from tillflow.sources.staged import scan_staged_csv as scan_staged
from tillflow.sources.staged import split_lines
from tillflow.sources.tables import Tables

WAREHOUSE_TABLE = {"products": "dw_products", "baskets": "dw_basket", "transactions": "dw_transactions"}


def scan_staged_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged data lines as a column-name to text map."""
    return scan_staged(Tables(spark, base_dir).staged_files)


def data_line_counts(staged_files: DataFrame) -> DataFrame:
    """(bucket_key, bucket, data_type, rows): data lines per routed object,
    computed from the text without exploding it."""
    lines = split_lines(F.col("content"))
    dt = route_key("bucket_key")
    header = (F.when(dt == "products", F.lit(STAGED_HEADER["products"]))
              .when(dt == "baskets", F.lit(STAGED_HEADER["baskets"]))
              .otherwise(F.lit(STAGED_HEADER["transactions"])))
    first_is_header = F.coalesce(F.element_at(lines, 1) == header, F.lit(False))
    rows = F.size(lines) - F.when(F.size(lines) > 0, first_is_header.cast("int")).otherwise(0)
    return staged_files.select("bucket_key", "bucket", dt.alias("data_type"),
                               rows.cast("bigint").alias("rows")).where(F.col("data_type").isNotNull())


def load_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows each routed staged object offers."""
    return data_line_counts(Tables(spark, base_dir).staged_files).select("bucket_key", "data_type", "rows")


def conform_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each staged data line checked against its warehouse table."""
    return conform(Tables(spark, base_dir).staged_files)


def staged_appends(staged_files: DataFrame, held: DataFrame, data_type: str) -> DataFrame:
    """Rows appended when objects of ``data_type`` load in written order."""
    rows = loadable(staged_files, data_type).withColumn("batch", F.struct("written_at", "bucket_key"))
    out = first_batch_rows(rows, MATCH_KEY[data_type], "batch", held)
    return out.select("bucket_key", *STAGED_COLUMNS[data_type])


def load_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return staged_appends(t.staged_files, t.dw_products, "products")


def load_basket(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return staged_appends(t.staged_files, t.dw_basket, "baskets")


def load_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return staged_appends(t.staged_files, t.dw_transactions, "transactions")


load_products.__doc__ = "Staged products appended to the warehouse (new product ids)."
load_basket.__doc__ = "Staged basket rows appended to the warehouse (new exact triples)."
load_transactions.__doc__ = "Staged transactions appended to the warehouse (new order keys)."


# Queue messages.

def decoded_messages(messages: DataFrame) -> DataFrame:
    """Messages with ``well_formed`` and the three manifest fields."""
    v = parse_object("body")
    return messages.select(
        "message_id", "sent_at", "body",
        v.isNotNull().alias("well_formed"),
        string_field(v, "$.bucket_name").alias("bucket_name"),
        string_field(v, "$.bucket_key").alias("bucket_key"),
        string_field(v, "$.data_type").alias("data_type"),
    )


def decode_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucket, key and data type read from each load message."""
    return decoded_messages(Tables(spark, base_dir).load_messages).drop("body")


def route_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Table each message's key feeds by the legacy substring rule."""
    d = decoded_messages(Tables(spark, base_dir).load_messages)
    return d.select("message_id", "bucket_key", route_key("bucket_key").alias("target"))


def dedupe_load_messages(spark: SparkSession, base_dir: str, window_seconds: int = 300) -> DataFrame:
    """Messages the ordered queue delivers (repeats within 5 minutes dropped)."""
    m = Tables(spark, base_dir).load_messages
    return deliver_messages(m, window_seconds).select("message_id", "sent_at", "body")


def missing_staged_objects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that are malformed or point at no staged object."""
    t = Tables(spark, base_dir)
    d = decoded_messages(t.load_messages)
    objects = t.staged_files.select(F.col("bucket").alias("bucket_name"), "bucket_key")
    malformed = ~F.col("well_formed") | F.col("bucket_key").isNull()
    bad = d.where(malformed).select("message_id", "bucket_key", F.lit("malformed").alias("reason"))
    missing = d.where(~malformed).join(objects, ["bucket_name", "bucket_key"], "left_anti").select(
        "message_id", "bucket_key", F.lit("missing").alias("reason"))
    return bad.unionByName(missing)


TARGET_NAMES = ("products", "basket", "transactions")
_TYPE_OF_TARGET = {"products": "products", "basket": "baskets", "transactions": "transactions"}


def routed_messages(delivered: DataFrame, staged_files: DataFrame) -> DataFrame:
    """Delivered messages with their ``target``, the data ``rows`` of their object
    and ``rejected``: malformed, without a target or without an object."""
    counts = data_line_counts(staged_files).select("bucket_key", F.lit(True).alias("exists"), "rows")
    msgs = decoded_messages(delivered).select(
        "message_id", "sent_at", "well_formed", "bucket_key",
        route_key("bucket_key", TARGET_NAMES).alias("target"),
    ).join(counts, "bucket_key", "left")
    return msgs.withColumn("rejected", ~F.col("well_formed") | F.col("target").isNull() | F.col("exists").isNull())


def applied_rows(accepted: DataFrame, staged_files: DataFrame, held: dict[str, DataFrame], materialize: bool = False) -> DataFrame:
    """Rows that messages (``message_id``, ``bucket_key``) append when their
    objects are loaded in the order of ``batch``, for all targets together."""
    cand = accepted.join(loadable_all(staged_files), "bucket_key")
    if materialize:
        # Jobs that write the result read the candidates and the result several times.
        cand = cand.checkpoint()
    keys = held_keys(held.get("products"), held.get("baskets"), held.get("transactions"))
    rows = first_batch_rows(cand, KEY_COLUMNS, "batch", keys, materialize=materialize)
    return stored(rows, "appended") if materialize else rows


def message_loads(messages: DataFrame, staged_files: DataFrame, held: dict[str, DataFrame],
                  window_seconds: int = 300, materialize: bool = False) -> dict[str, DataFrame]:
    """The load job's outcome.

    Returns ``summary`` (one row per delivered message) and, per target,
    the appended rows with the message that appended them. The staged
    objects of all three types are parsed in one pass and the ordered
    insert-only rule runs once over (target, match key).
    """
    msgs = routed_messages(deliver_messages(messages, window_seconds), staged_files)
    if materialize:
        msgs = stored(msgs, "messages")
    accepted = msgs.where(~F.col("rejected")).select(
        "message_id", "bucket_key", batch_order("sent_at", "message_id").alias("batch"))
    app = applied_rows(accepted, staged_files, held, materialize)
    out: dict[str, DataFrame] = {
        target: app.where(F.col("target") == target).select(
            "message_id", "bucket_key", *STAGED_COLUMNS[_TYPE_OF_TARGET[target]])
        for target in TARGET_NAMES
    }
    appended = app.groupBy("message_id").agg(F.count(F.lit(1)).alias("n"))
    summary = msgs.join(appended, "message_id", "left").select(
        "message_id", "bucket_key", "target", "rejected",
        F.when(F.col("rejected"), F.lit(0)).otherwise(F.col("rows")).cast("bigint").alias("rows_read"),
        F.when(F.col("rejected"), F.lit(0)).otherwise(F.coalesce("n", F.lit(0))).cast("bigint")
        .alias("rows_appended"))
    out["summary"] = summary
    return out


def load_staged_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered message: target, rejection and rows read and appended."""
    t = Tables(spark, base_dir)
    held = {dt: getattr(t, name) for dt, name in WAREHOUSE_TABLE.items()}
    return message_loads(t.load_messages, t.staged_files, held)["summary"]


# Reference SQL (DuckDB dialect) where the rule is plain SQL.

_ROUTE = """CASE WHEN strpos({k}, '_products.csv') > 0 THEN '{a}'
     WHEN strpos({k}, '_baskets.csv') > 0 THEN '{b}'
     WHEN strpos({k}, '_transactions.csv') > 0 THEN '{c}' END"""


def _route(k: str, a: str = "products", b: str = "baskets", c: str = "transactions") -> str:
    return _ROUTE.format(k=k, a=a, b=b, c=c)


_DECODED = """decoded AS (
  SELECT message_id, sent_at, body,
         coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS well_formed,
         CASE WHEN json_valid(body) AND json_type(body, '$.bucket_name') = 'VARCHAR'
              THEN body ->> '$.bucket_name' END AS bucket_name,
         CASE WHEN json_valid(body) AND json_type(body, '$.bucket_key') = 'VARCHAR'
              THEN body ->> '$.bucket_key' END AS bucket_key,
         CASE WHEN json_valid(body) AND json_type(body, '$.data_type') = 'VARCHAR'
              THEN body ->> '$.data_type' END AS data_type
  FROM load_messages)"""

DECODE_MANIFEST_SQL = f"""
WITH {_DECODED}
SELECT message_id, sent_at, well_formed,
       CASE WHEN well_formed THEN bucket_name END AS bucket_name,
       CASE WHEN well_formed THEN bucket_key END AS bucket_key,
       CASE WHEN well_formed THEN data_type END AS data_type
FROM decoded
"""

ROUTE_DATASET_SQL = f"""
WITH {_DECODED}
SELECT message_id, CASE WHEN well_formed THEN bucket_key END AS bucket_key,
       {_route("CASE WHEN well_formed THEN bucket_key END")} AS target
FROM decoded
"""

MISSING_STAGED_OBJECTS_SQL = f"""
WITH {_DECODED}
SELECT message_id, CASE WHEN well_formed THEN bucket_key END AS bucket_key,
       CASE WHEN NOT well_formed OR bucket_key IS NULL THEN 'malformed' ELSE 'missing' END AS reason
FROM decoded d
WHERE NOT well_formed OR bucket_key IS NULL
   OR NOT EXISTS (SELECT 1 FROM staged_files s WHERE s.bucket = d.bucket_name AND s.bucket_key = d.bucket_key)
"""

LOAD_ROW_COUNTS_SQL = f"""
WITH o AS (
  SELECT bucket_key, {_route('bucket_key')} AS data_type,
         CASE WHEN content = '' THEN [] ELSE string_split_regex(regexp_replace(content, '\\r?\\n$', ''), '\\r?\\n') END
           AS lines
  FROM staged_files)
SELECT bucket_key, data_type,
       (len(lines) - CASE WHEN len(lines) > 0 AND lines[1] = CASE data_type
           WHEN 'products' THEN 'product_id,product_name,product_price'
           WHEN 'baskets' THEN 'order_id,product_id,quantity'
           ELSE 'branch_name,order_id,order_time,total_price,payment_method' END THEN 1 ELSE 0 END)::BIGINT
         AS rows
FROM o WHERE data_type IS NOT NULL
"""
