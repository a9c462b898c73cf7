"""The load job run continuously over the queue.

Messages are read as a file stream in arrival (sent_at, message_id) order.
Repeats are suppressed by the stream's own state, which holds the last delivery
of each body. What is delivered is routed and loaded exactly as the batch load job
does, with rows appended by earlier epochs counted as held.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillflow.plans.loading import message_loads
from tillflow.schemas import STAGED_COLUMNS
from tillflow.streaming.epochs import EpochTables

MESSAGES_SCHEMA = "message_id bigint, sent_at timestamp_ntz, group_id string, body string"
SUMMARY_SCHEMA = ("message_id bigint, bucket_key string, target string, rejected boolean, "
                  "rows_read bigint, rows_appended bigint")
DELIVERED_SCHEMA = "message_id bigint, sent_at timestamp_ntz, body string"
APPENDED_SCHEMA = {
    "products": "message_id bigint, bucket_key string, product_id string, product_name string, product_price double",
    "basket": "message_id bigint, bucket_key string, order_id string, product_id string, quantity int",
    "transactions": ("message_id bigint, bucket_key string, branch_name string, order_id string, "
                     "order_time timestamp_ntz, total_price double, payment_method string"),
}
_TYPE = {"products": "products", "basket": "baskets", "transactions": "transactions"}


#: How long a body's last delivery is kept, by the clock, after its latest message came in.
KEEP_SECONDS = 3600


def deliver_stream(messages: DataFrame, window_seconds: int = 300, keep_seconds: int = KEEP_SECONDS) -> DataFrame:
    """The messages of a stream that no delivery of the same body precedes by ``window_seconds`` or less.

    The state is one time for each body. It is dropped once no message of that body has
    come in for ``keep_seconds``, so it grows with the bodies of that span only. Times of
    sending alone decide what is a repeat. A stream that lags behind by more than
    ``keep_seconds`` may deliver a repeat; no message is lost, late ones included.
    """
    window = pd.Timedelta(seconds=window_seconds)

    def deliver(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        rows = pd.concat(parts).sort_values(["sent_at", "message_id"])
        last = pd.Timestamp(state.get[0], unit="us") if state.exists else None
        kept = []
        for sent in rows["sent_at"]:
            kept.append(last is None or abs(sent - last) > window)
            if kept[-1]:
                last = sent if last is None else max(sent, last)
        state.update((int(last.as_unit("us").asm8.astype("int64")),))
        state.setTimeoutDuration(keep_seconds * 1000)
        yield rows[kept]

    return messages.select("message_id", "sent_at", "body").groupBy("body").applyInPandasWithState(
        deliver, DELIVERED_SCHEMA, "last_sent long", "append", GroupStateTimeout.ProcessingTimeTimeout)


def start_with_data_only(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that runs a batch only for new input. Otherwise one with timers
    by the clock would run empty batches for ever, and a run up to the present never end."""
    setting = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        return writer.start()  # takes a copy of the settings
    finally:
        spark.conf.set(setting, before)


def run_message_loads(
    spark: SparkSession,
    messages_path: str,
    staged_files: DataFrame,
    warehouse: dict[str, DataFrame],
    out_root: str,
    checkpoint: str,
    window_seconds: int = 300,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the continuous load job until no input is left; return one row
    per delivered message. ``warehouse`` maps products, baskets and
    transactions to the base warehouse tables."""
    tables = EpochTables(spark, out_root)
    tables.create("summary", SUMMARY_SCHEMA)
    tables.create("delivered", DELIVERED_SCHEMA)
    for name, schema in APPENDED_SCHEMA.items():
        tables.create(name, schema)

    def process(batch: DataFrame, epoch: int) -> None:
        tables.write(batch, "delivered", epoch)
        delivered = tables.of("delivered", epoch)
        if delivered.isEmpty():
            return
        held = {}
        for target, dt in _TYPE.items():
            keys = STAGED_COLUMNS[dt]
            held[dt] = warehouse[dt].select(*keys).unionByName(tables.before(target, epoch).select(*keys))
        out = message_loads(delivered.withColumn("group_id", F.lit(None).cast("string")),
                            staged_files, held, window_seconds, materialize=True)
        for target in ("products", "basket", "transactions"):
            tables.write(out[target], target, epoch)
        tables.write(out["summary"], "summary", epoch)

    messages = (
        spark.readStream.schema(MESSAGES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch or 1000)
        .parquet(messages_path))
    writer = (
        deliver_stream(messages, window_seconds)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    start_with_data_only(spark, writer).awaitTermination()
    return tables.all("summary")
