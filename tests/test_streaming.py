"""Streams give the batch answer however the input is split into
micro-batches, and resume from their checkpoint without double counting."""

from __future__ import annotations

import os
import time

import pandas as pd
import pytest

from tillflow.plans import loading
from tillflow.sources.tables import Tables
from tillflow.streaming import messages as message_stream


def _split(df, order, parts, folder):
    """Write ``df`` as ``parts`` files in ``order``, oldest first."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas().sort_values(order).reset_index(drop=True)
    n = len(pdf)
    paths = []
    for i in range(parts):
        chunk = pdf.iloc[i * n // parts:(i + 1) * n // parts]
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        chunk.to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (time.time() + i, time.time() + i))
        paths.append(path)
    return paths


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def tables(spark, tiny_dir):
    return Tables(spark, tiny_dir)


def test_message_stream_equals_batch_load_across_batches_and_restart(spark, tiny_dir, tables, tmp_path):
    src = str(tmp_path / "messages")
    staging = str(tmp_path / "later")
    paths = _split(tables.load_messages, ["sent_at", "message_id"], 4, staging)
    os.makedirs(src)
    held = {"products": tables.dw_products, "baskets": tables.dw_basket,
            "transactions": tables.dw_transactions}
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for p in paths[:2]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    message_stream.run_message_loads(spark, src, tables.staged_files, held, out, ckpt, files_per_batch=1)
    for p in paths[2:]:
        os.link(p, os.path.join(src, os.path.basename(p)))
    got = message_stream.run_message_loads(spark, src, tables.staged_files, held, out, ckpt, files_per_batch=1)
    _same(got, loading.load_staged_messages(spark, tiny_dir))


def test_appended_rows_are_worked_out_once_for_all_tables(spark, tables):
    held = {"products": tables.dw_products, "baskets": tables.dw_basket, "transactions": tables.dw_transactions}
    out = loading.message_loads(tables.load_messages, tables.staged_files, held, materialize=True)
    for target in loading.TARGET_NAMES:
        assert "Join" not in out[target]._jdf.queryExecution().optimizedPlan().toString()


def test_repeats_are_suppressed_by_stream_state(spark, tmp_path):
    # Made-up messages: seconds of sending, one file for each batch.
    start = pd.Timestamp("2022-03-14")
    batches = [[("a", 0), ("a", 200), ("b", 0)], [("a", 300), ("a", 301)], [("b", 300), ("a", 601), ("a", 602)], [("b", -400), ("b", 301)]]
    sent = [(body, start + pd.Timedelta(seconds=at)) for batch in batches for body, at in batch]
    rows = pd.DataFrame({"message_id": range(len(sent)), "sent_at": [at for _, at in sent], "body": [body for body, _ in sent]})
    for i, batch in enumerate(batches):
        done = sum(map(len, batches[:i]))
        path = tmp_path / "in" / f"{i}.parquet"
        path.parent.mkdir(exist_ok=True)
        rows.iloc[done:done + len(batch)].to_parquet(path, index=False, coerce_timestamps="us")
        os.utime(path, (time.time() + i, time.time() + i))
    seen = {}
    stream = spark.readStream.schema(message_stream.DELIVERED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))

    def keep(batch, epoch):
        seen[epoch] = sorted((r.body, int((r.sent_at - start).total_seconds())) for r in batch.collect())
    writer = (message_stream.deliver_stream(stream).writeStream.foreachBatch(keep).trigger(availableNow=True)
              .option("checkpointLocation", str(tmp_path / "checkpoint")))
    query = message_stream.start_with_data_only(spark, writer)
    query.awaitTermination()
    # 602 is 301 after the delivery at 301; a late message that repeats none is delivered too.
    assert [seen[i] for i in range(4)] == [[("a", 0), ("b", 0)], [("a", 301)], [("a", 602)], [("b", -400), ("b", 301)]]
    states = query.lastProgress["stateOperators"][0]
    assert states["numRowsTotal"] == 2
