"""Suppression of repeated queue messages within a time window.

A message is delivered unless an earlier *delivered* message with exactly
the same body was sent at most ``window`` before it; a suppressed message
does not extend the window. The rule is a greedy chain along time, so it is
evaluated as a stream: messages are partitioned by body and stretch of time and
sorted within each partition, and one pass per partition keeps only the last
delivered time of the current chain. Memory is one Arrow batch plus two scalars.

A chain ends wherever a body isn't sent for longer than the window. Stretches are
cut at such gaps, so a body that is sent again and again over months is shared out
over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Gaps are looked for between spans of time this many windows long.
SPAN = 12


def _delivered(window_us: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        chain, last = None, None
        for pdf in batches:
            chains = list(zip(pdf["body"], pdf["stretch"]))
            times = pdf["t_us"].to_numpy(dtype=np.int64)
            keep = np.zeros(len(pdf), dtype=bool)
            for i in range(len(pdf)):
                if chains[i] != chain:
                    chain, last = chains[i], None
                if last is None or times[i] - last > window_us:
                    keep[i] = True
                    last = times[i]
            yield pdf.loc[keep, ["message_id"]]
    return run


def deliver_messages(messages: DataFrame, window_seconds: int = 300,
                     partitions: int | None = None) -> DataFrame:
    """Messages that survive duplicate suppression (all input columns)."""
    # Zoneless times become microseconds since 1970-01-01 with no zone rule.
    keyed = messages.select(
        "message_id", "body",
        F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                         F.col("sent_at")).alias("t_us"))
    window_us = window_seconds * 1_000_000
    keyed = keyed.withColumn("span", F.floor(F.col("t_us") / (SPAN * max(window_us, 1))))
    # One row for each body and span: a span starts a new stretch if nothing was sent shortly before it.
    spans = keyed.groupBy("body", "span").agg(F.min("t_us").alias("first"), F.max("t_us").alias("last"))
    earlier = Window.partitionBy("body").orderBy("span")
    starts = F.coalesce(F.col("first") - F.lag("last").over(earlier) > window_us, F.lit(True))
    stretches = spans.select("body", "span", F.when(starts, F.col("span")).alias("start")).select(
        "body", "span", F.last("start", ignorenulls=True).over(earlier).alias("stretch"))
    keyed = keyed.join(stretches, ["body", "span"])
    parts = keyed.repartition(*([partitions] if partitions else []), "body", "stretch")
    ordered = parts.select("message_id", "body", "stretch", "t_us").sortWithinPartitions("body", "stretch", "t_us", "message_id")
    kept = ordered.mapInPandas(_delivered(window_us), "message_id long")
    return messages.join(kept, "message_id", "left_semi")
