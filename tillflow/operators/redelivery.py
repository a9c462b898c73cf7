"""Queues that try a message again until its object is there.

Each group of messages is a queue of its own and is worked off one message at a
time. A message is first tried when it is sent or, if later, when the one before
it is finished; then at fixed intervals. It is finished at its successful try, or
one interval after its last one.

When a message is finished depends on all those before it, so a group passes
through one task in order, as a few numbers for each message, and only the current
group's state is held.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERVAL_SECONDS = 120
TRIES = 10
_EPOCH = "1970-01-01 00:00:00"
_OUT = "message_id long, first_us long, tries int, loaded boolean, finished_us long"


def _us(c: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col(c))


def _time(c: str) -> Column:
    return F.timestamp_add("MICROSECOND", F.col(c), F.lit(_EPOCH).cast("timestamp_ntz"))


def _work_off(interval: int, most: int, until: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, free, waiting = None, None, False
        for batch in batches:
            out = []
            for new_group, at, message, ready, first, tries in zip(*(c.to_pylist() for c in batch.columns)):
                if (new_group,) != group:
                    group, free, waiting = (new_group,), None, False
                if message is None:  # when the group's last finished message made way
                    free = at
                elif waiting:
                    out.append((message, None, 0, False, None))
                else:
                    start = first if first is not None else at if free is None else max(at, free)
                    # The first try at which the object is there; earlier ones may have failed already.
                    good = most if ready is None else max(tries, -((start - ready) // interval))
                    loaded = good < most
                    free = start + min(good, most) * interval
                    if until is None or free <= until:
                        out.append((message, start, min(good + 1, most), loaded, free))
                    else:
                        done = max(tries, min((until - start) // interval + 1, most)) if start <= until else 0
                        out.append((message, start if done else None, done, False, None))
                        waiting = True
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["message_id", "first_us", "tries", "loaded", "finished_us"])
    return run


def redeliver(messages: DataFrame, groups: DataFrame, until_us: int | None = None,
              interval_seconds: int = INTERVAL_SECONDS, tries: int = TRIES) -> DataFrame:
    """What becomes of each message up to a time (microseconds since 1970), or to the end.

    ``messages``: ``message_id``, ``group_id``, ``sent_at``, ``ready_at`` (when its object
    is there, null for never) and, for messages left open before, ``first_try`` and
    ``tries``. ``groups``: ``group_id`` and ``free_at``, when its last finished message
    was finished. Messages sent at the same time are taken by ``message_id``.

    Returns ``message_id``, ``first_try``, ``tries``, ``loaded`` and ``finished_at``. Open
    messages have no ``finished_at``; those not tried yet no ``first_try`` either.
    """
    none = F.lit(None).cast("long")
    rows = messages.select("group_id", _us("sent_at").alias("at"), "message_id", _us("ready_at").alias("ready"),
                           _us("first_try").alias("first"), F.coalesce("tries", F.lit(0)).alias("tries"), F.lit(1).alias("late"))
    free = groups.select("group_id", _us("free_at").alias("at"), none.alias("message_id"), none.alias("ready"),
                         none.alias("first"), F.lit(0).alias("tries"), F.lit(0).alias("late"))
    queues = free.unionByName(rows).repartition("group_id").sortWithinPartitions("group_id", "late", "at", "message_id").drop("late")
    done = queues.mapInArrow(_work_off(interval_seconds * 1_000_000, tries, until_us), _OUT)
    return done.select("message_id", _time("first_us").alias("first_try"), "tries", "loaded", _time("finished_us").alias("finished_at"))
