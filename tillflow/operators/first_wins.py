"""Insert-only loading, applied as one distributed step.

The warehouse loads batches (files or messages) one at a time, in order.
A batch's row is appended unless a held row -- already in the target table
or appended from an earlier batch -- has the same match key; rows of one
batch never block each other. This equals: for each match key, find the
first batch offering it; if the target does not hold the key, append every
row of that batch with the key.

So the whole ordered sequence runs as one aggregation (the earliest batch
per key, partially aggregated on the map side, so a hot key collapses
early), one anti-join against the target's keys and one semi-join back to
the candidates on (key, batch). No window sorts all rows of a key, and the
result is independent of how the batches are split over tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def batch_order(time_col: str, id_col: str) -> Column:
    """A single sortable number for the order (time, id), smaller is earlier.

    Microseconds since 1970 (zoneless) times 10^19 plus a non-negative id
    fit exactly in DECIMAL(38,0), so ``min`` over it is a hash aggregate
    rather than the sort-based aggregate a struct would need.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col(time_col)).cast("decimal(38,0)")
    return (micros * F.lit(str(10**19)).cast("decimal(38,0)") + F.col(id_col).cast("decimal(38,0)")).cast(
        "decimal(38,0)")


def flag_first_batch(
    candidates: DataFrame,
    key: list[str],
    batch_col: str,
    held: DataFrame | None = None,
) -> DataFrame:
    """``candidates`` with ``appended``: true for rows ordered insert-only
    loading appends. Keys compare null-safely.

    ``batch_col`` orders batches (smaller is earlier); ``held`` holds rows
    already in the target, of which only the ``key`` columns are read.
    Every candidate is kept, so one pass yields both offered and appended
    counts.
    """
    first = candidates.groupBy(*key).agg(F.min(batch_col).alias("_first"))
    if held is not None:
        h = held.select(*key)
        first = first.join(h, _null_safe(first, h, key), "left_anti")
    first = first.select(*[F.col(k).alias(f"_f_{k}") for k in key], "_first")
    cond = reduce(lambda a, b: a & b, [candidates[k].eqNullSafe(first[f"_f_{k}"]) for k in key]) & (
        candidates[batch_col] == first["_first"])
    joined = candidates.join(first, cond, "left")
    return joined.select(*candidates.columns, F.col("_first").isNotNull().alias("appended"))


def _reduced_held(first: DataFrame, held: DataFrame, key: list[str]) -> DataFrame:
    """The held keys that this load offers: a semi-join of the target's key
    columns with the (materialised) offered keys. When the offered keys are
    few, Spark broadcasts them and the target is read once without a
    shuffle."""
    h = held.select(*key)
    offered = first.select(*key)
    return h.join(offered, _null_safe(h, offered, key), "left_semi")


def first_batch_rows(
    candidates: DataFrame,
    key: list[str],
    batch_order: str,
    held: DataFrame | None = None,
    materialize: bool = False,
) -> DataFrame:
    """Rows of ``candidates`` that ordered insert-only loading appends.

    ``batch_order`` names a sortable column that orders batches; smaller is
    earlier. ``held`` holds rows already in the target; only its ``key``
    columns are read. Keys compare null-safely.

    With ``materialize`` (for jobs that write the result), the earliest
    batch per key is checkpointed and the target is first reduced to the
    offered keys, so an incremental load against a large warehouse does not
    shuffle the whole target. Pass checkpointed ``candidates`` as well, so
    they are not computed twice.
    """
    first = candidates.groupBy(*key).agg(F.min(batch_order).alias("_first"))
    if materialize:
        first = first.checkpoint()
    if held is not None:
        h = _reduced_held(first, held, key) if materialize else held.select(*key)
        first = first.join(h, _null_safe(first, h, key), "left_anti")
    cond = _null_safe(candidates, first, key) & (candidates[batch_order] == first["_first"])
    return candidates.join(first, cond, "left_semi")
