"""Ordered insert-only loads agree with their reference SQL and with a
one-upload-at-a-time simulation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tillflow.operators.first_wins import first_batch_rows
from tillflow.plans import incremental as I

CASES = [
    (I.ordered_incremental_load, I.ORDERED_INCREMENTAL_LOAD_SQL),
    (I.rebuild_transactions_from_archive, I.REBUILD_TRANSACTIONS_FROM_ARCHIVE_SQL),
    (I.rebuild_basket_from_archive, I.REBUILD_BASKET_FROM_ARCHIVE_SQL),
    (I.new_products, I.NEW_PRODUCTS_SQL),
    (I.new_basket_rows, I.NEW_BASKET_ROWS_SQL),
    (I.new_transactions, I.NEW_TRANSACTIONS_SQL),
    (I.direct_load_uploads, I.DIRECT_LOAD_UPLOADS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def _sequential(rows, key_len):
    """Brute force: apply batches one by one to a set of held keys."""
    held, out = set(), []
    for batch in sorted({r[0] for r in rows}):
        mine = [r for r in rows if r[0] == batch]
        new = [r for r in mine if r[1:1 + key_len] not in held]
        out.extend(new)
        held.update(r[1:1 + key_len] for r in mine)
    return sorted(out, key=repr)


def test_first_batch_rows_equals_sequential_loading(spark):
    # Batches 1-4, keys with repeats inside and across batches, a null key.
    rows = [
        (1, "a", 1), (1, "a", 2), (1, "b", 3),
        (2, "a", 4), (2, "c", 5), (2, "c", 6),
        (3, None, 7), (3, "d", 8),
        (4, None, 9), (4, "b", 10), (4, "e", 11),
    ]
    df = spark.createDataFrame(rows, "batch int, k string, v int")
    got = sorted([tuple(r) for r in first_batch_rows(df, ["k"], "batch").collect()], key=repr)
    assert got == _sequential(rows, 1)
    held = spark.createDataFrame([("e",)], "k string")
    got_held = {tuple(r) for r in first_batch_rows(df, ["k"], "batch", held).collect()}
    assert (4, "e", 11) not in got_held and (4, "b", 10) not in got_held
    assert (3, "d", 8) in got_held


def test_replay_of_an_upload_adds_nothing(spark, small_dir):
    full = I.rebuild_transactions_from_archive(spark, small_dir)
    counts = full.groupBy("order_id").agg(F.countDistinct("upload_id").alias("n"))
    assert counts.where("n > 1").count() == 0
