"""Overlapping uploads, warehouse rows without a counterpart, and labels with one spelling."""

from __future__ import annotations

import datetime as dt

import pytest
from tillflow.plans import loading, overlaps
from tillflow.sources.tables import Tables

SALE = "branch_name string, payment_method string"


def test_overlap_at_the_threshold(spark):
    # Made-up order keys; every upload holds "x".
    sets = {1: "xab", 2: "xabc", 3: "xcd", 4: "xefgh", 5: "xab"}
    orders = spark.createDataFrame([(u, k, "new" if (u, k) == (5, "a") else "s") for u, keys in sets.items() for k in keys],
                                   "upload_id long, order_id string, sales string")
    day = dt.datetime(2022, 3, 14)
    uploads = spark.createDataFrame([(u, "a" if u in (1, 5) else str(u), day) for u in sets],
                                    "upload_id long, object_key string, uploaded_at timestamp_ntz")
    for threshold in (0.2, 0.4, 0.75, 1.0):
        want = {(a, b): len(set(sets[a]) & set(sets[b])) / len(set(sets[a]) | set(sets[b])) for a in sets for b in sets if a > b}
        got = overlaps.overlapping_pairs(orders, uploads, threshold).collect()
        assert {(r.upload_id, r.earlier_upload_id): r.similarity for r in got} == {k: v for k, v in want.items() if v >= threshold}
    assert [tuple(r)[2:5] for r in got] == [(True, 3, 1)]


def test_orphans_of_the_loaded_warehouse(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    held = {"products": t.dw_products, "baskets": t.dw_basket, "transactions": t.dw_transactions}
    loaded = loading.message_loads(t.load_messages, t.staged_files, held)

    def ids(table, target, column):
        return [r[0] for r in getattr(t, table).select(column).collect() + loaded[target].select(column).collect()]
    basket, items = ids("dw_basket", "basket", "order_id"), ids("dw_basket", "basket", "product_id")
    sales, products = ids("dw_transactions", "transactions", "order_id"), ids("dw_products", "products", "product_id")
    want = {(problem, i, here.count(i)) for problem, here, there in (
        ("basket_without_sale", basket, sales), ("sale_without_basket", sales, basket), ("basket_without_product", items, products))
        for i in set(here) - set(there)}
    got = [tuple(r) for r in overlaps.warehouse_orphans(spark, tiny_dir).collect()]
    assert set(got) == want and len(got) == len(want)
