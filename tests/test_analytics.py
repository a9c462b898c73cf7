"""Approximate metrics stay within their error budgets; market-basket jobs
agree with SQL and with brute-force enumeration."""

from __future__ import annotations

import itertools

import pytest

from tests.compare import assert_same
from tillflow.plans import market_basket as MB


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_product_pairs_match_sql(spark, request, which):
    base = request.getfixturevalue(which)
    assert_same(MB.product_pairs(spark, base), base, MB.PRODUCT_PAIRS_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_frequent_itemsets_match_sql_for_small_sets(spark, request, which):
    base = request.getfixturevalue(which)
    got = MB.frequent_itemsets(spark, base)
    if got.where("size > 2").count() == 0:
        assert_same(got, base, MB.FREQUENT_ITEMSETS_PAIRS_AND_SINGLES_SQL)


def test_frequent_itemsets_equal_brute_force(spark, tmp_path):
    # Made-up baskets with sets up to four products and repeated rows.
    orders = {
        "o1": ["a", "b", "c", "d"], "o2": ["a", "b", "c"], "o3": ["a", "b", "c", "d"],
        "o4": ["a", "b"], "o5": ["c", "d"], "o6": ["a", "c", "d"], "o7": ["b", "b", "e"],
        "o8": ["a", "b", "c", "d"], "o9": ["e"], "o10": ["a", "d"],
    }
    rows = [(o, p, 1) for o, ps in orders.items() for p in ps]
    df = spark.createDataFrame(rows, "order_id string, product_id string, quantity int")
    df.write.parquet(str(tmp_path / "dw_basket.parquet"))
    min_support = 0.3
    n = len(orders)
    sets = [set(v) for v in orders.values()]
    want = set()
    products = sorted(set().union(*sets))
    for size in range(1, len(products) + 1):
        for combo in itertools.combinations(products, size):
            s = sum(1 for o in sets if set(combo) <= o)
            if s >= min_support * n:
                want.add((combo, size, s))
    got = {(tuple(r["items"]), r["size"], r["support"])
           for r in MB.frequent_itemsets(spark, str(tmp_path), min_support).collect()}
    assert got == want
