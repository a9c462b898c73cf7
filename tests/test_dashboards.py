"""Dashboard metrics agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tillflow.plans import dashboards as D

CASES = [
    (D.best_branches, D.BEST_BRANCHES_SQL),
    (D.worst_products_by_units, D.WORST_PRODUCTS_BY_UNITS_SQL),
    (D.worst_products_by_revenue, D.WORST_PRODUCTS_BY_REVENUE_SQL),
    (D.average_spend, D.AVERAGE_SPEND_SQL),
    (D.average_spend_by_branch, D.AVERAGE_SPEND_BY_BRANCH_SQL),
    (D.daily_branch_revenue, D.DAILY_BRANCH_REVENUE_SQL),
    (D.hourly_sales_profile, D.HOURLY_SALES_PROFILE_SQL),
    (D.payment_mix, D.PAYMENT_MIX_SQL),
    (D.product_sales_by_branch, D.PRODUCT_SALES_BY_BRANCH_SQL),
    (D.price_history, D.PRICE_HISTORY_SQL),
    (D.warehouse_duplicate_orders, D.WAREHOUSE_DUPLICATE_ORDERS_SQL),
    (D.monthly_product_revenue, D.MONTHLY_PRODUCT_REVENUE_SQL),
    (D.basket_size_distribution, D.BASKET_SIZE_DISTRIBUTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def test_top_k_keeps_ranks(spark, small_dir):
    rows = D.best_branches(spark, small_dir, k=3).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == [1, 2, 3]
    assert rows[0]["revenue"] >= rows[1]["revenue"] >= rows[2]["revenue"]
