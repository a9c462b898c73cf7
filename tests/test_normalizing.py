"""Normalising jobs agree with their reference SQL on the sample and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tillflow.plans import normalizing as N

CASES = [
    (N.scan_raw_sales, N.SCAN_RAW_SALES_SQL),
    (N.drop_personal_data, N.DROP_PERSONAL_DATA_SQL),
    (N.drop_incomplete, N.DROP_INCOMPLETE_SQL),
    (N.clean_sales, N.CLEAN_SALES_SQL),
    (N.order_key, N.ORDER_KEY_SQL),
    (N.product_key, N.PRODUCT_KEY_SQL),
    (N.parse_order_time, N.PARSE_ORDER_TIME_SQL),
    (N.explode_basket, N.EXPLODE_BASKET_SQL),
    (N.split_name_price, N.SPLIT_NAME_PRICE_SQL),
    (N.normalize_transactions, N.NORMALIZE_TRANSACTIONS_SQL),
    (N.normalize_transactions_compat, N.NORMALIZE_TRANSACTIONS_COMPAT_SQL),
    (N.normalize_basket, N.NORMALIZE_BASKET_SQL),
    (N.normalize_basket_compat, N.NORMALIZE_BASKET_COMPAT_SQL),
    (N.normalize_products, N.NORMALIZE_PRODUCTS_SQL),
    (N.product_catalog, N.PRODUCT_CATALOG_SQL),
    (N.attach_order_header, N.ATTACH_ORDER_HEADER_SQL),
    (N.quarantine_rejects, N.QUARANTINE_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)
