"""Hand-built till lines covering the awkward cases, in both modes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.functions.keys import order_key
from tillflow.functions.times import parse_day_first, parse_legacy
from tillflow.operators import cleaning, normalize
from tillflow.schemas import RAW_FIELDS

# Made-up till lines: names and card values are invented for the test.
EDGE_LINES = [
    ("13/03/2022 08:00", "Northgate", "Test A", "Tea - 1.50, Tea - 1.50, Mocha - Mint - 3.00", "6.0", "CARD", "TEST-1"),
    ("13/03/2022 08:05", "Northgate", None, "Tea - 1.50", "1.5", "CASH", None),
    ("13/03/2022 08:10", "Northgate", "Test C", "Tea - 1.50", "1.5", "CARD", "TEST-3"),
    ("13/03/2022 08:10", "Northgate", "Test D", "Mocha - Mint - 3.00", "3.0", "CASH", None),
    ("01/04/2022 09:00", "King's Quay", "Test E", "Tea - 1.60", "1.6", "CASH", None),
    ("13/03/2022 08:15", "Northgate", "Test F", "Tea - 1.50, Water", "1.5", "CASH", None),
    ("13/03/2022 08:20", "Northgate", "Test G", "Tea - 1.50", None, "CASH", None),
    ("13/03/2022 08:25", "NA", "Test H", "Tea - 1.50", "1.5", "CASH", None),
    ("13/03/2022 08:30", "Northgate", "Test I", "Tea - 1.50", "1.5", "CASH", None),
    ("13/03/2022 08:30", "Northgate", "Test J", "Tea - 1.50", "1.5", "CASH", None),
]

SCHEMA = "upload_id bigint, line_no int, " + ", ".join(f"{f} string" for f in RAW_FIELDS)


@pytest.fixture()
def edge(spark):
    rows = [(1, i + 1, *r) for i, r in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, SCHEMA)


def test_default_mode_totals(edge):
    sales = cleaning.clean_sales(edge)
    tx = normalize.normalize_transactions(sales)
    basket = normalize.normalize_basket(sales)
    products = normalize.normalize_products(sales)
    assert tx.count() == 7
    assert tx.agg(F.sum("total_price")).first()[0] == Decimal("16.60")
    assert basket.count() == 8
    assert basket.agg(F.sum("quantity")).first()[0] == 10
    assert products.count() == 3
    names = {r["product_name"] for r in products.collect()}
    assert names == {"Tea", "Mocha - Mint"}
    king = tx.where(F.col("branch_name") == "King's Quay").first()
    assert king["order_time"] == dt.datetime(2022, 4, 1, 9, 0)


def test_legacy_mode_multiplies_shared_keys_and_reads_month_first(edge):
    sales = cleaning.clean_sales(edge, legacy=True)
    basket = normalize.normalize_basket(sales, legacy=True)
    assert basket.agg(F.sum("quantity")).first()[0] == 14
    single = normalize.normalized_rows(sales, legacy=True).where("data_type = 'baskets'")
    assert single.agg(F.sum("quantity")).first()[0] == 14
    king = normalize.normalize_transactions(sales).where(F.col("branch_name") == "King's Quay").first()
    assert king["order_time"] == dt.datetime(2022, 1, 4, 9, 0)


def test_default_quantities_sum_to_priced_items(edge):
    sales = cleaning.clean_sales(edge)
    items = normalize.sale_items(sales).where("priced").count()
    assert normalize.normalize_basket(sales).agg(F.sum("quantity")).first()[0] == items


def test_rejects_have_reasons_and_no_personal_fields(spark, edge):
    rows = edge.select("upload_id", "line_no", cleaning.reject_reason().alias("r")).where("r IS NOT NULL")
    assert {(r["line_no"], r["r"]) for r in rows.collect()} == {(7, "missing_field"), (8, "missing_field")}


def test_odd_times_and_prices(spark):
    # Made-up lines: bad time, non-numeric and pound-sign totals, doubled quotes,
    # non-ASCII items, a name over 50 bytes, an item without a price.
    lines = [
        ("31/02/2022 10:00", "A", None, "Tea - 1.50", "1.5", "CASH", None),
        ("13/03/2022 24:00", "A", None, "Tea - 1.50", "1.5", "CASH", None),
        ("2022-03-13 10:00", "A", None, "Tea - 1.50", "1.5", "CASH", None),
        ("13/03/2022 10:01", "A", None, "Tea - 1.50", "£1.50", "CASH", None),
        ("13/03/2022 10:02", "A", None, "Tea - 1.50", "1,50", "CASH", None),
        ("13/03/2022 10:03", "A", None, 'Say ""hi"" - 2.00', "2.0", "CASH", None),
        ("13/03/2022 10:04", "A", None, "Crème brûlée latte - 3.05", "3.05", "CASH", None),
        ("13/03/2022 10:05", "A", None, "X" * 51 + " - 1.00", "1.0", "CASH", None),
        ("13/03/2022 10:06", "A", None, "Tap water, Tea - 2.5, Tea - 2.50", "5", "CARD", None),
        ("1/3/2022 7:05", "A", None, "Tea - 1.50", "1.5", "CASH", None),
    ]
    df = spark.createDataFrame([(1, i + 1, *r) for i, r in enumerate(lines)], SCHEMA)
    sales = cleaning.clean_sales(df)
    assert sorted(r["line_no"] for r in sales.collect()) == [6, 7, 8, 9, 10]
    first = sales.where("line_no = 10").first()
    assert first["order_time"] == dt.datetime(2022, 3, 1, 7, 5)
    products = normalize.normalize_products(sales)
    # '2.5' and '2.50' are different item texts: two products, equal price.
    tea = products.where((F.col("product_name") == "Tea") & (F.col("product_price") == 2.5)).collect()
    assert len(tea) == 2 and len({r["product_id"] for r in tea}) == 2
    assert products.where(F.col("product_name") == "X" * 51).count() == 1
    assert normalize.normalize_products(sales, max_name_bytes=50).where(
        F.col("product_name") == "X" * 51).count() == 0


def test_zoneless_parsing_ignores_the_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        df = spark.createDataFrame([("28/03/2021 01:30",), ("03/28/2021 01:30",)], "t string")
        got = [(r[0], r[1]) for r in df.select(parse_day_first("t"), parse_legacy("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got[0] == (dt.datetime(2021, 3, 28, 1, 30), dt.datetime(2021, 3, 28, 1, 30))
    assert got[1] == (None, dt.datetime(2021, 3, 28, 1, 30))


def test_order_key_matches_known_vectors(spark):
    df = spark.createDataFrame([("25/08/2021 09:00", "Chesterfield"), ("25/08/2021 10:27", "Chesterfield")],
                               "order_time string, branch_name string")
    got = [r[0] for r in df.select(order_key()).collect()]
    assert got == ["843ec72244cb05f9a69c11ddbbc0c38d", "feac750a16d0c94137718c00d1d8bbfa"]
