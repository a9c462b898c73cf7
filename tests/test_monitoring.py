"""Hand-worked answers of the monitoring queries, on made-up sales."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillflow.plans.monitoring import first_prices, reconcile_branch_days

LINE = ("upload_id long, line_no int, order_time string, branch_name string, customer_name string, "
        "order_products string, total_price string, payment_method string, card_number string")


def lines(spark, *rows):
    full = [(u, n, time, branch, "x", items, total, "CASH", None) for n, (u, time, branch, items, total) in enumerate(rows, 1)]
    return spark.createDataFrame(full, LINE)


def test_reconciliation(spark):
    sent = lines(
        spark,
        (1, "13/03/2022 08:00", "Fendale", "Tea - 2.0", "2.00"),
        (2, "13/03/2022 08:00", "Fendale", "Tea - 2.0", "2.00"),  # the same file sent again
        (1, "14/03/2022 08:00", "Fendale", "Tea - 2.0", "3.50"),
        (1, "never", "Fendale", "Tea - 2.0", "9.00"))
    held = spark.createDataFrame([
        ("Fendale", "a", dt.datetime(2022, 3, 13, 8), 2.0, "CASH"), ("Fendale", "a", dt.datetime(2022, 3, 13, 8), 2.0, "CASH"),
        ("Oxby", "b", None, None, "CARD")],
        "branch_name string, order_id string, order_time timestamp_ntz, total_price double, payment_method string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reconcile_branch_days(held, sent).collect()}
    assert got == {
        ("Fendale", dt.date(2022, 3, 13)): (4.0, D("4.00"), D("2.00")),
        ("Fendale", dt.date(2022, 3, 14)): (0.0, D("3.50"), D("3.50")),
        ("Oxby", None): (0.0, D("0.00"), D("0.00"))}


def test_first_prices(spark):
    sent = lines(
        spark,
        (2, "20/03/2022 08:00", "Fendale", "Tea - 2.50, Water", "2.50"),
        (1, "13/03/2022 08:00", "Oxby", "Tea - 2.5, Tea - 2.0", "4.50"),
        (3, "01/04/2022 09:00", "Oxby", "Tea - 3, Tea - 2.0, Cake - slice - 4.1", "9.10"))
    got = {(r.product_name, r.price): (r.first_date, r.earlier_prices) for r in first_prices(sent).collect()}
    assert got == {
        ("Tea", D("2.50")): (dt.date(2022, 3, 13), 0), ("Tea", D("2.00")): (dt.date(2022, 3, 13), 0),
        ("Tea", D("3.00")): (dt.date(2022, 4, 1), 2), ("Cake - slice", D("4.10")): (dt.date(2022, 4, 1), 0)}
    assert first_prices(sent.where(F.lit(False))).count() == 0
