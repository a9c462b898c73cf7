"""Checks of the feed over time: revenue by day on both sides, and new prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.text import decimal_value, item_name, item_price_text, split_items
from tillflow.operators.cleaning import clean_sales
from tillflow.operators.normalize import TRANSACTION_COLUMNS, normalize_transactions
from tillflow.schemas import MONEY
from tillflow.sources.tables import Tables


def reconcile_branch_days(transactions: DataFrame, till_rows: DataFrame) -> DataFrame:
    """Revenue of each café and day in the warehouse, in all uploads, and in
    distinct sales of the uploads.

    Upload revenue above distinct revenue shows sales sent twice; warehouse
    revenue below it shows lost sales, above it doubled loads. Times are read
    as the legacy loader read them, so that a sale has the same day on both sides.
    """
    sent = normalize_transactions(clean_sales(till_rows, legacy=True)).select(*TRANSACTION_COLUMNS)
    exact, none = F.col("total_price").try_cast("decimal(20,6)"), F.lit(None).cast("decimal(20,6)")

    def side(sales: DataFrame, *amounts) -> DataFrame:
        return sales.select("branch_name", F.to_date("order_time").alias("sale_date"),
                            *[a.alias(n) for a, n in zip(amounts, ("warehouse", "upload", "distinct"))])

    # One aggregation of the copies gives both sums over the uploads.
    counted = sent.groupBy(*TRANSACTION_COLUMNS).agg(F.count("*").alias("copies"))
    both = side(transactions, exact, none, none).unionByName(
        side(counted, none, (exact * F.col("copies")).cast("decimal(20,6)"), exact))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return both.groupBy("branch_name", "sale_date").agg(
        total("warehouse").cast("double").alias("warehouse_revenue"),
        total("upload").cast("decimal(18,2)").alias("upload_revenue"),
        total("distinct").cast("decimal(18,2)").alias("distinct_revenue"))


def branch_daily_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return reconcile_branch_days(t.dw_transactions, t.till_rows)


def first_prices(till_rows: DataFrame) -> DataFrame:
    """For each product name and price, the first day it was sold at that
    price, and how many other prices the name had before that day."""
    items = clean_sales(till_rows).select(
        F.to_date("order_time").alias("day"), F.explode(split_items("order_products")).alias("item"))
    prices = (items.select("day", item_name("item").alias("product_name"), decimal_value(item_price_text("item"), MONEY).alias("price"))
              .where("price is not null").groupBy("product_name", "price").agg(F.min("day").alias("first_date")))
    by_day = Window.partitionBy("product_name").orderBy("first_date")
    return prices.withColumn("earlier_prices", (F.rank().over(by_day) - 1).cast("bigint"))


def product_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_prices(Tables(spark, base_dir).till_rows)
