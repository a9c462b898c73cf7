"""Dashboard metrics over the warehouse tables.

Each metric aggregates first: Spark computes partial aggregates per task, so
a branch or product holding a large share of rows is collapsed on the map
side and only small partial results are shuffled. Rankings and shares are
computed over the aggregated rows (one row per branch, product or order
size), never over raw sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.operators.positions import number_rows
from tillflow.sources.tables import Tables


def _revenue(col: str = "total_price") -> Column:
    # Decimal sums are exact: equal revenues stay equal in whatever order rows arrive.
    return F.coalesce(F.sum(F.col(col).try_cast("decimal(20,6)")), F.lit(0)).cast("double")


def _rank(*order: Column) -> Column:
    # The window runs over already-aggregated rows (one per branch or product).
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def branch_revenue(transactions: DataFrame) -> DataFrame:
    """Sales rows and revenue per branch, ranked best first."""
    agg = transactions.groupBy("branch_name").agg(
        F.count(F.lit(1)).alias("sales"), _revenue().alias("revenue"))
    return agg.select("branch_name", "sales", "revenue",
                      _rank(F.desc("revenue"), F.asc("branch_name")).alias("rank"))


def best_branches(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Cafés by revenue, best first; with ``k``, the top k only."""
    out = branch_revenue(Tables(spark, base_dir).dw_transactions)
    return out if k is None else out.where(F.col("rank") <= k)


def unique_products(products: DataFrame) -> DataFrame:
    """One row per product id: the smallest (name, price), nulls last."""
    pick = F.min(F.struct(
        F.col("product_name").isNull().alias("n0"), F.col("product_name").alias("product_name"),
        F.col("product_price").isNull().alias("p0"), F.col("product_price").alias("product_price"),
    ))
    return products.groupBy("product_id").agg(pick.alias("p")).select(
        "product_id", "p.product_name", "p.product_price")


def product_units(basket: DataFrame) -> DataFrame:
    """Sum of non-null quantities per product id."""
    return basket.groupBy("product_id").agg(F.sum("quantity").alias("units"))


def _product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    products = unique_products(t.dw_products)
    units = product_units(t.dw_basket)
    return products.join(units, "product_id", "left").select(
        "product_id", "product_name", "product_price",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"))


def _worst(sales: DataFrame, k: int | None, *order: str) -> DataFrame:
    """``sales`` with their ``rank``; a whole catalogue is ranked range by range."""
    if k is None:
        return number_rows(sales, "rank", *order).withColumn("rank", F.col("rank").cast("int"))
    return sales.orderBy(*order).limit(k).withColumn("rank", _rank(*map(F.col, order)))


def worst_products_by_units(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Products by units sold, worst first, unsold products included."""
    revenue = (F.col("units") * F.col("product_price")).cast("double").alias("revenue")
    s = _product_sales(spark, base_dir).select("product_id", "product_name", "units", revenue)
    return _worst(s, k, "units", "product_id")


def worst_products_by_revenue(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Products by revenue, worst first; a null price counts as no revenue."""
    revenue = F.coalesce(F.col("units") * F.col("product_price"), F.lit(0.0)).cast("double").alias("revenue")
    s = _product_sales(spark, base_dir).select("product_id", "product_name", "units", revenue)
    return _worst(s, k, "revenue", "units", "product_id")


def average_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average total per sale row over the whole sales table."""
    t = Tables(spark, base_dir).dw_transactions
    agg = t.agg(F.count("total_price").alias("sales"), _revenue().alias("revenue"))
    return agg.select(
        "sales", "revenue",
        F.when(F.col("sales") > 0, F.col("revenue") / F.col("sales")).alias("avg_spend"))


def average_spend_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average total per sale row for each café and payment method."""
    t = Tables(spark, base_dir).dw_transactions
    return t.groupBy("branch_name", "payment_method").agg(
        F.count("total_price").alias("sales"),
        F.avg("total_price").cast("double").alias("avg_spend"))


def daily_branch_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows and revenue per café and calendar day."""
    t = Tables(spark, base_dir).dw_transactions
    return t.groupBy("branch_name", F.to_date("order_time").alias("sale_date")).agg(
        F.count(F.lit(1)).alias("sales"), _revenue().alias("revenue"))


def hourly_sales_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per café and hour of day, with each hour's share of the café."""
    t = Tables(spark, base_dir).dw_transactions
    agg = t.where(F.col("order_time").isNotNull()).groupBy(
        "branch_name", F.hour("order_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("sales"), _revenue().alias("revenue"))
    branch = Window.partitionBy("branch_name")
    return agg.select("branch_name", "hour", "sales", "revenue",
                      (F.col("sales") / F.sum("sales").over(branch)).alias("share"))


def payment_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each payment method in each café's sales and revenue."""
    t = Tables(spark, base_dir).dw_transactions
    agg = t.groupBy("branch_name", "payment_method").agg(
        F.count(F.lit(1)).alias("sales"), _revenue().alias("revenue"))
    branch = Window.partitionBy("branch_name")
    branch_rev = F.sum("revenue").over(branch)
    return agg.select(
        "branch_name", "payment_method", "sales", "revenue",
        (F.col("sales") / F.sum("sales").over(branch)).alias("sales_share"),
        F.when(branch_rev != 0, F.col("revenue") / branch_rev).alias("revenue_share"))


def order_branch(transactions: DataFrame) -> DataFrame:
    """One branch per order key: the smallest branch name on its rows."""
    return transactions.groupBy("order_id").agg(F.min("branch_name").alias("branch_name"))


def product_sales_by_branch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and orders of each product in each café.

    Orders are first reduced to one branch each, so repeated sales rows of
    an order never multiply its basket rows.
    """
    t = Tables(spark, base_dir)
    per_order = t.dw_basket.join(order_branch(t.dw_transactions), "order_id").groupBy(
        "branch_name", "product_id", "order_id").agg(F.sum("quantity").alias("q"))
    return per_order.groupBy("branch_name", "product_id").agg(
        F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("orders"))


def price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids and prices carried by each product name."""
    p = Tables(spark, base_dir).dw_products.where(F.col("product_name").isNotNull())
    return p.groupBy("product_name").agg(
        F.countDistinct("product_id").alias("ids"),
        F.countDistinct("product_price").alias("prices"),
        F.min("product_price").cast("double").alias("min_price"),
        F.max("product_price").cast("double").alias("max_price"))


def warehouse_duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order keys on more than one warehouse sales row."""
    t = Tables(spark, base_dir).dw_transactions
    cols = ["branch_name", "order_time", "total_price", "payment_method"]
    n = F.count(F.lit(1))

    def same(c: str) -> Column:
        # All rows null in c, or all non-null and equal.
        return (F.count(c) == 0) | ((F.count(c) == n) & (F.min(c) == F.max(c)))

    agg = t.groupBy("order_id").agg(
        n.alias("rows"),
        F.countDistinct("total_price").alias("totals"),
        *[same(c).alias(f"_s_{c}") for c in cols])
    identical = F.col("_s_" + cols[0])
    for c in cols[1:]:
        identical = identical & F.col("_s_" + c)
    return agg.where(F.col("rows") >= 2).select("order_id", "rows", "totals", identical.alias("identical"))


def order_month(transactions: DataFrame) -> DataFrame:
    """Month (first day) of each order key's earliest non-null time."""
    return transactions.where(F.col("order_time").isNotNull()).groupBy("order_id").agg(
        F.trunc(F.to_date(F.min("order_time")), "month").alias("month"))


def monthly_product_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units and revenue of each product per calendar month."""
    t = Tables(spark, base_dir)
    products = unique_products(t.dw_products)
    per = t.dw_basket.join(order_month(t.dw_transactions), "order_id").groupBy(
        "product_id", "month").agg(F.sum("quantity").alias("units"))
    return per.join(products, "product_id").select(
        "product_id", "month",
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("units"),
        (F.coalesce(F.col("units"), F.lit(0)) * F.col("product_price")).cast("double").alias("revenue"))


def basket_size_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of orders having each total number of units."""
    b = Tables(spark, base_dir).dw_basket
    per_order = b.groupBy("order_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"))
    return per_order.groupBy("units").agg(F.count(F.lit(1)).alias("orders"))


# Reference SQL (DuckDB dialect) of the metrics above.

BEST_BRANCHES_SQL = """
SELECT branch_name, count(*) AS sales, coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       CAST(row_number() OVER (ORDER BY coalesce(sum(total_price), 0) DESC, branch_name) AS INTEGER) AS rank
FROM dw_transactions GROUP BY branch_name
"""

_UNIQUE_PRODUCTS_SQL = """
up AS (SELECT product_id, product_name, product_price FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id
           ORDER BY product_name NULLS LAST, product_price NULLS LAST) AS rn FROM dw_products)
  WHERE rn = 1),
pu AS (SELECT product_id, sum(quantity) AS units FROM dw_basket GROUP BY product_id),
ps AS (SELECT up.product_id, product_name, product_price, coalesce(units, 0)::BIGINT AS units
       FROM up LEFT JOIN pu USING (product_id))
"""

WORST_PRODUCTS_BY_UNITS_SQL = f"""
WITH {_UNIQUE_PRODUCTS_SQL}
SELECT product_id, product_name, units, (units * product_price)::DOUBLE AS revenue,
       CAST(row_number() OVER (ORDER BY units, product_id) AS INTEGER) AS rank
FROM ps
"""

WORST_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {_UNIQUE_PRODUCTS_SQL}
SELECT product_id, product_name, units, coalesce(units * product_price, 0)::DOUBLE AS revenue,
       CAST(row_number() OVER (ORDER BY coalesce(units * product_price, 0), units, product_id)
            AS INTEGER) AS rank
FROM ps
"""

AVERAGE_SPEND_SQL = """
SELECT count(total_price) AS sales, coalesce(sum(total_price), 0)::DOUBLE AS revenue,
       CASE WHEN count(total_price) > 0 THEN sum(total_price) / count(total_price) END AS avg_spend
FROM dw_transactions
"""

AVERAGE_SPEND_BY_BRANCH_SQL = """
SELECT branch_name, payment_method, count(total_price) AS sales, avg(total_price) AS avg_spend
FROM dw_transactions GROUP BY ALL
"""

DAILY_BRANCH_REVENUE_SQL = """
SELECT branch_name, CAST(order_time AS DATE) AS sale_date, count(*) AS sales,
       coalesce(sum(total_price), 0)::DOUBLE AS revenue
FROM dw_transactions GROUP BY ALL
"""

HOURLY_SALES_PROFILE_SQL = """
SELECT branch_name, hour, sales, revenue, sales / sum(sales) OVER (PARTITION BY branch_name) AS share
FROM (SELECT branch_name, CAST(hour(order_time) AS INTEGER) AS hour, count(*) AS sales,
             coalesce(sum(total_price), 0)::DOUBLE AS revenue
      FROM dw_transactions WHERE order_time IS NOT NULL GROUP BY ALL)
"""

PAYMENT_MIX_SQL = """
SELECT branch_name, payment_method, sales, revenue,
       sales / sum(sales) OVER (PARTITION BY branch_name) AS sales_share,
       CASE WHEN sum(revenue) OVER (PARTITION BY branch_name) <> 0
            THEN revenue / sum(revenue) OVER (PARTITION BY branch_name) END AS revenue_share
FROM (SELECT branch_name, payment_method, count(*) AS sales,
             coalesce(sum(total_price), 0)::DOUBLE AS revenue
      FROM dw_transactions GROUP BY ALL)
"""

PRODUCT_SALES_BY_BRANCH_SQL = """
WITH ob AS (SELECT order_id, min(branch_name) AS branch_name FROM dw_transactions GROUP BY order_id)
SELECT branch_name, product_id, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT order_id) AS orders
FROM dw_basket JOIN ob USING (order_id) GROUP BY ALL
"""

PRICE_HISTORY_SQL = """
SELECT product_name, count(DISTINCT product_id) AS ids, count(DISTINCT product_price) AS prices,
       min(product_price)::DOUBLE AS min_price, max(product_price)::DOUBLE AS max_price
FROM dw_products WHERE product_name IS NOT NULL GROUP BY product_name
"""

WAREHOUSE_DUPLICATE_ORDERS_SQL = """
SELECT order_id, count(*) AS rows, count(DISTINCT total_price) AS totals,
       count(DISTINCT (branch_name, order_time, total_price, payment_method)) = 1 AS identical
FROM dw_transactions GROUP BY order_id HAVING count(*) >= 2
"""

MONTHLY_PRODUCT_REVENUE_SQL = f"""
WITH {_UNIQUE_PRODUCTS_SQL},
om AS (SELECT order_id, date_trunc('month', min(order_time))::DATE AS month
       FROM dw_transactions WHERE order_time IS NOT NULL GROUP BY order_id)
SELECT product_id, month, coalesce(sum(quantity), 0)::BIGINT AS units,
       (coalesce(sum(quantity), 0) * any_value(product_price))::DOUBLE AS revenue
FROM dw_basket JOIN om USING (order_id) JOIN up USING (product_id)
GROUP BY product_id, month
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
SELECT units, count(*) AS orders
FROM (SELECT order_id, coalesce(sum(quantity), 0)::BIGINT AS units FROM dw_basket GROUP BY order_id)
GROUP BY units
"""
