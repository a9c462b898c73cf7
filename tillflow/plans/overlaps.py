"""Uploads that carry largely the same orders, and warehouse rows without their counterpart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.keys import order_key
from tillflow.plans.loading import message_loads
from tillflow.session import checkpoint_root
from tillflow.sources.tables import Tables


def upload_orders(till_rows: DataFrame) -> DataFrame:
    """Each upload's distinct order keys, with a digest of the sales under each."""
    fields = ["order_time", "branch_name", "order_products", "total_price", "payment_method"]
    sale = F.md5(F.to_json(F.struct(*fields)))  # a null field is left out, an empty one isn't
    sales = till_rows.select("upload_id", order_key().alias("order_id"), sale.alias("sale")).where("order_id IS NOT NULL")
    # One café's sales of one minute: a small set.
    return sales.groupBy("upload_id", "order_id").agg(F.md5(F.array_join(F.array_sort(F.collect_set("sale")), "")).alias("sales"))


def overlapping_pairs(orders: DataFrame, uploads: DataFrame, threshold: float) -> DataFrame:
    """Pairs of uploads that share at least ``threshold`` of their orders.

    Two such uploads share one of their rarest orders: of n orders, those that
    come before the last ``threshold * n`` and one more. Only uploads that meet there
    are compared in full, so an order that many uploads hold brings few pairs.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    orders = orders.checkpoint()
    arrivals = uploads.select("upload_id", "object_key", F.struct("uploaded_at", "upload_id").alias("arrival"))
    spread = orders.groupBy("order_id").agg(F.count("*").alias("uploads"))
    upload = Window.partitionBy("upload_id")
    rarest = orders.join(spread, "order_id").select(
        "upload_id", "order_id", F.count("*").over(upload).alias("size"),
        F.row_number().over(upload.orderBy("uploads", "order_id")).alias("place"),
    ).where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1).join(arrivals, "upload_id")
    later, earlier = rarest.alias("later"), rarest.alias("earlier")
    pairs = later.join(earlier, (F.col("later.order_id") == F.col("earlier.order_id"))
                       & (F.col("later.arrival") > F.col("earlier.arrival"))
                       & (F.least("later.size", "earlier.size") >= F.greatest("later.size", "earlier.size") * threshold - 1e-9))
    pairs = pairs.select(
        F.col("later.upload_id").alias("upload_id"), F.col("earlier.upload_id").alias("earlier_upload_id"),
        (F.col("later.object_key") == F.col("earlier.object_key")).alias("same_key"),
        (F.col("later.size") + F.col("earlier.size")).alias("sizes")).distinct()
    before = orders.select(F.col("upload_id").alias("earlier_upload_id"), "order_id", F.col("sales").alias("sales_before"))
    shared = pairs.join(orders, "upload_id").join(before, ["earlier_upload_id", "order_id"]).groupBy(*pairs.columns).agg(
        F.count("*").alias("shared_orders"), F.count_if(F.col("sales") != F.col("sales_before")).alias("changed_orders"))
    similarity = F.col("shared_orders") / (F.col("sizes") - F.col("shared_orders"))
    return shared.withColumn("similarity", similarity).where(F.col("similarity") >= threshold).select(
        "upload_id", "earlier_upload_id", "same_key", "shared_orders", "changed_orders", "similarity")


def overlapping_uploads(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Uploads that carry largely the same orders as an earlier one, whatever their key."""
    checkpoint_root(spark)
    t = Tables(spark, base_dir)
    return overlapping_pairs(upload_orders(t.till_rows), t.uploads, threshold)


def orphans(products: DataFrame, basket: DataFrame, transactions: DataFrame) -> DataFrame:
    """Ids that one warehouse table holds and its counterpart doesn't.

    Both sides are counted in one aggregation, so a common id needs no join.
    """
    def ids(rows: DataFrame, column: str, basket_rows: int) -> DataFrame:
        return rows.select(F.lit(column).alias("kind"), F.col(column).alias("id"), F.lit(basket_rows).alias("in_basket"))

    held = (ids(basket, "order_id", 1).unionByName(ids(transactions, "order_id", 0))
            .unionByName(ids(basket, "product_id", 1)).unionByName(ids(products, "product_id", 0)))
    counts = held.groupBy("kind", "id").agg(F.count("*").alias("rows"), F.sum("in_basket").alias("in_basket"))
    only_basket, order = F.col("in_basket") == F.col("rows"), F.col("kind") == "order_id"
    problem = (F.when(only_basket & order, "basket_without_sale").when(only_basket, "basket_without_product")
               .when((F.col("in_basket") == 0) & order, "sale_without_basket"))
    return counts.select(problem.alias("problem"), "id", "rows").where("problem IS NOT NULL")


def warehouse_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows without their counterpart once the queue's messages are loaded."""
    checkpoint_root(spark)
    t = Tables(spark, base_dir)
    held = {"products": t.dw_products, "baskets": t.dw_basket, "transactions": t.dw_transactions}
    loaded = message_loads(t.load_messages, t.staged_files, held, materialize=True)
    return orphans(
        t.dw_products.select("product_id").unionByName(loaded["products"].select("product_id")),
        t.dw_basket.select("order_id", "product_id").unionByName(loaded["basket"].select("order_id", "product_id")),
        t.dw_transactions.select("order_id").unionByName(loaded["transactions"].select("order_id")))


# Reference SQL (DuckDB dialect): every pair of uploads that shares an order is compared.
OVERLAPPING_UPLOADS_SQL = """
WITH s AS (
  SELECT DISTINCT upload_id, md5(order_time || branch_name) AS order_id,
         {'t': order_time, 'b': branch_name, 'p': order_products, 'v': total_price, 'm': payment_method}::VARCHAR AS sale
  FROM till_rows WHERE order_time IS NOT NULL AND branch_name IS NOT NULL),
o AS (SELECT upload_id, order_id, list_sort(list(sale)) AS sales FROM s GROUP BY ALL),
n AS (SELECT upload_id, object_key, uploaded_at, count(*) AS size FROM o JOIN uploads USING (upload_id) GROUP BY ALL),
p AS (
  SELECT a.upload_id, b.upload_id AS earlier_upload_id, count(*) AS shared_orders,
         count(*) FILTER (WHERE a.sales <> b.sales) AS changed_orders
  FROM o a JOIN o b ON a.order_id = b.order_id AND a.upload_id <> b.upload_id GROUP BY ALL)
SELECT p.upload_id, earlier_upload_id, x.object_key = y.object_key AS same_key, shared_orders, changed_orders,
       shared_orders / (x.size + y.size - shared_orders) AS similarity
FROM p JOIN n x ON x.upload_id = p.upload_id JOIN n y ON y.upload_id = earlier_upload_id
WHERE (x.uploaded_at, x.upload_id) > (y.uploaded_at, y.upload_id) AND shared_orders / (x.size + y.size - shared_orders) >= 0.5
"""
