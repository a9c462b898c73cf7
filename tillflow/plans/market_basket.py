"""Market-basket analysis of the warehouse basket table.

An order is a distinct order key with the set of distinct products on its
basket rows (quantities ignored). Both jobs first reduce orders to their
product sets and count identical sets, so the expensive step runs once per
distinct basket composition rather than once per order. A product set is
bounded by the product catalogue, which is menu-sized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import checkpoint_root
from tillflow.sources.tables import Tables


def order_sets(basket: DataFrame) -> DataFrame:
    """(order_id, items): each order's sorted array of distinct product ids."""
    pairs = basket.select("order_id", "product_id").distinct()
    return pairs.groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))


def basket_compositions(basket: DataFrame) -> DataFrame:
    """(items, orders): distinct product sets with the number of orders."""
    return order_sets(basket).groupBy("items").agg(F.count(F.lit(1)).alias("orders"))


def pair_counts(basket: DataFrame) -> DataFrame:
    """Orders containing each unordered pair of distinct products."""
    comps = basket_compositions(basket).where(F.size("items") >= 2)
    idx = comps.select("items", "orders", F.posexplode("items").alias("i", "product_a"))
    pairs = idx.select(
        "orders", "product_a",
        F.explode(F.slice("items", F.col("i") + 2, F.size("items"))).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders"))


def product_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many orders contain each pair of products."""
    return pair_counts(Tables(spark, base_dir).dw_basket)


def frequent_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.01) -> DataFrame:
    """Every product set contained in at least ``min_support`` of the orders.

    Level-wise (Apriori). Level 1 counts single products. A candidate of
    size k+1 joins two frequent k-sets sharing their first k-1 items and is
    kept only if all its k-subsets are frequent. Its support is counted
    against the distinct basket compositions (weighted by their orders):
    an equi-join on the candidate's first product, then an array
    containment test. Each level is checkpointed, so lineage stays short;
    the driver loops over levels only, never over rows.
    """
    checkpoint_root(spark)
    basket = Tables(spark, base_dir).dw_basket
    # Compositions feed the order count, level 1 and the index: compute once.
    comps = basket_compositions(basket).checkpoint()
    n_orders = comps.select(F.sum("orders")).first()[0] or 0
    threshold = min_support * n_orders
    singles = comps.select(F.explode("items").alias("p"), "orders").groupBy("p").agg(
        F.sum("orders").alias("support")).where(F.col("support") >= threshold)
    frequent_products = singles.select("p")
    # Compositions indexed by each of their frequent products.
    by_first = comps.select(F.explode("items").alias("first"), "items", "orders").join(
        frequent_products.withColumnRenamed("p", "first"), "first", "left_semi").checkpoint()
    level = singles.select(F.array("p").alias("items"), "support").checkpoint()
    result = level
    k = 1
    while not level.isEmpty():
        cur = level.select("items")
        left = cur.select(F.slice("items", 1, k - 1).alias("prefix"), F.element_at("items", -1).alias("a"))
        right = cur.select(F.slice("items", 1, k - 1).alias("prefix"), F.element_at("items", -1).alias("b"))
        cand = left.join(right, "prefix").where(F.col("a") < F.col("b")).select(
            F.concat("prefix", F.array("a", "b")).alias("cand"))
        if k >= 2:
            subsets = cand.select("cand", F.posexplode("cand").alias("drop_i", "x")).select(
                "cand", F.filter("cand", lambda v, i: i != F.col("drop_i")).alias("items"))
            cand = subsets.join(cur, "items", "left_semi").groupBy("cand").agg(
                F.count(F.lit(1)).alias("n")).where(F.col("n") == k + 1).select("cand")
        cand = cand.select("cand", F.element_at("cand", 1).alias("first"))
        hits = cand.join(by_first, "first").where(
            F.forall("cand", lambda x: F.array_contains(F.col("items"), x)))
        support = hits.groupBy("cand").agg(F.sum("orders").alias("support"))
        level = support.where(F.col("support") >= threshold).select(
            F.col("cand").alias("items"), "support").checkpoint()
        result = result.unionByName(level)
        k += 1
    return result.select("items", F.size("items").cast("int").alias("size"), F.col("support").cast("bigint"))


PRODUCT_PAIRS_SQL = """
WITH op AS (SELECT DISTINCT order_id, product_id FROM dw_basket)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY ALL
"""

FREQUENT_ITEMSETS_PAIRS_AND_SINGLES_SQL = """
WITH op AS (SELECT DISTINCT order_id, product_id FROM dw_basket),
n AS (SELECT count(DISTINCT order_id) AS n FROM dw_basket),
s1 AS (SELECT [product_id] AS items, count(*) AS support FROM op GROUP BY product_id),
s2 AS (SELECT [a.product_id, b.product_id] AS items, count(*) AS support
       FROM op a JOIN op b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT items, len(items)::INTEGER AS size, support FROM (SELECT * FROM s1 UNION ALL SELECT * FROM s2)
WHERE support >= 0.01 * (SELECT n FROM n)
"""
