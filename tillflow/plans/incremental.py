"""Insert-only warehouse loads of raw uploads, applied in arrival order.

Uploads are ranked by (uploaded_at, upload_id). Each offers the rows the
legacy normaliser produces; a row is appended unless its match key is held
already -- in the warehouse table or appended for an earlier upload -- and
rows of one upload never block each other. :mod:`tillflow.operators.first_wins`
turns that sequential rule into one aggregation and two joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.text import is_decimal_text, item_price_text, split_items
from tillflow.operators import cleaning, normalize
from tillflow.operators.first_wins import batch_order, first_batch_rows, flag_first_batch
from tillflow.operators.positions import deal_out
from tillflow.plans.sales_sql import items_cte, valid_sales_cte
from tillflow.session import stored, temporary_folder
from tillflow.sources.tables import Tables

TRANSACTION_COLUMNS = ["upload_id", "branch_name", "order_id", "order_time", "total_price", "payment_method"]
BASKET_COLUMNS = ["upload_id", "order_id", "product_id", "quantity"]
PRODUCT_COLUMNS = ["upload_id", "product_id", "product_name", "product_price"]

TARGET_COLUMNS = {
    "products": ["product_id", "product_name", "product_price"],
    "basket": ["order_id", "product_id", "quantity"],
    "transactions": ["branch_name", "order_id", "order_time", "total_price", "payment_method"],
}

TARGET_KEYS = {
    "products": ["product_id"],
    "basket": ["order_id", "product_id", "quantity"],
    "transactions": ["order_id"],
}


def arrivals(uploads: DataFrame) -> DataFrame:
    """Each upload with its place in the order (uploaded_at, upload_id) as ``batch``."""
    return uploads.select("upload_id", batch_order("uploaded_at", "upload_id").alias("batch"))


def with_arrival(rows: DataFrame, uploads: DataFrame) -> DataFrame:
    """Attach the place of each row's upload in the order of arrival as ``batch``."""
    return rows.join(arrivals(uploads), "upload_id")


def legacy_transactions(till_rows: DataFrame) -> DataFrame:
    """The transactions that the legacy normaliser offers per upload."""
    return normalize.normalize_transactions(cleaning.clean_sales(till_rows, legacy=True))


def appended_rows(offered: DataFrame, uploads: DataFrame, target: str,
                  held: DataFrame | None) -> DataFrame:
    """Rows of ``offered`` (per upload) that ordered loading appends."""
    cand = with_arrival(offered, uploads)
    return first_batch_rows(cand, TARGET_KEYS[target], "batch", held).drop("batch")


def ordered_incremental_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions that loading every upload in order would append."""
    t = Tables(spark, base_dir)
    offered = legacy_transactions(t.till_rows)
    return appended_rows(offered, t.uploads, "transactions", t.dw_transactions).select(*TRANSACTION_COLUMNS)


def rebuild_transactions_from_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales table rebuilt by replaying all uploads into an empty table."""
    t = Tables(spark, base_dir)
    offered = legacy_transactions(t.till_rows)
    return appended_rows(offered, t.uploads, "transactions", None).select(*TRANSACTION_COLUMNS)


def rebuild_basket_from_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basket table rebuilt by replaying all uploads into an empty table."""
    t = Tables(spark, base_dir)
    sales = with_arrival(cleaning.clean_sales(t.till_rows, legacy=True), t.uploads)
    return order_rows(sales, {}, t.till_rows).where((F.col("target") == "basket") & F.col("appended")).select(*BASKET_COLUMNS)


def new_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue products whose id the warehouse does not hold."""
    t = Tables(spark, base_dir)
    catalog = normalize.normalize_products(cleaning.clean_sales(t.till_rows)).select(
        "product_id", "product_name", "product_price").distinct()
    return catalog.join(t.dw_products.select("product_id"), "product_id", "left_anti")


def new_basket_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy basket rows not held exactly by the warehouse basket table."""
    t = Tables(spark, base_dir)
    # As one batch, uploads don't block each other's rows.
    sales = cleaning.clean_sales(t.till_rows, legacy=True).withColumn("batch", F.lit(0))
    rows = order_rows(sales, {"basket": t.dw_basket}, t.till_rows)
    return rows.where((F.col("target") == "basket") & F.col("appended")).select(*BASKET_COLUMNS)


def new_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy transactions whose order key the warehouse does not hold."""
    t = Tables(spark, base_dir)
    offered = legacy_transactions(t.till_rows)
    return offered.join(t.dw_transactions.select("order_id"), "order_id", "left_anti").select(
        *TRANSACTION_COLUMNS)


KEY_COLUMNS = ["target", "k1", "k2", "k3"]


def order_rows(sales: DataFrame, held: dict[str, DataFrame], lines: DataFrame) -> DataFrame:
    """Legacy basket rows and transactions of each upload, with ``appended``: whether
    ordered loading appends them.

    ``sales`` are valid sales with the ``batch`` of their upload, not negative and
    smaller for earlier ones; ``held`` may hold the tables ``basket`` and ``transactions``.
    ``lines`` are counted for the number of sales: the table that these come from, or themselves.

    All match keys begin with the order id. So the sales, not yet split into items,
    and the held keys are dealt out once by order id, and every later step finds
    its rows together. Held keys count as a batch before all others.
    """
    rows = sales.select("order_id", "upload_id", "batch", "order_products", *TARGET_COLUMNS["transactions"][:1],
                        *TARGET_COLUMNS["transactions"][2:])
    before = F.lit(-1).cast(sales.schema["batch"].dataType).alias("batch")
    for target, table in held.items():
        rows = rows.unionByName(table.select(*TARGET_KEYS[target], F.lit(target).alias("target"), before), allowMissingColumns=True)
    for name, kind in (("target", "string"), ("product_id", "string"), ("quantity", "int")):
        if name not in rows.columns:
            rows = rows.withColumn(name, F.lit(None).cast(kind))

    # A sale gives one unit without an item, its transaction, and one for each item.
    whole = F.array(F.lit(None).cast("string"))
    items = F.when(F.col("target").isNull(), F.concat(whole, split_items("order_products"))).otherwise(whole)
    units = deal_out(rows, [lines, *held.values()], "order_id").select("*", F.explode(items).alias("item")).drop("order_products")
    price_text = item_price_text("item")
    units = units.where(F.col("item").isNull() | (price_text.isNotNull() & is_decimal_text(price_text)))
    header = ["branch_name", "order_time", "total_price", "payment_method"]
    typed = units.select(
        "order_id", "upload_id", "batch", "quantity",
        F.coalesce("target", F.when(F.col("item").isNull(), F.lit("transactions")).otherwise(F.lit("basket"))).alias("target"),
        "product_id", normalize.product_key("item").alias("item_key"),
        *[F.when(F.col("item").isNull(), F.col(c)).alias(c) for c in header])
    rows = typed.groupBy(*typed.columns).agg(F.count("*").alias("units"))
    rows = rows.withColumn("product_id", F.coalesce("product_id", "item_key")).drop("item_key")

    is_sale = (F.col("target") == "transactions") & F.col("upload_id").isNotNull()
    sales_of_order = F.sum(F.when(is_sale, F.col("units"))).over(Window.partitionBy("order_id", "upload_id"))
    offered_quantity = F.when(F.col("upload_id").isNotNull() & (F.col("target") == "basket"), F.col("units") * F.col("sales_of_order"))
    rows = rows.withColumn("sales_of_order", sales_of_order).withColumn("quantity", F.coalesce(offered_quantity.cast("int"), "quantity"))
    first = F.min("batch").over(Window.partitionBy("order_id", "target", "product_id", "quantity"))
    return rows.withColumn("appended", F.col("batch") == first).where("upload_id IS NOT NULL").drop("units", "sales_of_order")


def product_rows(sales: DataFrame, batches: DataFrame, held: DataFrame, folder: str | None = None) -> DataFrame:
    """Products of each upload that the warehouse can hold, with ``appended``."""
    offered = stored(normalize.warehouse_products(sales).join(batches, "upload_id"), "products", folder)
    return flag_first_batch(offered, TARGET_KEYS["products"], "batch", held).withColumn("target", F.lit("products"))


def held_keys(products: DataFrame | None, basket: DataFrame | None,
              transactions: DataFrame | None) -> DataFrame | None:
    """Match keys the warehouse holds, in the (target, k1, k2, k3) form."""
    none = F.lit(None).cast("string")
    parts = []
    if products is not None:
        parts.append(products.select(F.lit("products").alias("target"), F.col("product_id").alias("k1"),
                                     none.alias("k2"), none.alias("k3")))
    if basket is not None:
        parts.append(basket.select(F.lit("basket").alias("target"), F.col("order_id").alias("k1"),
                                   F.col("product_id").alias("k2"),
                                   F.col("quantity").cast("string").alias("k3")))
    if transactions is not None:
        parts.append(transactions.select(F.lit("transactions").alias("target"), F.col("order_id").alias("k1"),
                                         none.alias("k2"), none.alias("k3")))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def direct_load_rows(till_rows: DataFrame, batches: DataFrame, held: dict[str, DataFrame], folder: str | None = None) -> DataFrame:
    """Every row that the uploads offer to the three tables, with ``target``, ``batch``
    and ``appended``. Columns of other targets are null.

    ``batches`` gives each upload (``upload_id``) its ``batch``. Lines are parsed once:
    the valid sales are stored in ``folder``, else in a work folder.
    """
    sales = stored(cleaning.clean_sales(till_rows, legacy=True), "sales", folder)
    orders = order_rows(sales.join(batches, "upload_id"), {target: held[target] for target in ("basket", "transactions")}, sales)
    return orders.unionByName(product_rows(sales, batches, held["products"], folder), allowMissingColumns=True)


def stored_load(till_rows: DataFrame, batches: DataFrame, held: dict[str, DataFrame], folder: str | None = None) -> DataFrame:
    """:func:`direct_load_rows`, stored for jobs that read the result several times,
    in ``folder`` if given. What was stored on the way is removed.

    Rows that aren't appended are kept for counting only, without their values.
    """
    with temporary_folder(till_rows.sparkSession, "parts") as parts:
        rows = direct_load_rows(till_rows, batches, held, parts)
        values = [c for c in rows.columns if c not in ("upload_id", "batch", "target", "appended")]
        return stored(rows.withColumns({c: F.when(F.col("appended"), F.col(c)) for c in values}), "load", folder)


def target_rows(rows: DataFrame, target: str) -> DataFrame:
    """The appended rows of one target with that table's columns."""
    return rows.where((F.col("target") == target) & F.col("appended")).select("upload_id", *TARGET_COLUMNS[target])


def load_counts(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per upload and target with rows offered and appended, from :func:`direct_load_rows`."""
    counts = rows.groupBy("upload_id", "target").agg(
        F.count("*").alias("offered"), F.sum(F.col("appended").cast("int")).alias("appended"))
    grid = uploads.select("upload_id", F.explode(F.array(
        F.lit("products"), F.lit("basket"), F.lit("transactions"))).alias("target"))
    return grid.join(counts, ["upload_id", "target"], "left").select(
        "upload_id", "target",
        F.coalesce("offered", F.lit(0)).cast("bigint").alias("offered"),
        F.coalesce("appended", F.lit(0)).cast("bigint").alias("appended"))


def direct_load_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload and target, rows offered and appended by the one-step load."""
    t = Tables(spark, base_dir)
    held = {"products": t.dw_products, "basket": t.dw_basket, "transactions": t.dw_transactions}
    return load_counts(t.uploads, direct_load_rows(t.till_rows, arrivals(t.uploads), held))


# Reference SQL (DuckDB dialect).

_RANKED_UPLOADS = "ranked AS (SELECT upload_id, row_number() OVER (ORDER BY uploaded_at, upload_id) AS rk FROM uploads)"

_LEGACY_TRANSACTIONS = f"""{valid_sales_cte(legacy=True)},
tx AS (SELECT DISTINCT upload_id, branch_name, order_id, order_time, total_price, payment_method FROM sales),
{_RANKED_UPLOADS},
cand AS (SELECT tx.*, rk FROM tx JOIN ranked USING (upload_id))"""

_LEGACY_BASKET = f"""{valid_sales_cte(legacy=True)}, {items_cte()},
k AS (SELECT upload_id, order_id, count(*) AS k FROM sales GROUP BY ALL),
bk AS (SELECT upload_id, order_id, product_id, CAST(count(*) * any_value(k) AS INTEGER) AS quantity
       FROM items JOIN k USING (upload_id, order_id) WHERE priced GROUP BY upload_id, order_id, product_id),
{_RANKED_UPLOADS},
cand AS (SELECT bk.*, rk FROM bk JOIN ranked USING (upload_id))"""

ORDERED_INCREMENTAL_LOAD_SQL = f"""
WITH {_LEGACY_TRANSACTIONS},
first AS (SELECT order_id, min(rk) AS rk FROM cand GROUP BY order_id)
SELECT upload_id, branch_name, order_id, order_time, total_price, payment_method
FROM cand JOIN first USING (order_id, rk)
WHERE order_id NOT IN (SELECT order_id FROM dw_transactions)
"""

REBUILD_TRANSACTIONS_FROM_ARCHIVE_SQL = f"""
WITH {_LEGACY_TRANSACTIONS},
first AS (SELECT order_id, min(rk) AS rk FROM cand GROUP BY order_id)
SELECT upload_id, branch_name, order_id, order_time, total_price, payment_method
FROM cand JOIN first USING (order_id, rk)
"""

REBUILD_BASKET_FROM_ARCHIVE_SQL = f"""
WITH {_LEGACY_BASKET},
first AS (SELECT order_id, product_id, quantity, min(rk) AS rk FROM cand GROUP BY ALL)
SELECT upload_id, order_id, product_id, quantity
FROM cand JOIN first USING (order_id, product_id, quantity, rk)
"""

NEW_PRODUCTS_SQL = f"""
WITH {valid_sales_cte()}, {items_cte()}
SELECT DISTINCT product_id, product_name, product_price FROM items
WHERE priced AND product_id NOT IN (SELECT product_id FROM dw_products)
"""

NEW_BASKET_ROWS_SQL = f"""
WITH {_LEGACY_BASKET}
SELECT upload_id, order_id, product_id, quantity FROM bk
WHERE NOT EXISTS (SELECT 1 FROM dw_basket d WHERE d.order_id = bk.order_id
                  AND d.product_id = bk.product_id AND d.quantity = bk.quantity)
"""

NEW_TRANSACTIONS_SQL = f"""
WITH {_LEGACY_TRANSACTIONS}
SELECT upload_id, branch_name, order_id, order_time, total_price, payment_method FROM tx
WHERE order_id NOT IN (SELECT order_id FROM dw_transactions)
"""

DIRECT_LOAD_UPLOADS_SQL = f"""
WITH {valid_sales_cte(legacy=True)}, {items_cte()},
{_RANKED_UPLOADS},
k AS (SELECT upload_id, order_id, count(*) AS k FROM sales GROUP BY ALL),
o_products AS (SELECT DISTINCT upload_id, product_id, product_name, product_price FROM items
               WHERE priced AND octet_length(encode(product_name)) <= 50),
o_basket AS (SELECT upload_id, order_id, product_id, count(*) * any_value(k) AS quantity
             FROM items JOIN k USING (upload_id, order_id) WHERE priced GROUP BY upload_id, order_id, product_id),
o_tx AS (SELECT DISTINCT upload_id, branch_name, order_id, order_time, total_price, payment_method FROM sales),
c_products AS (SELECT o.*, rk FROM o_products o JOIN ranked USING (upload_id)),
c_basket AS (SELECT o.*, rk FROM o_basket o JOIN ranked USING (upload_id)),
c_tx AS (SELECT o.*, rk FROM o_tx o JOIN ranked USING (upload_id)),
a_products AS (SELECT c.upload_id FROM c_products c
  JOIN (SELECT product_id, min(rk) AS rk FROM c_products GROUP BY ALL) f USING (product_id, rk)
  WHERE product_id NOT IN (SELECT product_id FROM dw_products)),
a_basket AS (SELECT c.upload_id FROM c_basket c
  JOIN (SELECT order_id, product_id, quantity, min(rk) AS rk FROM c_basket GROUP BY ALL) f
  USING (order_id, product_id, quantity, rk)
  WHERE NOT EXISTS (SELECT 1 FROM dw_basket d WHERE d.order_id = c.order_id
                    AND d.product_id = c.product_id AND d.quantity = c.quantity)),
a_tx AS (SELECT c.upload_id FROM c_tx c
  JOIN (SELECT order_id, min(rk) AS rk FROM c_tx GROUP BY ALL) f USING (order_id, rk)
  WHERE order_id NOT IN (SELECT order_id FROM dw_transactions)),
counts AS (
  SELECT upload_id, 'products' AS target, count(*) AS n, 'o' AS kind FROM o_products GROUP BY ALL
  UNION ALL SELECT upload_id, 'basket', count(*), 'o' FROM o_basket GROUP BY ALL
  UNION ALL SELECT upload_id, 'transactions', count(*), 'o' FROM o_tx GROUP BY ALL
  UNION ALL SELECT upload_id, 'products', count(*), 'a' FROM a_products GROUP BY ALL
  UNION ALL SELECT upload_id, 'basket', count(*), 'a' FROM a_basket GROUP BY ALL
  UNION ALL SELECT upload_id, 'transactions', count(*), 'a' FROM a_tx GROUP BY ALL)
SELECT u.upload_id, t.target,
       coalesce(sum(n) FILTER (WHERE kind = 'o'), 0)::BIGINT AS offered,
       coalesce(sum(n) FILTER (WHERE kind = 'a'), 0)::BIGINT AS appended
FROM uploads u CROSS JOIN (VALUES ('products'), ('basket'), ('transactions')) t(target)
LEFT JOIN counts c ON c.upload_id = u.upload_id AND c.target = t.target
GROUP BY u.upload_id, t.target
"""
