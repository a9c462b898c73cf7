"""Normalising jobs: raw till lines to keyed sales and per-upload tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.keys import order_key as order_key_expr
from tillflow.functions.keys import product_key as product_key_expr
from tillflow.functions.text import (
    decimal_value, is_decimal_text, item_name, item_price_text, split_items,
)
from tillflow.functions.times import parse_day_first, parse_legacy
from tillflow.operators import cleaning, normalize
from tillflow.plans.sales_sql import (
    day_first_sql, decimal_sql, item_name_sql, items_cte, legacy_sql,
    missing_sql, price_text_sql, product_key_sql, valid_sales_cte,
)
from tillflow.schemas import BUSINESS_FIELDS, MAX_TEXT_BYTES, MONEY
from tillflow.sources.raw_sales import scan_raw_sales as scan_raw
from tillflow.sources.tables import Tables


def scan_raw_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw till lines, fields untouched, with source object and arrival time."""
    t = Tables(spark, base_dir)
    return scan_raw(t.uploads, t.till_rows)


def drop_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Till lines without customer name and card number."""
    t = Tables(spark, base_dir)
    return cleaning.drop_personal_data(t.till_rows).select("upload_id", "line_no", *BUSINESS_FIELDS)


def drop_incomplete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Till lines whose five business fields are all present."""
    t = Tables(spark, base_dir)
    return cleaning.drop_incomplete(t.till_rows).select("upload_id", "line_no", *BUSINESS_FIELDS)


def clean_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid, keyed sales without personal data (day-first times)."""
    t = Tables(spark, base_dir)
    return cleaning.clean_sales(t.till_rows)


def order_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order key of each till line with a time and a branch."""
    t = Tables(spark, base_dir)
    return t.till_rows.where(
        F.col("order_time").isNotNull() & F.col("branch_name").isNotNull()
    ).select("upload_id", "line_no", order_key_expr().alias("order_id"))


def _distinct_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return normalize.explode_basket(t.till_rows).select("item").distinct()


def product_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product key of every distinct item text sold (priced or not)."""
    return _distinct_items(spark, base_dir).select("item", product_key_expr("item").alias("product_id"))


def parse_order_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both readings of each distinct raw time text."""
    t = Tables(spark, base_dir)
    texts = t.till_rows.where(F.col("order_time").isNotNull()).select(
        F.col("order_time").alias("order_time_text")).distinct()
    return texts.select(
        "order_time_text",
        parse_day_first("order_time_text").alias("day_first"),
        parse_legacy("order_time_text").alias("legacy"),
    )


def explode_basket(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item unit of every till line's basket text."""
    t = Tables(spark, base_dir)
    return normalize.explode_basket(t.till_rows)


def split_name_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name and price of each distinct item text."""
    price_text = item_price_text("item")
    return _distinct_items(spark, base_dir).select(
        "item",
        item_name("item").alias("product_name"),
        price_text.alias("price_text"),
        decimal_value(price_text, MONEY).alias("price"),
    )


def normalize_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload distinct sales, day-first times."""
    t = Tables(spark, base_dir)
    return normalize.normalize_transactions(cleaning.clean_sales(t.till_rows))


def normalize_transactions_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload distinct sales as the legacy loader read them (month-first)."""
    t = Tables(spark, base_dir)
    return normalize.normalize_transactions(cleaning.clean_sales(t.till_rows, legacy=True))


def normalize_basket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload basket: every priced item of every valid sale counted once."""
    t = Tables(spark, base_dir)
    return normalize.normalize_basket(cleaning.clean_sales(t.till_rows))


def normalize_basket_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload basket as the legacy loader built it (quantities times k).

    Taken from the single-pass normaliser, where k is a window over the
    aggregated rows rather than a join back to a second scan.
    """
    t = Tables(spark, base_dir)
    rows = normalize.normalized_rows(cleaning.clean_sales(t.till_rows, legacy=True), legacy=True, products=False,
                                     lines=t.till_rows)
    return rows.where(F.col("data_type") == "baskets").select("upload_id", "order_id", "product_id", "quantity")


def normalize_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-upload distinct priced products."""
    t = Tables(spark, base_dir)
    return normalize.normalize_products(cleaning.clean_sales(t.till_rows))


def product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct product sold across all uploads."""
    t = Tables(spark, base_dir)
    return normalize.normalize_products(cleaning.clean_sales(t.till_rows)).select(
        "product_id", "product_name", "product_price").distinct()


def attach_order_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """The legacy item-to-sale join within each upload and order key."""
    t = Tables(spark, base_dir)
    return normalize.attach_order_header(cleaning.clean_sales(t.till_rows))


def _item_unpriced(x):
    pt = item_price_text(x)
    return pt.isNull() | ~is_decimal_text(pt)


def rejected_lines(till_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Lines and item problems set aside, with a reason and no personal data.

    With ``legacy``, times count as valid in either reading, as in the jobs
    that load in legacy mode.

    Invalid lines carry their first failing rule. Valid sales add
    'unpriced_item' and 'long_name' rows, decided per line with array
    predicates over its items: no shuffle, no per-item rows.
    """
    rows = cleaning.drop_personal_data(till_rows).select(
        "upload_id", "line_no", "order_products", cleaning.reject_reason(legacy).alias("invalid"))
    items = split_items("order_products")
    reasons = F.when(
        F.col("invalid").isNotNull(), F.array(F.col("invalid"))
    ).otherwise(
        F.array_compact(F.array(
            F.when(F.exists(items, _item_unpriced), F.lit("unpriced_item")),
            F.when(F.exists(items, lambda x: F.octet_length(item_name(x)) > MAX_TEXT_BYTES),
                   F.lit("long_name")),
        ))
    )
    return rows.select("upload_id", "line_no", F.explode(reasons).alias("reason"))


def quarantine_rejects(spark: SparkSession, base_dir: str, legacy: bool = False) -> DataFrame:
    """Everything the normalising jobs set aside, see :func:`rejected_lines`."""
    return rejected_lines(Tables(spark, base_dir).till_rows, legacy)


# Reference SQL (DuckDB dialect) of the jobs above, over the tables as views.

_MISSING_ANY = " OR ".join(missing_sql(c) for c in BUSINESS_FIELDS)

SCAN_RAW_SALES_SQL = """
SELECT t.upload_id, t.line_no, u.object_key AS source_key,
       regexp_extract(u.object_key, '[^/]*$') AS source_file, u.uploaded_at,
       t.order_time, t.branch_name, t.customer_name, t.order_products, t.total_price,
       t.payment_method, t.card_number
FROM till_rows t LEFT JOIN uploads u USING (upload_id)
"""

DROP_PERSONAL_DATA_SQL = """
SELECT upload_id, line_no, order_time, branch_name, order_products, total_price, payment_method
FROM till_rows
"""

DROP_INCOMPLETE_SQL = f"""
SELECT upload_id, line_no, order_time, branch_name, order_products, total_price, payment_method
FROM till_rows WHERE NOT ({_MISSING_ANY})
"""

CLEAN_SALES_SQL = f"WITH {valid_sales_cte()} SELECT * FROM sales"

ORDER_KEY_SQL = """
SELECT upload_id, line_no, md5(order_time || branch_name) AS order_id
FROM till_rows WHERE order_time IS NOT NULL AND branch_name IS NOT NULL
"""

PRODUCT_KEY_SQL = f"""
SELECT item, {product_key_sql('item')} AS product_id
FROM (SELECT DISTINCT unnest(string_split(order_products, ', ')) AS item
      FROM till_rows WHERE order_products IS NOT NULL)
"""

PARSE_ORDER_TIME_SQL = f"""
SELECT order_time AS order_time_text, {day_first_sql('order_time')} AS day_first,
       {legacy_sql('order_time')} AS legacy
FROM (SELECT DISTINCT order_time FROM till_rows WHERE order_time IS NOT NULL)
"""

EXPLODE_BASKET_SQL = """
SELECT upload_id, line_no, CAST(generate_subscripts(string_split(order_products, ', '), 1) AS INTEGER)
       AS item_no, unnest(string_split(order_products, ', ')) AS item
FROM till_rows WHERE order_products IS NOT NULL
"""

SPLIT_NAME_PRICE_SQL = f"""
SELECT item, {item_name_sql('item')} AS product_name, {price_text_sql('item')} AS price_text,
       {decimal_sql(price_text_sql('item'))} AS price
FROM (SELECT DISTINCT unnest(string_split(order_products, ', ')) AS item
      FROM till_rows WHERE order_products IS NOT NULL)
"""

NORMALIZE_TRANSACTIONS_SQL = f"""
WITH {valid_sales_cte()}
SELECT DISTINCT upload_id, branch_name, order_id, order_time, total_price, payment_method FROM sales
"""

NORMALIZE_TRANSACTIONS_COMPAT_SQL = f"""
WITH {valid_sales_cte(legacy=True)}
SELECT DISTINCT upload_id, branch_name, order_id, order_time, total_price, payment_method FROM sales
"""

NORMALIZE_BASKET_SQL = f"""
WITH {valid_sales_cte()}, {items_cte()}
SELECT upload_id, order_id, product_id, CAST(count(*) AS INTEGER) AS quantity
FROM items WHERE priced GROUP BY upload_id, order_id, product_id
"""

NORMALIZE_BASKET_COMPAT_SQL = f"""
WITH {valid_sales_cte(legacy=True)}, {items_cte()},
k AS (SELECT upload_id, order_id, count(*) AS k FROM sales GROUP BY ALL)
SELECT upload_id, order_id, product_id, CAST(count(*) * any_value(k) AS INTEGER) AS quantity
FROM items JOIN k USING (upload_id, order_id)
WHERE priced GROUP BY upload_id, order_id, product_id
"""

NORMALIZE_PRODUCTS_SQL = f"""
WITH {valid_sales_cte()}, {items_cte()}
SELECT DISTINCT upload_id, product_id, product_name, product_price FROM items WHERE priced
"""

PRODUCT_CATALOG_SQL = f"""
WITH {valid_sales_cte()}, {items_cte()}
SELECT DISTINCT product_id, product_name, product_price FROM items WHERE priced
"""

ATTACH_ORDER_HEADER_SQL = f"""
WITH {valid_sales_cte()}, {items_cte()}
SELECT i.upload_id, i.order_id, i.item, s.branch_name, s.order_time, s.total_price, s.payment_method
FROM items i JOIN sales s ON i.upload_id = s.upload_id AND i.order_id = s.order_id
"""

QUARANTINE_REJECTS_SQL = f"""
WITH base AS (
  SELECT upload_id, line_no, order_products,
         CASE WHEN {_MISSING_ANY} THEN 'missing_field'
              WHEN {day_first_sql('order_time')} IS NULL THEN 'bad_time'
              WHEN NOT coalesce(regexp_matches(total_price, '^[0-9]+(\\.[0-9]+)?$'), false)
                THEN 'bad_total' END AS invalid
  FROM till_rows),
items AS (
  SELECT upload_id, line_no, unnest(string_split(order_products, ', ')) AS item
  FROM base WHERE invalid IS NULL),
flags AS (
  SELECT upload_id, line_no,
         bool_or({price_text_sql('item')} IS NULL OR NOT coalesce(regexp_matches(
             {price_text_sql('item')}, '^[0-9]+(\\.[0-9]+)?$'), false)) AS unpriced,
         bool_or(octet_length(encode({item_name_sql('item')})) > 50) AS long_name
  FROM items GROUP BY ALL)
SELECT upload_id, line_no, invalid AS reason FROM base WHERE invalid IS NOT NULL
UNION ALL SELECT upload_id, line_no, 'unpriced_item' FROM flags WHERE unpriced
UNION ALL SELECT upload_id, line_no, 'long_name' FROM flags WHERE long_name
"""
