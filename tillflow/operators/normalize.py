"""Normalise valid sales into the three tables of each raw upload.

Each upload (one raw file) is normalised on its own, so every output carries
``upload_id``. Aggregations group on ``upload_id`` first; Spark combines
partial aggregates on the map side, so a hot order key or branch collapses
before the shuffle instead of landing whole on one task.

* transactions: distinct sales (branch, order key, time, total, payment)
* basket: units of each product per order key
* products: distinct priced items

Two modes exist. The default counts every priced item of every valid sale
once. ``legacy`` reproduces the legacy loader, which was used to fill the
warehouse: month-first times and basket quantities multiplied by the number
of valid sales sharing the order key in the upload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.keys import product_key
from tillflow.functions.text import (
    decimal_value, is_decimal_text, item_name, item_price_text, split_items,
)
from tillflow.operators.cleaning import clean_sales
from tillflow.operators.positions import deal_out
from tillflow.schemas import MAX_TEXT_BYTES, MONEY

TRANSACTION_COLUMNS = ["branch_name", "order_id", "order_time", "total_price", "payment_method"]


def explode_basket(df: DataFrame) -> DataFrame:
    """One row per item unit of each line with a basket: (upload_id,
    line_no, item_no, item). Repeats are kept; positions are 1-based."""
    return df.where(F.col("order_products").isNotNull()).select(
        "upload_id", "line_no",
        F.posexplode(split_items("order_products")).alias("pos", "item"),
    ).select("upload_id", "line_no", (F.col("pos") + 1).cast("int").alias("item_no"), "item")


def sale_items(sales: DataFrame) -> DataFrame:
    """Item units of valid sales with their name, price text and price.

    ``priced`` is true when the item has a ' - ' separator and the text after
    the last one is decimal text; unpriced items never reach products or
    basket.
    """
    exploded = sales.select(
        "upload_id", "line_no", "order_id",
        F.posexplode(split_items("order_products")).alias("pos", "item"),
    )
    price_text = item_price_text("item")
    return exploded.select(
        "upload_id", "line_no", "order_id",
        (F.col("pos") + 1).cast("int").alias("item_no"),
        "item",
        item_name("item").alias("product_name"),
        price_text.alias("price_text"),
        decimal_value(price_text, MONEY).alias("product_price"),
        (price_text.isNotNull() & is_decimal_text(price_text)).alias("priced"),
    )


def normalize_transactions(sales: DataFrame) -> DataFrame:
    """Distinct sales of each upload."""
    return sales.select("upload_id", *TRANSACTION_COLUMNS).distinct()


def normalize_products(sales: DataFrame, max_name_bytes: int | None = None) -> DataFrame:
    """Distinct priced products of each upload: (upload_id, product_id,
    product_name, product_price). Item texts are first reduced to distinct
    texts per upload, so the product key is computed once per text and
    upload rather than once per unit sold.

    With ``max_name_bytes`` set, longer names are left out (the warehouse
    column holds 50 bytes).
    """
    items = sale_items(sales).where("priced").select(
        "upload_id", "item", "product_name", "product_price"
    ).distinct()
    out = items.select(
        "upload_id", product_key("item").alias("product_id"), "product_name", "product_price"
    ).distinct()
    if max_name_bytes is not None:
        out = out.where(F.octet_length("product_name") <= max_name_bytes)
    return out


def order_multiplicity(sales: DataFrame) -> DataFrame:
    """k: the number of valid sales per upload and order key."""
    return sales.groupBy("upload_id", "order_id").agg(F.count(F.lit(1)).alias("k"))


def normalize_basket(sales: DataFrame, legacy: bool = False) -> DataFrame:
    """Units of each product per upload and order key.

    Repeated items, repeated identical lines and different sales sharing the
    order key all add units. With ``legacy`` the quantity is multiplied by k,
    the number of valid sales with that order key in the upload.
    """
    units = (
        sale_items(sales).where("priced")
        .select("upload_id", "order_id", product_key("item").alias("product_id"))
        .groupBy("upload_id", "order_id", "product_id")
        .agg(F.count(F.lit(1)).alias("quantity"))
    )
    if legacy:
        units = units.join(order_multiplicity(sales), ["upload_id", "order_id"]).select(
            "upload_id", "order_id", "product_id", (F.col("quantity") * F.col("k")).alias("quantity")
        )
    return units.select(
        "upload_id", "order_id", "product_id", F.col("quantity").cast("int").alias("quantity")
    )


def attach_order_header(sales: DataFrame) -> DataFrame:
    """The legacy join: every item unit of every valid sale paired with every
    valid sale of the same upload and order key, carrying that sale's
    header. A sale whose key is shared by k sales yields each item k times.
    The output is exactly those pairs; the join is an equi-join on
    (upload_id, order_id), so adaptive execution can split a skewed key.
    """
    items = sale_items(sales).select("upload_id", "order_id", "item")
    headers = sales.select("upload_id", *TRANSACTION_COLUMNS)
    return items.join(headers, ["upload_id", "order_id"]).select(
        "upload_id", "order_id", "item", "branch_name", "order_time", "total_price", "payment_method"
    )


def normalized_tables(till_rows: DataFrame, legacy: bool = True) -> dict[str, DataFrame]:
    """The three datasets of each upload, keyed by data type."""
    sales = clean_sales(till_rows, legacy=legacy)
    return {
        "products": normalize_products(sales),
        "baskets": normalize_basket(sales, legacy=legacy),
        "transactions": normalize_transactions(sales),
    }


def warehouse_products(sales: DataFrame) -> DataFrame:
    """Products the warehouse can hold: names of at most 50 UTF-8 bytes."""
    return normalize_products(sales, max_name_bytes=MAX_TEXT_BYTES)


def normalized_rows(sales: DataFrame, legacy: bool = True, products: bool = True,
                    price_texts: bool = False, lines: DataFrame | None = None) -> DataFrame:
    """All three datasets of every upload from one pass over the sales; without
    ``products`` only the baskets and transactions. ``price_text`` is null unless asked for.
    ``lines`` are the till lines that the sales come from, if they are quicker to count.

    The sales are dealt out by upload before they are split into items, and no later
    step moves rows again. Each sale line yields one transaction row, and each of its priced items
    one product row and one basket row (a single generator, with the product
    key computed once per item). One aggregation then gives distinct
    transactions (with their first line), distinct products (with their
    price text) and basket units per order and product. The price text is
    grouped by as well, which keeps this a hash aggregation; where two texts
    come with one product, the smaller one stays. The legacy
    multiplier k -- valid sales per order key -- is a window sum over those
    aggregated rows, which stay few per key even for a hot order key.

    Columns: upload_id, data_type, product_id, product_name, product_price,
    price_text, order_id, quantity, branch_name, order_time, total_price,
    payment_method, first_line. Columns that do not apply are null.
    """
    units = deal_out(sales, [sales if lines is None else lines], "upload_id").select(
        "upload_id", "line_no", "order_id", "branch_name", "order_time", "total_price", "payment_method",
        F.explode(F.concat(F.array(F.lit(None).cast("string")), split_items("order_products"))).alias("item"),
    )
    price_text = item_price_text("item")
    keyed = units.select(
        "*",
        product_key("item").alias("product_id"),
        item_name("item").alias("product_name"),
        price_text.alias("price_text"),
        decimal_value(price_text, MONEY).alias("product_price"),
        (price_text.isNotNull() & is_decimal_text(price_text)).alias("priced"),
    ).where(F.col("item").isNull() | F.col("priced"))

    none_s = F.lit(None).cast("string")
    none_t = F.lit(None).cast("timestamp_ntz")
    none_m = F.lit(None).cast(MONEY)

    def row(dt: str, **cols) -> F.Column:
        fields = {
            "data_type": F.lit(dt), "product_id": none_s, "product_name": none_s,
            "product_price": none_m, "price_text": none_s, "order_id": none_s, "branch_name": none_s,
            "order_time": none_t, "total_price": none_m, "payment_method": none_s,
        }
        fields.update(cols)
        return F.struct(*[v.alias(k) for k, v in fields.items()])

    tx = row("transactions", order_id=F.col("order_id"), branch_name=F.col("branch_name"),
             order_time=F.col("order_time"), total_price=F.col("total_price"),
             payment_method=F.col("payment_method"))
    prod = row("products", product_id=F.col("product_id"), product_name=F.col("product_name"),
               product_price=F.col("product_price"), price_text=F.col("price_text") if price_texts else none_s)
    bask = row("baskets", order_id=F.col("order_id"), product_id=F.col("product_id"))
    typed = keyed.select(
        "upload_id", "line_no",
        F.inline(F.when(F.col("item").isNull(), F.array(tx)).otherwise(F.array(prod, bask) if products else F.array(bask))),
    )
    keys = ["upload_id", "data_type", "product_id", "product_name", "product_price", "order_id",
            "branch_name", "order_time", "total_price", "payment_method"]
    agg = typed.groupBy(*keys, "price_text").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line"))
    if price_texts:
        # Its keys begin with those of the window below, so both share one sort.
        same = Window.partitionBy("upload_id", "order_id", *keys[1:5]).orderBy("price_text")
        agg = agg.withColumn("text_no", F.row_number().over(same)).where("text_no = 1 OR data_type <> 'products'")
    if legacy:
        k = F.sum(F.when(F.col("data_type") == "transactions", F.col("n"))).over(
            Window.partitionBy("upload_id", "order_id"))
        quantity = F.when(F.col("data_type") == "baskets", F.col("n") * k)
    else:
        quantity = F.when(F.col("data_type") == "baskets", F.col("n"))
    return agg.select(
        "upload_id", "data_type", "product_id", "product_name", "product_price",
        "price_text", "order_id", quantity.cast("int").alias("quantity"),
        "branch_name", "order_time", "total_price", "payment_method",
        F.when(F.col("data_type") == "transactions", F.col("first_line")).alias("first_line"),
    )
