"""Typing and validation of staged CSV rows before a warehouse load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.text import INTEGER_TEXT_PATTERN, SIGNED_DECIMAL_PATTERN
from tillflow.functions.times import parse_staged_time
from tillflow.schemas import MAX_TEXT_BYTES, STAGED_COLUMNS
from tillflow.functions.text import csv_fields
from tillflow.sources.staged import staged_lines, staged_records


def _empty(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def _short(c: str) -> Column:
    return F.col(c).isNull() | (F.octet_length(c) <= MAX_TEXT_BYTES)


def _number(c: str) -> Column:
    return _empty(c) | F.col(c).rlike(SIGNED_DECIMAL_PATTERN)


def _integer(c: str) -> Column:
    return _empty(c) | (F.col(c).rlike(INTEGER_TEXT_PATTERN) & F.col(c).try_cast("int").isNotNull())


def _time(c: str) -> Column:
    return _empty(c) | parse_staged_time(c).isNotNull()


def _id(c: str) -> Column:
    return ~_empty(c) & _short(c)


# Load rules per data type: (reason, passes) in the order they are checked.
LOAD_RULES = {
    "products": [
        ("empty_or_long_product_id", lambda: _id("product_id")),
        ("long_product_name", lambda: _short("product_name")),
        ("bad_product_price", lambda: _number("product_price")),
    ],
    "baskets": [
        ("empty_or_long_order_id", lambda: _id("order_id")),
        ("empty_or_long_product_id", lambda: _id("product_id")),
        ("bad_quantity", lambda: _integer("quantity")),
    ],
    "transactions": [
        ("empty_or_long_branch_name", lambda: _id("branch_name")),
        ("empty_or_long_order_id", lambda: _id("order_id")),
        ("bad_order_time", lambda: _time("order_time")),
        ("bad_total_price", lambda: _number("total_price")),
    ],
}

# Type checks of the warehouse schema: every text column at most 50 bytes.
CONFORM_EXTRA = {
    "transactions": [("long_payment_method", lambda: _short("payment_method"))],
}


def reject_reason(data_type: str, conform: bool = False) -> Column:
    """First failed rule of a staged row of ``data_type``, null if it passes."""
    rules = LOAD_RULES[data_type] + (CONFORM_EXTRA.get(data_type, []) if conform else [])
    expr = None
    for reason, ok in rules:
        expr = F.when(~ok(), F.lit(reason)) if expr is None else expr.when(~ok(), F.lit(reason))
    return expr


def typed(data_type: str) -> list[Column]:
    """Warehouse-typed columns of a staged row; empty values become null."""
    def nz(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    if data_type == "products":
        return [F.col("product_id"), F.col("product_name"),
                nz("product_price").try_cast("double").alias("product_price")]
    if data_type == "baskets":
        return [F.col("order_id"), F.col("product_id"), nz("quantity").try_cast("int").alias("quantity")]
    return [F.col("branch_name"), F.col("order_id"),
            parse_staged_time(nz("order_time")).alias("order_time"),
            nz("total_price").try_cast("double").alias("total_price"),
            nz("payment_method").alias("payment_method")]


def staged_rows(staged_files: DataFrame, data_type: str) -> DataFrame:
    """Data rows of staged objects of one type: lineage, raw text columns
    and ``reason`` (null when loadable)."""
    recs = staged_records(staged_files, data_type)
    return recs.withColumn("reason", reject_reason(data_type))


def loadable(staged_files: DataFrame, data_type: str) -> DataFrame:
    """Loadable rows of one type, typed for the warehouse, with lineage."""
    rows = staged_rows(staged_files, data_type).where(F.col("reason").isNull())
    return rows.select("bucket_key", "bucket", "written_at", "line_no", *typed(data_type))


def conform_types(staged_files: DataFrame) -> DataFrame:
    """Every staged data line checked against its table's types and limits."""
    parts = []
    for dt, cols in STAGED_COLUMNS.items():
        recs = staged_records(staged_files, dt)
        reason = reject_reason(dt, conform=True)
        parts.append(recs.select(
            "bucket_key", "line_no", F.lit(dt).alias("data_type"),
            reason.isNull().alias("valid"), reason.alias("reason")))
    return reduce(DataFrame.unionByName, parts)


def loadable_all(staged_files: DataFrame) -> DataFrame:
    """Loadable rows of every routed staged object in one pass.

    Columns: bucket_key, line_no, data_type, target (products, basket,
    transactions), the match key (k1, k2, k3) and the warehouse-typed
    columns of all three tables (null where they do not apply).
    """
    lines = staged_lines(staged_files).withColumn("_v", csv_fields(F.col("line")))
    dt = F.col("data_type")

    def v(i: int) -> Column:
        return F.try_element_at(F.col("_v"), F.lit(i))

    named = lines.select(
        "bucket_key", "line_no", "data_type",
        F.when(dt == "products", v(1)).when(dt == "baskets", v(2)).alias("product_id"),
        F.when(dt == "products", v(2)).alias("product_name"),
        F.when(dt == "products", v(3)).alias("product_price"),
        F.when(dt == "baskets", v(1)).when(dt == "transactions", v(2)).alias("order_id"),
        F.when(dt == "baskets", v(3)).alias("quantity"),
        F.when(dt == "transactions", v(1)).alias("branch_name"),
        F.when(dt == "transactions", v(3)).alias("order_time"),
        F.when(dt == "transactions", v(4)).alias("total_price"),
        F.when(dt == "transactions", v(5)).alias("payment_method"),
    )
    reason = (F.when(dt == "products", reject_reason("products"))
              .when(dt == "baskets", reject_reason("baskets"))
              .otherwise(reject_reason("transactions")))
    ok = named.where(reason.isNull())

    def nz(c: str) -> Column:
        return F.when(F.col(c) != "", F.col(c))

    quantity = nz("quantity").try_cast("int")
    return ok.select(
        "bucket_key", "line_no", "data_type",
        F.when(dt == "baskets", F.lit("basket")).otherwise(dt).alias("target"),
        F.when(dt == "products", F.col("product_id")).otherwise(F.col("order_id")).alias("k1"),
        F.when(dt == "baskets", F.col("product_id")).alias("k2"),
        F.when(dt == "baskets", quantity.cast("string")).alias("k3"),
        "product_id", "product_name",
        nz("product_price").try_cast("double").alias("product_price"),
        "order_id", quantity.alias("quantity"), "branch_name",
        parse_staged_time(nz("order_time")).alias("order_time"),
        nz("total_price").try_cast("double").alias("total_price"),
        nz("payment_method").alias("payment_method"),
    )
