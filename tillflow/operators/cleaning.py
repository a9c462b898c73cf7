"""From raw till lines to valid, keyed sales without personal data.

A line is a valid sale when none of its five business fields is missing,
its time is a real ``a/b/yyyy H:mm`` time and its total is decimal text.
Personal fields (customer name, card number) never affect validity and are
removed before anything else is derived. All steps are narrow: no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.keys import order_key
from tillflow.functions.text import decimal_value, is_decimal_text, is_missing
from tillflow.functions.times import parse_day_first, parse_legacy
from tillflow.schemas import BUSINESS_FIELDS, MONEY, PERSONAL_FIELDS


def drop_personal_data(df: DataFrame) -> DataFrame:
    """Remove customer name and card number, keep everything else."""
    return df.drop(*PERSONAL_FIELDS)


def any_missing(fields=BUSINESS_FIELDS) -> Column:
    return reduce(lambda a, b: a | b, [is_missing(f) for f in fields])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep lines whose five business fields are all present."""
    return drop_personal_data(df).where(~any_missing())


def _time(legacy: bool) -> Column:
    return parse_legacy("order_time") if legacy else parse_day_first("order_time")


def clean_sales(till_rows: DataFrame, legacy: bool = False) -> DataFrame:
    """Valid sales of raw till lines, keyed and typed.

    Columns: upload_id, line_no, order_id, branch_name, order_time
    (TIMESTAMP_NTZ), order_products, total_price (DECIMAL(12,2)),
    payment_method. With ``legacy`` the time is read month-first whenever
    that is a real date, as the legacy loader did, and a time is valid if
    either reading is real.

    Missing-field checks are plain filters that reach the Parquet scan.
    Parsing is a generator: each remaining line yields one sale or none.
    The parse runs once per line, and the optimizer cannot move it below
    an exchange that spreads the lines over the cluster's cores.
    """
    present = drop_personal_data(till_rows).where(~any_missing())
    sale = F.struct(
        order_key("order_time", "branch_name").alias("order_id"),
        _time(legacy).alias("order_time"),
        decimal_value("total_price", MONEY).alias("total_price"),
        is_decimal_text("total_price").alias("total_ok"),
    )
    parsed = F.filter(F.array(sale), lambda s: s["order_time"].isNotNull() & s["total_ok"])
    return present.select(
        "upload_id", "line_no", "branch_name", "order_products", "payment_method",
        F.inline(parsed),
    ).select(
        "upload_id", "line_no", "order_id", "branch_name", "order_time", "order_products",
        "total_price", "payment_method",
    )


def reject_reason(legacy: bool = False) -> Column:
    """First reason a raw line is not a valid sale, null if it is one."""
    return (
        F.when(any_missing(), F.lit("missing_field"))
        .when(_time(legacy).isNull(), F.lit("bad_time"))
        .when(~is_decimal_text("total_price"), F.lit("bad_total"))
    )
