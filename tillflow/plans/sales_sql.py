"""Shared SQL building blocks for the reference SQL of the sales jobs.

The jobs themselves are DataFrame programs; these fragments state the same
rules declaratively, in portable SQL, so each job can be checked against an
independent formulation running on another engine (DuckDB) over the same
tables.
"""

from __future__ import annotations

from tillflow.schemas import MISSING_TOKENS

MISSING_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

TIME_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
DECIMAL_RE = r"^[0-9]+(\.[0-9]+)?$"


def missing_sql(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({MISSING_LIST_SQL}))"


def _ts(col: str, month_group: int, day_group: int) -> str:
    def g(n: int) -> str:
        return f"TRY_CAST(regexp_extract({col}, '{TIME_RE}', {n}) AS INTEGER)"

    return (
        f"CASE WHEN regexp_matches({col}, '{TIME_RE}') AND {g(3)} >= 1 AND {g(4)} <= 23 "
        f"AND {g(5)} <= 59 THEN try(make_timestamp({g(3)}, {g(month_group)}, {g(day_group)}, "
        f"{g(4)}, {g(5)}, 0)) END"
    )


def day_first_sql(col: str) -> str:
    return _ts(col, 2, 1)


def legacy_sql(col: str) -> str:
    return f"coalesce({_ts(col, 1, 2)}, {_ts(col, 2, 1)})"


def decimal_sql(col: str, dtype: str = "DECIMAL(12,2)") -> str:
    return f"CASE WHEN regexp_matches({col}, '{DECIMAL_RE}') THEN TRY_CAST({col} AS {dtype}) END"


def is_decimal_sql(col: str) -> str:
    return f"coalesce(regexp_matches({col}, '{DECIMAL_RE}'), false)"


def product_key_sql(item: str) -> str:
    """First ten decimal digits of sha256(item) via base-10^28 HUGEINT limbs."""
    w, b = 2**32, 10**28
    h = f"sha256({item})"
    return (
        "substr(ltrim(array_to_string(list_transform(list_reduce("
        f"list_transform(range(8), lambda i: [0::HUGEINT, 0::HUGEINT, "
        f"('0x' || substr({h}, i * 8 + 1, 8))::BIGINT::HUGEINT]), "
        f"lambda a, x: [a[1] * {w} + (a[2] * {w} + (a[3] * {w} + x[3]) // {b}) // {b}, "
        f"(a[2] * {w} + (a[3] * {w} + x[3]) // {b}) % {b}, (a[3] * {w} + x[3]) % {b}]), "
        "lambda v: lpad(v::VARCHAR, 28, '0')), ''), '0'), 1, 10)"
    )


def item_name_sql(item: str) -> str:
    return (f"CASE WHEN strpos({item}, ' - ') > 0 THEN "
            f"regexp_extract({item}, '^([\\s\\S]*) - ([\\s\\S]*)$', 1) ELSE {item} END")


def price_text_sql(item: str) -> str:
    return (f"CASE WHEN strpos({item}, ' - ') > 0 THEN "
            f"regexp_extract({item}, '^([\\s\\S]*) - ([\\s\\S]*)$', 2) END")


def valid_sales_cte(legacy: bool = False, name: str = "sales") -> str:
    """CTE ``name``: valid sales (upload_id, line_no, order_id, branch_name,
    order_time, order_products, total_price, payment_method)."""
    ts = legacy_sql("order_time") if legacy else day_first_sql("order_time")
    miss = " OR ".join(missing_sql(c) for c in
                       ["order_time", "branch_name", "order_products", "total_price", "payment_method"])
    return f"""{name} AS (
  SELECT upload_id, line_no, md5(order_time || branch_name) AS order_id, branch_name,
         order_time_ts AS order_time, order_products,
         {decimal_sql('total_price')} AS total_price, payment_method
  FROM (SELECT *, {ts} AS order_time_ts, ({miss}) AS any_missing FROM till_rows) r
  WHERE NOT any_missing AND order_time_ts IS NOT NULL AND {is_decimal_sql('total_price')}
)"""


def items_cte(source: str = "sales", name: str = "items") -> str:
    """CTE ``name``: item units of ``source`` rows with name, price and key."""
    pt = price_text_sql("item")
    return f"""{name} AS (
  SELECT *, {item_name_sql('item')} AS product_name, {pt} AS price_text,
         {decimal_sql(pt)} AS product_price,
         ({pt} IS NOT NULL AND {is_decimal_sql(pt)}) AS priced,
         {product_key_sql('item')} AS product_id
  FROM (SELECT s.*, unnest(string_split(order_products, ', ')) AS item,
               generate_subscripts(string_split(order_products, ', '), 1) AS item_no
        FROM {source} s WHERE order_products IS NOT NULL) x
)"""
