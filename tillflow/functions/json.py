"""JSON text helpers for queue messages and bucket notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def json_string_ascii(col: Column | str) -> Column:
    """A JSON string literal with ASCII-only output.

    Quotes and backslashes are escaped, the control characters BS, TAB, LF,
    FF and CR use their short escapes; every other character outside the
    printable ASCII range U+0020..U+007E is written as a lower-case ``\\uXXXX`` escape
    of their UTF-16 code units (so astral characters become surrogate
    pairs). This is the common "ensure ASCII" JSON style.
    """
    units = F.regexp_extract_all(F.lower(F.hex(F.encode(_c(col), "UTF-16BE"))), F.lit("(....)"), 1)
    short = {"0022": '\\"', "005c": "\\\\", "0008": "\\b", "0009": "\\t",
             "000a": "\\n", "000c": "\\f", "000d": "\\r"}

    def escape(u: Column) -> Column:
        expr = None
        for code, text in short.items():
            expr = (F.when(u == code, F.lit(text)) if expr is None
                    else expr.when(u == code, F.lit(text)))
        return (
            expr.when(u < "0020", F.concat(F.lit("\\u"), u))
            .when(u < "007f", F.chr(F.conv(u, 16, 10).cast("bigint")))
            .otherwise(F.concat(F.lit("\\u"), u))
        )

    body = F.array_join(F.transform(units, escape), "")
    return F.when(_c(col).isNotNull(), F.concat(F.lit('"'), body, F.lit('"'))).otherwise(F.lit("null"))


def parse_object(col: Column | str) -> Column:
    """Variant of a JSON text, null unless the whole text is one JSON object.

    The parser ignores what follows a complete value, so the text is read as the
    only element of a list. A repeated key makes the text invalid unless the
    session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), _c(col), F.lit("]")))
    values = F.try_variant_get(listed, "$", "array<variant>")
    only = F.when(F.size(values) == 1, F.get(values, F.lit(0)))
    return F.when(F.schema_of_variant(only).startswith("OBJECT"), only)


def string_field(variant: Column, path: str) -> Column:
    """String value at ``path`` of a variant; null when absent or not a string."""
    f = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(f) == "STRING", F.try_variant_get(f, "$", "string"))
