"""Text rules of the till exports and staged CSV files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.schemas import MAX_TEXT_BYTES, MISSING_TOKENS

# Digits with an optional point followed by digits, nothing else.
DECIMAL_TEXT_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"
# Optionally signed decimal number (staged price and total columns).
SIGNED_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+\z"

ITEM_SEPARATOR = ", "
NAME_PRICE_SEPARATOR = " - "


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when the field is null or exactly one of the missing-value tokens."""
    c = _c(col)
    return c.isNull() | c.isin(MISSING_TOKENS)


def is_decimal_text(col: Column | str) -> Column:
    """Digits with an optional point and digits (``5``, ``5.2``, ``5.20``)."""
    return F.coalesce(_c(col).rlike(DECIMAL_TEXT_PATTERN), F.lit(False))


def decimal_value(col: Column | str, dtype: str = "decimal(12,2)") -> Column:
    """Decimal value of a price text, null unless it is decimal text."""
    c = _c(col)
    return F.when(is_decimal_text(c), c.try_cast(dtype))


def split_items(col: Column | str) -> Column:
    """Split a packed basket at every ', ' without trimming; empty pieces kept."""
    return F.split(_c(col), ITEM_SEPARATOR, -1)


def item_name(col: Column | str) -> Column:
    """Text before the last ' - ' of an item, or the whole text if it has none."""
    c = _c(col)
    return F.when(
        F.instr(c, NAME_PRICE_SEPARATOR) > 0,
        F.regexp_extract(c, r"(?s)^(.*) - (.*)$", 1),
    ).otherwise(c)


def item_price_text(col: Column | str) -> Column:
    """Text after the last ' - ' of an item; null if it has none."""
    c = _c(col)
    return F.when(
        F.instr(c, NAME_PRICE_SEPARATOR) > 0,
        F.regexp_extract(c, r"(?s)^(.*) - (.*)$", 2),
    )


# Unicode white space plus the ASCII separators U+001C..U+001F.
_EDGE_SPACE = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def without_edge_space(col: Column | str) -> Column:
    """Text without leading and trailing white space of any kind."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def utf8_bytes(col: Column | str) -> Column:
    return F.octet_length(_c(col))


def fits_text(col: Column | str) -> Column:
    """Null or at most 50 UTF-8 bytes (the warehouse VARCHAR(50) limit)."""
    c = _c(col)
    return c.isNull() | (F.octet_length(c) <= MAX_TEXT_BYTES)


def short_decimal_text(col: Column | str) -> Column:
    """Shortest text of a scale-2 decimal with at least one fractional digit.

    5.20 -> '5.2', 10.00 -> '10.0', 5.25 -> '5.25'.
    """
    s = _c(col).cast("decimal(38,2)").cast("string")
    return F.when(s.endswith("0"), s.substr(F.lit(1), F.length(s) - 1)).otherwise(s)


def csv_field(col: Column | str) -> Column:
    """A CSV field: double-quoted (inner quotes doubled) only if it holds a
    comma, quote, CR or LF; null renders as an empty field."""
    c = _c(col)
    needs = c.rlike('[,"\r\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(c), F.lit(""))


def csv_line(*cols: Column | str) -> Column:
    """One CSV line (no terminator) from the given columns."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])


# A comma and the field after it, read from the left: quoted from its first
# character on, or anything up to the next comma. A quote further on is text.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*)'


def csv_fields(col: Column | str) -> Column:
    """Split one CSV line into its field values (array of strings).

    A field wrapped in double quotes is unquoted and its doubled quotes
    become one; an empty field is an empty string, trailing ones included.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(col)), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


# A record up to its line end. Line breaks inside a quoted field belong to it.
_RECORD_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"(?=[,\r\n]|\z)|[^,\r\n]*+)'
_CSV_RECORD = rf"(?!\z)({_RECORD_FIELD}(?:,{_RECORD_FIELD})*+)(?:\r\n|[\r\n]|\z)"


def csv_records(col: Column | str) -> Column:
    """Split a whole CSV text into its records (array of strings); a line end
    after the last record begins no further one."""
    return F.regexp_extract_all(_c(col), F.lit(_CSV_RECORD), 1)
