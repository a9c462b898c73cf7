"""Zoneless parsing of till times.

A till writes ``a/b/yyyy H:mm``: one or two digits, slash, one or two digits,
slash, four digits, a space, one or two hour digits, a colon and two minute
digits. Tills are day-first. The legacy loader read the same text month-first
whenever that named a real date, so warehouse tables it filled hold 12 March
as 3 December. Both readings are built from ``try_make_timestamp_ntz``: no
time zone or daylight-saving rule ever shifts a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TILL_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _parts(text: Column) -> Column:
    # Once the shape matches, splitting at '/', ' ' and ':' gives exactly
    # [a, b, year, hour, minute]. One shape test and one split per row;
    # both readings share them.
    return F.split(text, "[/ :]", -1)


def _make(year: Column, month: Column, day: Column, hour: Column, minute: Column,
          second: Column | None = None) -> Column:
    # try_make_timestamp_ntz is null for impossible dates; years before 1,
    # hours past 23 and leap seconds are rejected explicitly.
    second = F.lit(0) if second is None else second
    ok = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59)
    return F.when(ok, F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def _reading(col: Column | str, month_first: bool) -> Column:
    text = _c(col)
    p = _parts(text)

    def n(i: int) -> Column:
        return p[i].cast("int")

    month, day = (n(0), n(1)) if month_first else (n(1), n(0))
    return F.when(text.rlike(TILL_TIME_PATTERN), _make(n(2), month, day, n(3), n(4)))


def parse_day_first(col: Column | str) -> Column:
    """Timestamp (NTZ) of a till time read day-first; null if not a real time."""
    return _reading(col, month_first=False)


def parse_month_first(col: Column | str) -> Column:
    """Timestamp (NTZ) of a till time read month-first; null if not real."""
    return _reading(col, month_first=True)


def parse_legacy(col: Column | str) -> Column:
    """The legacy reading: month-first when that is a real date, else day-first."""
    return F.coalesce(parse_month_first(col), parse_day_first(col))


def parse_order_time(col: Column | str, legacy: bool = False) -> Column:
    """Day-first reading, or the legacy reading when ``legacy`` is set."""
    return parse_legacy(col) if legacy else parse_day_first(col)


STAGED_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def parse_staged_time(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a staged file as TIMESTAMP_NTZ, null if not real."""
    text = _c(col)
    shaped = text.rlike(STAGED_TIME_PATTERN)

    def num(a: int, n: int) -> Column:
        return F.substring(text, a, n).cast("int")

    return F.when(
        shaped, _make(num(1, 4), num(6, 2), num(9, 2), num(12, 2), num(15, 2), num(18, 2))
    )
