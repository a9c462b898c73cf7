"""Object-key rules for raw uploads and staged datasets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def source_file(key: Column | str) -> Column:
    """The part of an object key after its last '/', or the whole key."""
    return F.substring_index(_c(key), "/", -1)


def staged_key(key: Column | str, data_type: Column | str) -> Column:
    """Staged object key: the raw key without its last '.extension'
    (directories kept; only the last dot counts) plus ``_<data_type>.csv``."""
    dt = F.lit(data_type) if isinstance(data_type, str) and data_type in (
        "products", "baskets", "transactions") else _c(data_type)
    stem = F.regexp_replace(_c(key), r"(?s)\.[^.]*$", "")
    return F.concat(stem, F.lit("_"), dt, F.lit(".csv"))


def route_key(key: Column | str, names: tuple[str, str, str] = ("products", "baskets", "transactions")) -> Column:
    """Table a staged key feeds by the legacy substring rule, checked in the
    order products, baskets, transactions; null when none matches.

    ``names`` gives the value returned for each of the three cases.
    """
    k = _c(key)
    return (
        F.when(k.contains("_products.csv"), F.lit(names[0]))
        .when(k.contains("_baskets.csv"), F.lit(names[1]))
        .when(k.contains("_transactions.csv"), F.lit(names[2]))
    )
