"""Deterministic order and product keys.

* The order key is the MD5 hex digest of the raw time text immediately
  followed by the raw branch text. Text is hashed exactly as stored.
* The product key is the first ten decimal digits of the SHA-256 digest of
  the whole item text, read as an unsigned big-endian 256-bit integer.

Spark has no 256-bit integer type and ``conv`` stops at 64 bits, so the
product key is computed in two tiers, both exact:

1. Fast path. The top 60 bits of the digest, as a double, are scaled to a number v
   with ten digits before the point. Rounding and the bits left out change v by
   less than 0.00005. If v less and v plus 0.0001 have the same ten digits, those
   are the key.
2. Exact path, for the one digest in some thousands that is too near the next number:
   the eight 32-bit words of the digest are folded, most significant
   first, into three base-10^28 limbs held as DECIMAL(38,0). A limb times
   2^32 plus a carry stays below 10^38 and every carry is below 2^32, so
   nothing overflows.

Both tiers are built-in SQL expressions; the second is only evaluated for
rows the first cannot settle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = 2**32          # radix of one digest word
_LIMB = 10**28         # radix of one decimal limb
_LIMB_DIGITS = 28
# 2^196 / 10^68: takes the top 60 bits to ten digits, or fewer where the whole number is shorter.
_SCALE = 2**196 / 10**68
_MARGIN = 1e-4

_EXACT_SQL = f"""
aggregate(
  transform(sequence(0, 7), i -> CAST(conv(substr({{h}}, i * 8 + 1, 8), 16, 10) AS DECIMAL(38,0))),
  CAST(array(0, 0, 0) AS ARRAY<DECIMAL(38,0)>),
  (acc, w) -> CAST(array(
      acc[0] * {_WORD} + ((acc[1] * {_WORD} + ((acc[2] * {_WORD} + w) div {_LIMB})) div {_LIMB}),
      (acc[1] * {_WORD} + ((acc[2] * {_WORD} + w) div {_LIMB})) % {_LIMB},
      (acc[2] * {_WORD} + w) % {_LIMB}) AS ARRAY<DECIMAL(38,0)>),
  acc -> substr(ltrim('0', array_join(
      transform(acc, x -> lpad(CAST(x AS STRING), {_LIMB_DIGITS}, '0')), '')), 1, 10))
"""

_TOP_SQL = f"CAST(CAST(conv(substr({{h}}, 1, 15), 16, 10) AS BIGINT) AS DOUBLE) * {_SCALE!r}D"


def order_key(order_time: str = "order_time", branch_name: str = "branch_name") -> Column:
    """MD5 hex of the raw time text followed by the raw branch text.

    Null when either input is null.
    """
    return F.md5(F.concat(F.col(order_time), F.col(branch_name)))


def product_key_exact(item: str) -> Column:
    """Product key by exact limb arithmetic only (reference implementation)."""
    h = f"sha2(`{item}`, 256)"
    return F.when(F.col(item).isNotNull(), F.expr(_EXACT_SQL.format(h=h)))


def product_key(item: str) -> Column:
    """First ten decimal digits of SHA-256(item) as an unsigned integer.

    ``item`` names a string column; the result is null where it is null.
    """
    h = f"sha2(`{item}`, 256)"
    top = F.expr(_TOP_SQL.format(h=h))
    value = top * F.pow(F.lit(10.0), 9 - F.floor(F.log10(top)))
    lo, hi = F.floor(value - _MARGIN), F.floor(value + _MARGIN)
    settled = (lo == hi) & (lo >= 10**9) & (lo < 10**10)
    # `settled` is the first condition so that the digest and its number are
    # shared by common-subexpression elimination and computed once per row.
    return (
        F.when(settled, lo.cast("string"))
        .when(F.col(item).isNull(), F.lit(None).cast("string"))
        .otherwise(F.expr(_EXACT_SQL.format(h=h)))
    )
