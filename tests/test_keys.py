"""Known answers of the product key for menu item texts."""

from __future__ import annotations

from tillflow.functions.keys import product_key, product_key_exact

# Item texts with their expected product keys (first ten decimal digits of
# the SHA-256 of the whole text, price included).
KNOWN = [
    ("Large Latte - 2.45", "2350092240"),
    ("Regular Flavoured iced latte - Hazelnut - 2.75", "7585322013"),
    ("Regular Latte - 2.15", "1016117694"),
    ("Regular Flat white - 2.15", "3218382545"),
    ("Large Flat white - 2.45", "2028905625"),
    ("Regular Flavoured latte - Hazelnut - 2.55", "2124595559"),
    ("Large Flavoured latte - Hazelnut - 2.85", "8511925696"),
    ("Regular Flavoured iced latte - Caramel - 2.75", "8901229722"),
    ("Regular Flavoured iced latte - Vanilla - 2.75", "3266976701"),
    ("Large Flavoured iced latte - Hazelnut - 3.25", "8567078067"),
    ("Large Flavoured iced latte - Caramel - 3.25", "1111434447"),
    ("Large Flavoured iced latte - Vanilla - 3.25", "9114808534"),
]


def test_product_keys_match_known_values(spark):
    df = spark.createDataFrame([(t,) for t, _ in KNOWN], "item string")
    got = [tuple(r) for r in df.select(product_key("item"), product_key_exact("item")).collect()]
    assert got == [(k, k) for _, k in KNOWN]
