"""Property tests of the core expressions against plain Python.

Each property draws a list of examples and checks them in one Spark job.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillflow.functions.keys import order_key, product_key
from tillflow.functions.text import csv_fields, csv_line
from tillflow.functions.times import parse_day_first, parse_legacy

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))


def _py_product_key(s: str) -> str:
    return str(int.from_bytes(hashlib.sha256(s.encode("utf-8")).digest(), "big"))[:10]


@SETTINGS
@given(st.lists(st.text(min_size=0, max_size=40), min_size=1, max_size=300))
def test_product_key_equals_python_big_integers(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "item string")
    got = [r[0] for r in df.select(product_key("item")).collect()]
    assert got == [_py_product_key(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.text(max_size=20), st.text(max_size=20)), min_size=1, max_size=200))
def test_order_key_equals_md5_of_concatenation(spark, pairs):
    df = spark.createDataFrame(pairs, "order_time string, branch_name string")
    got = [r[0] for r in df.select(order_key()).collect()]
    assert got == [hashlib.md5((a + b).encode("utf-8")).hexdigest() for a, b in pairs]


_SHAPE = re.compile(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$", re.ASCII)


def _py_time(text: str, month_first: bool):
    m = _SHAPE.match(text)
    if not m:
        return None
    a, b, y, h, mi = (int(x) for x in m.groups())
    month, day = (a, b) if month_first else (b, a)
    try:
        return dt.datetime(y, month, day, h, mi)
    except ValueError:
        return None


times = st.builds(
    lambda a, b, y, h, m, sep: f"{a}/{b}/{y:04d}{sep}{h}:{m:02d}",
    st.integers(0, 40), st.integers(0, 40), st.integers(0, 2100), st.integers(0, 30),
    st.integers(0, 70), st.sampled_from([" ", " ", "  ", "T"]))


@SETTINGS
@given(st.lists(st.one_of(times, st.text(max_size=16)), min_size=1, max_size=300))
def test_time_readings_equal_python_datetime(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [(r[0], r[1]) for r in df.select(parse_day_first("t"), parse_legacy("t")).collect()]
    want = [(_py_time(t, False), _py_time(t, True) or _py_time(t, False)) for t in texts]
    assert got == want


fields = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n"),
                 max_size=12)


@SETTINGS
@given(st.lists(st.lists(fields, min_size=3, max_size=3), min_size=1, max_size=200))
def test_csv_render_then_parse_round_trips(spark, rows):
    df = spark.createDataFrame([tuple(r) for r in rows], "a string, b string, c string")
    got = [list(r[0]) for r in df.select(csv_fields(csv_line("a", "b", "c"))).collect()]
    assert got == rows
