"""Parsing rules at their edges, with answers written out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tillflow.functions.json import parse_object
from tillflow.functions.text import csv_fields, is_decimal_text
from tillflow.functions.times import parse_day_first, parse_staged_time
from tillflow.plans.dashboards import branch_revenue


def one(spark, value, expression):
    return spark.createDataFrame([(value,)], "v string").select(expression("v").alias("x")).first().x


@pytest.mark.parametrize("line, fields", [
    ('123,Cake 6",3.00', ["123", 'Cake 6"', "3.00"]),
    ('1,"Tea, large",2', ["1", "Tea, large", "2"]),
    ('"say ""hi""",', ['say "hi"', ""]),
    ("", [""]),
    (",,", ["", "", ""]),
    ('"",x', ["", "x"]),
])
def test_csv_fields(spark, line, fields):
    assert one(spark, line, csv_fields) == fields


@pytest.mark.parametrize("text, good", [("5.20", True), ("5", True), ("5.20\n", False), ("5.", False), ("", False)])
def test_decimal_text_ends_with_its_digits(spark, text, good):
    assert one(spark, text, is_decimal_text) is good


def test_times_end_with_their_minutes(spark):
    assert one(spark, "13/03/2022 08:00", parse_day_first) == dt.datetime(2022, 3, 13, 8)
    assert one(spark, "13/03/2022 08:00\n", parse_day_first) is None
    assert one(spark, "2022-03-13 08:00:00\n", parse_staged_time) is None


@pytest.mark.parametrize("text, good", [
    ('{"bucket_key":"a"}', True), ('{"bucket_key":"a"} junk', False), ('[{"a":1}]', False), ('{"a":1},{"b":2}', False),
    ("3", False), ("", False), (None, False), ("{", False),
])
def test_whole_text_is_one_object(spark, text, good):
    assert one(spark, text, lambda c: parse_object(c).isNotNull()) is good


def test_equal_revenues_rank_by_name(spark):
    rows = [("B", 0.1), ("B", 0.2), ("B", 0.3), ("A", 0.3), ("A", 0.2), ("A", 0.1), ("C", None)]
    got = branch_revenue(spark.createDataFrame(rows, "branch_name string, total_price double")).orderBy("rank").collect()
    assert [(r.branch_name, r.sales, r.revenue) for r in got] == [("A", 3, 0.6), ("B", 3, 0.6), ("C", 1, 0.0)]
