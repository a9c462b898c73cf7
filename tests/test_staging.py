"""Staging views: object keys, manifest bodies, dataset counts and files."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from tillflow.functions.paths import staged_key
from tillflow.functions.text import csv_line, short_decimal_text


def test_staged_key_rules(spark):
    keys = ["2022/north.v2.csv", "a/b.c/d", "plain", "x.csv", ".hidden"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(staged_key("k", "products")).collect()]
    assert got == ["2022/north.v2_products.csv", "a/b_products.csv", "plain_products.csv",
                   "x_products.csv", "_products.csv"]


def test_csv_rendering_rules(spark):
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', "5.20"), ("plain", "x\ny", "10.00"), (None, "", "5.25")],
        "a string, b string, d string")
    got = [r[0] for r in df.select(csv_line("a", "b", short_decimal_text(F.col("d").cast("decimal(12,2)")))).collect()]
    assert got == ['"a,b","say ""hi""",5.2', 'plain,"x\ny",10.0', ",,5.25"]
