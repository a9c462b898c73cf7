"""Staged-object loads, queue handling and notifications."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tests import model
from tests.compare import assert_same, norm
from tillflow.plans import events as E
from tillflow.plans import loading as L

SQL_CASES = [
    (L.decode_manifest, L.DECODE_MANIFEST_SQL),
    (L.route_dataset, L.ROUTE_DATASET_SQL),
    (L.missing_staged_objects, L.MISSING_STAGED_OBJECTS_SQL),
    (L.load_row_counts, L.LOAD_ROW_COUNTS_SQL),
    (E.parse_arrival_events, E.PARSE_ARRIVAL_EVENTS_SQL),
    (E.event_upload_match, E.EVENT_UPLOAD_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), base, sql)


def _pd(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scan_staged_csv_matches_python_csv(spark, request, which):
    base = request.getfixturevalue(which)
    staged = _pd(base, "staged_files")
    want = set()
    for key, content in zip(staged["bucket_key"], staged["content"]):
        dt = model.route(key)
        if dt is None:
            continue
        for line_no, vals in model.data_rows(key, content):
            want.add((key, line_no, dt, tuple(zip(model.HEADERS[dt], vals))))
    got = {(r["bucket_key"], r["line_no"], r["data_type"],
            tuple((c, r["fields"][c]) for c in model.HEADERS[r["data_type"]]))
           for r in L.scan_staged_csv(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("dt,job,table", [
    ("products", L.load_products, "dw_products"),
    ("baskets", L.load_basket, "dw_basket"),
    ("transactions", L.load_transactions, "dw_transactions"),
])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_staged_loads_equal_one_object_at_a_time(spark, request, which, dt, job, table):
    base = request.getfixturevalue(which)
    staged = _pd(base, "staged_files").sort_values(["written_at", "bucket_key"])
    objs = [(k, k, c) for k, c in zip(staged["bucket_key"], staged["content"]) if model.route(k) == dt]
    held = model.held_keys(_pd(base, table), dt)
    want = sorted((b, model.key_of(dt, v)) for b, v in model.apply_objects(objs, dt, held))
    cols = model.HEADERS[dt]
    got = sorted((r["bucket_key"], model.key_of(dt, [None if r[c] is None else str(r[c]) for c in cols]))
                 for r in job(spark, base).collect())
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_dedupe_matches_sequential_queue(spark, request, which):
    base = request.getfixturevalue(which)
    m = _pd(base, "load_messages")
    want = sorted(model.deliver(zip(m["message_id"], m["sent_at"], m["body"])))
    got = sorted(r["message_id"] for r in L.dedupe_load_messages(spark, base).collect())
    assert got == want


def test_dedupe_window_is_not_extended_by_suppressed_messages(spark):
    # Made-up queue: one body resent every 200 seconds, plus another body.
    rows = [(i + 1, pd.Timestamp("2022-01-01") + pd.Timedelta(seconds=200 * i), "A") for i in range(6)]
    rows.append((99, pd.Timestamp("2022-01-01 00:00:10"), "B"))
    df = spark.createDataFrame(
        [(a, b.to_pydatetime(), c) for a, b, c in rows], "message_id long, sent_at timestamp_ntz, body string")
    from tillflow.operators.dedupe import deliver_messages
    got = sorted(r["message_id"] for r in deliver_messages(df).collect())
    assert got == [1, 3, 5, 99]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_staged_messages_equals_sequential_run(spark, request, which):
    base = request.getfixturevalue(which)
    m = _pd(base, "load_messages")
    staged = _pd(base, "staged_files")
    content = dict(zip(staged["bucket_key"], staged["content"]))
    delivered = set(model.deliver(zip(m["message_id"], m["sent_at"], m["body"])))
    held = {dt: model.held_keys(_pd(base, t), dt) for dt, t in
            [("products", "dw_products"), ("baskets", "dw_basket"), ("transactions", "dw_transactions")]}
    names = {"products": "products", "baskets": "basket", "transactions": "transactions"}
    want = {}
    for mid, body in sorted(((i, b) for i, b, s in zip(m["message_id"], m["body"], m["sent_at"])
                             if i in delivered),
                            key=lambda r: (m.set_index("message_id").loc[r[0], "sent_at"], r[0])):
        key = model.bucket_key_of(body)
        dt = model.route(key)
        if dt is None or key not in content:
            want[mid] = (key, names.get(dt), True, 0, 0)
            continue
        rows = model.data_rows(key, content[key])
        app = model.apply_objects([(mid, key, content[key])], dt, held[dt])
        want[mid] = (key, names[dt], False, len(rows), len(app))
    got = {r["message_id"]: (r["bucket_key"], r["target"], r["rejected"], r["rows_read"], r["rows_appended"])
           for r in L.load_staged_messages(spark, base).collect()}
    assert {k: tuple(norm(x) for x in v) for k, v in got.items()} == want


def test_csv_fields_match_python_csv(spark):
    import csv

    from tillflow.functions.text import csv_fields
    lines = ["a,,b", ",", "", 'a,"b,c",d', '"x""y",z', "a,b,", ",,", '"",""', 'a"b,c', "x, y",
             '"é,ü",ß', ' "q" ,r']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "l string").select(
        csv_fields("l")).collect()]
    want = [next(csv.reader([x])) if x else [""] for x in lines]
    assert got == want


def _py_conform(dt, v):
    def empty(x):
        return x is None or x == ""

    def short(x):
        return x is None or len(x.encode("utf-8")) <= 50

    texts = {"products": [0, 1], "baskets": [0, 1], "transactions": [0, 1, 4]}[dt]
    ids = {"products": [0], "baskets": [0, 1], "transactions": [0, 1]}[dt]
    if any(empty(v[i]) for i in ids) or not all(short(v[i]) for i in texts):
        return False
    if dt == "products":
        return empty(v[2]) or bool(model.NUM.match(v[2]))
    if dt == "baskets":
        return empty(v[2]) or (bool(model.INT.match(v[2])) and abs(int(v[2])) < 2**31)
    return (empty(v[2]) or model._real_time(v[2])) and (empty(v[3]) or bool(model.NUM.match(v[3])))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_conform_types_matches_python_rules(spark, request, which):
    base = request.getfixturevalue(which)
    staged = _pd(base, "staged_files")
    want = {}
    for key, content in zip(staged["bucket_key"], staged["content"]):
        dt = model.route(key)
        if dt is None:
            continue
        for line_no, vals in model.data_rows(key, content):
            want[(key, line_no)] = (dt, _py_conform(dt, vals))
    got = {(r["bucket_key"], r["line_no"]): (r["data_type"], r["valid"])
           for r in L.conform_types(spark, base).collect()}
    assert got == want
    assert all((r["reason"] is None) == r["valid"] for r in L.conform_types(spark, base).collect())


def test_event_times_are_utc_whatever_the_session_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from tillflow.sources.events import utc_wall_time
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        texts = ["2022-03-27T01:30:00.000Z", "2022-07-01T10:00:00+01:00", "2022-07-01T10:00:00", "nonsense"]
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        got = [r[0] for r in df.select(utc_wall_time(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [dt.datetime(2022, 3, 27, 1, 30), dt.datetime(2022, 7, 1, 9, 0),
                   dt.datetime(2022, 7, 1, 10, 0), None]


def test_dedupe_across_stretches_of_time(spark, monkeypatch):
    import random

    from tillflow.operators import dedupe
    monkeypatch.setattr(dedupe, "SPAN", 2)
    rng, rows, at = random.Random(3), [], {"a": 0, "b": 0}
    for i in range(400):  # bodies sent with gaps on both sides of the window
        body = rng.choice("ab")
        at[body] += rng.choice([1, 100, 299, 300, 301, 2000])
        rows.append((i, pd.Timestamp(at[body], unit="s").to_pydatetime(), body))
    df = spark.createDataFrame(rows, "message_id long, sent_at timestamp_ntz, body string").repartition(4)
    got = sorted(r["message_id"] for r in dedupe.deliver_messages(df).collect())
    assert got == sorted(model.deliver(rows))
