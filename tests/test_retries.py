"""Messages tried again, compared with one message at a time."""

from __future__ import annotations

from datetime import datetime, timedelta

import pandas as pd
import pytest

from tests import model
from tillflow.plans.retries import run_message_retries
from tillflow.sources.warehouse import Warehouse

TYPES = {"products": "dw_products", "baskets": "dw_basket", "transactions": "dw_transactions"}


def outcomes(base: str) -> list[tuple]:
    """Every message in turn, as one worker for each group would take them."""
    messages, objects = pd.read_parquet(f"{base}/load_messages.parquet"), pd.read_parquet(f"{base}/staged_files.parquet")
    delivered = set(model.deliver(messages[["message_id", "sent_at", "body"]].itertuples(index=False, name=None)))
    objects = {r.bucket_key: r for r in objects.itertuples()}
    free: dict = {}
    done = []
    for m in messages.sort_values(["sent_at", "message_id"]).itertuples():
        if m.message_id not in delivered:
            continue
        key, at, tries = model.bucket_key_of(m.body), max(m.sent_at, free.get(m.group_id, m.sent_at)), 0
        there = objects.get(key) if key and model.route(key) else None
        loaded = False
        while tries < 10 and not loaded:
            tries += 1
            loaded = there is not None and there.written_at <= at
            at += timedelta(seconds=0 if loaded else 120)
        free[m.group_id] = at
        done.append((at, m.sent_at, m.message_id, key, tries, loaded))
    held = {dt: model.held_keys(pd.read_parquet(f"{base}/{table}.parquet"), dt) for dt, table in TYPES.items()}
    out = []
    for at, _, message, key, tries, loaded in sorted(done, key=lambda r: r[:3]):
        dt = model.route(key) if loaded else None
        rows = model.apply_objects([(message, key, objects[key].content)], dt, held[dt]) if loaded else []
        out.append((message, key, tries, loaded, at.to_pydatetime(), len(rows)))
    return sorted(out)


def report(df) -> list[tuple]:
    return sorted(map(tuple, df.select("message_id", "bucket_key", "tries", "loaded", "finished_at", "rows_appended").collect()))


@pytest.fixture(scope="module")
def late_dir(spark, small_dir, tmp_path_factory):
    """The tables with objects that come up to 40 minutes after their messages (made up for the test)."""
    folder = tmp_path_factory.mktemp("late")
    for name in ("load_messages", "staged_files", *TYPES.values()):
        df = pd.read_parquet(f"{small_dir}/{name}.parquet")
        if name == "staged_files":
            df["written_at"] += pd.to_timedelta([i * 137 % 2400 for i in range(len(df))], unit="s")
        df.to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us")
    return str(folder)


def test_runs_that_divide_the_time_equal_one_message_at_a_time(spark, late_dir, tmp_path, monkeypatch):
    want = outcomes(late_dir)
    assert {tries for _, _, tries, _, _, _ in want} > {1, 2, 10}
    whole = str(tmp_path / "whole")
    assert report(run_message_retries(spark, late_dir, whole, "all")) == want
    assert report(run_message_retries(spark, late_dir, whole, "again")) == want

    # One run ends while a message is being tried again; the next stops before it is committed.
    parts, waiting = str(tmp_path / "parts"), [r for r in want if 3 < r[2] < 10][0]
    between = waiting[4] - timedelta(seconds=130)
    first = report(run_message_retries(spark, late_dir, parts, "1", until=between))
    assert first == [r for r in want if r[4] <= between]
    still_open = Warehouse(spark, parts).read("open_messages", "1").where(f"message_id = {waiting[0]}").first()
    assert still_open.tries == waiting[2] - 2 + (waiting[4] - timedelta(seconds=120) <= between)
    write = Warehouse._write

    def stop(self, rows, name, attempt):
        if name == "open_messages":
            raise OSError("lost")
        write(self, rows, name, attempt)
    monkeypatch.setattr(Warehouse, "_write", stop)
    with pytest.raises(OSError):
        run_message_retries(spark, late_dir, parts, "2", until=datetime(2023, 1, 1))
    monkeypatch.undo()
    assert report(run_message_retries(spark, late_dir, parts, "2")) == want
    for table in TYPES.values():
        assert Warehouse(spark, parts).table(table).count() == Warehouse(spark, whole).table(table).count()


def test_reasons(spark, late_dir, tmp_path):
    reasons = {r.reason: r for r in run_message_retries(spark, late_dir, str(tmp_path), "all").where("NOT loaded").collect()}
    assert {"late_object", "missing_object", "malformed", "unrouted"} >= set(reasons) and len(reasons) >= 3
    assert all(r.tries == 10 and r.rows_appended == 0 for r in reasons.values())
