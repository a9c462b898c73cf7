"""Plain-Python statements of the load rules, applied one object or message
at a time, for checking the distributed jobs against a brute-force run."""

from __future__ import annotations

import csv
import json
import re

import pandas as pd

HEADERS = {
    "products": ["product_id", "product_name", "product_price"],
    "baskets": ["order_id", "product_id", "quantity"],
    "transactions": ["branch_name", "order_id", "order_time", "total_price", "payment_method"],
}
KEYS = {"products": [0], "baskets": [0, 1, 2], "transactions": [1]}
NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
INT = re.compile(r"^[+-]?[0-9]+$")
TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def route(key):
    if key is None:
        return None
    for t in ("products", "baskets", "transactions"):
        if f"_{t}.csv" in key:
            return t
    return None


def lines_of(content):
    parts = re.split(r"\r?\n", content)
    if parts and parts[-1] == "":
        parts = parts[:-1]
    return parts


def data_rows(key, content):
    """(line_no, values) of an object's data lines, padded to the header."""
    dt = route(key)
    cols = HEADERS[dt]
    out = []
    for i, line in enumerate(lines_of(content), start=1):
        if i == 1 and line == ",".join(cols):
            continue
        vals = next(csv.reader([line])) if line else [""]
        vals = (vals + [None] * len(cols))[: len(cols)]
        out.append((i, vals))
    return out


def _real_time(s):
    if not TIME.match(s):
        return False
    try:
        pd.Timestamp(s)
        y, mo, d = int(s[:4]), int(s[5:7]), int(s[8:10])
        import datetime
        datetime.datetime(y, mo, d, int(s[11:13]), int(s[14:16]), int(s[17:19]))
        return True
    except ValueError:
        return False


def loadable(dt, v):
    def empty(x):
        return x is None or x == ""

    def short(x):
        return x is None or len(x.encode()) <= 50

    def ident(x):
        return not empty(x) and short(x)

    if dt == "products":
        return ident(v[0]) and short(v[1]) and (empty(v[2]) or bool(NUM.match(v[2])))
    if dt == "baskets":
        return ident(v[0]) and ident(v[1]) and (empty(v[2]) or (bool(INT.match(v[2])) and abs(int(v[2])) < 2**31))
    return (ident(v[0]) and ident(v[1]) and (empty(v[2]) or _real_time(v[2]))
            and (empty(v[3]) or bool(NUM.match(v[3]))))


def key_of(dt, v):
    k = [v[i] for i in KEYS[dt]]
    if dt == "baskets":
        k[2] = None if k[2] in (None, "") else int(k[2])
    return tuple(k)


def held_keys(dw, dt):
    if dt == "products":
        return {(r,) for r in dw["product_id"]}
    if dt == "baskets":
        return {(o, p, None if pd.isna(q) else int(q))
                for o, p, q in zip(dw["order_id"], dw["product_id"], dw["quantity"])}
    return {(r,) for r in dw["order_id"]}


def apply_objects(objects, dt, held):
    """objects: iterable of (batch_id, key, content) in load order.
    Returns [(batch_id, values)] appended, updating ``held``."""
    out = []
    for batch, key, content in objects:
        mine = [v for _, v in data_rows(key, content) if loadable(dt, v)]
        new = [v for v in mine if key_of(dt, v) not in held]
        out.extend((batch, v) for v in new)
        held.update(key_of(dt, v) for v in new)
    return out


def deliver(messages, window_us=300_000_000):
    """message rows (message_id, sent_at, body) -> delivered ids."""
    last = {}
    kept = []
    for mid, ts, body in sorted(messages, key=lambda r: (r[1], r[0])):
        t = pd.Timestamp(ts).value // 1000
        if body in last and t - last[body] <= window_us:
            continue
        last[body] = t
        kept.append(mid)
    return kept


def bucket_key_of(body):
    try:
        obj = json.loads(body)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    k = obj.get("bucket_key")
    return k if isinstance(k, str) else None
