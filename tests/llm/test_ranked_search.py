"""Ranked search against scores worked out one document at a time."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import pytest

from tillflow.llm import ranked_search

WORDS = [f"w{i}" for i in range(60)] + ["café", "Tea", "TEA", "½"]


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or ""))


def ranked(docs: list, items: dict, best: int) -> set:
    vectors = [(i, terms(text)) for i, text in docs]
    n, total = sum(1 for _, v in vectors if v), sum(sum(v.values()) for _, v in vectors)
    out = set()
    for item, text in items.items():
        found = []
        for i, v in vectors:
            m, score = 75 + 25 * sum(v.values()) * n // max(total, 1), 0
            for t, repeats in terms(text).items():
                weight = floor(1000 * log((2 * n + 2) / (2 * sum(t in v for _, v in vectors) + 1)))
                score += repeats * weight * (10**9 * v[t] // (1000 * v[t] + 12 * m))
            if score:
                found.append((-score, i))
        out |= {(item, k, i, -s) for k, (s, i) in enumerate(sorted(found)[:best], 1)}
    return out


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(5)
    weights = [1 / (k + 1) for k in range(len(WORDS))]
    docs = [(i, " ".join(rng.choices(WORDS, weights, k=rng.choice([1, 5, 40, 200])))) for i in range(900)]
    return docs + [(1000 + i, docs[7][1]) for i in range(150)] + [(2000, None), (2001, ""), (2002, "w1 " * 30_000), (2003, "!?")]


@pytest.mark.parametrize("block", [ranked_search.BLOCK_CHARS, 40])
def test_equals_brute_force(spark, docs, block, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", block)
    items = {i: " ".join(random.Random(i).choices(WORDS, k=12)) for i in range(6)} | {7: docs[7][1], 8: "nowhere", 9: "", 10: "tea tea tea!"}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in docs], "doc_id long, text string, rank string, n int").repartition(3)
    queries = spark.createDataFrame([*items.items(), (0, items[0]), (11, None)], "item_id long, text string")
    got = ranked_search.search(table, queries).collect()
    assert [r for r in got if got.count(r) > 1] == []
    assert {tuple(r) for r in got} == ranked(docs, items, 20)


def test_nothing_to_search_or_to_find(spark):
    docs = spark.createDataFrame([(None, "tea"), (3, "tea")], "doc_id long, text string")
    item = spark.createDataFrame([("a", "tea milk")], "item_id string, text string")
    assert [(r.rank, r.doc_id) for r in ranked_search.search(docs, item).orderBy("rank").collect()] == [(1, 3), (2, None)]
    assert ranked_search.search(docs.where("false"), item).count() == ranked_search.search(docs, item.where("false")).count() == 0
