"""URL rules, and trees on held-out URLs. All URLs are made up."""

from __future__ import annotations

import random

import pytest

from tillflow.llm import url_filter
from tillflow.llm.url_filter import Rule


def made_up(i: int) -> tuple[str, bool]:
    """Blocked URLs have many parameters and digits; the others are short words."""
    rng, bad = random.Random(i), i % 3 == 0
    name = "".join(rng.choices("abcdefgh", k=8))
    if bad:
        return f"http://{name}.example.net/{rng.randrange(10**9)}?{'&'.join(f'k{j}={rng.randrange(10**6)}' for j in range(rng.randrange(2, 6)))}", bad
    return f"http://{name}.example.net/{name[:4]}/{name[4:]}", bad


@pytest.fixture
def few_trees(monkeypatch):
    monkeypatch.setattr(url_filter, "TREES", 2)


def test_rules(spark, few_trees):
    urls = {"http://Shop.Example.ORG/es/1": ("shop.example.org", "/es/1", "example.org/es/", "block"),
            "http://example.org/en/15?x=/es/": ("example.org", "/en/15", "example.org/en/1", "block"),
            "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
            "http://a.com/fr/x#top": ("a.com", "/fr/x", "com/fr/", "allow"), "http://a.com/de/": ("a.com", "/de/", "com/de/", "block")}
    table = spark.createDataFrame([(u, "x", "y", "z") for u in urls], "url string, host string, length string, row string")
    got = {r.url: r for r in url_filter.judge(table.union(table)).collect()}
    assert {u: (r.host, r.path, r.rule, r.verdict) for u, r in got.items()} == urls
    assert {(r.length, r.row) for r in got.values()} == {("y", "z")}


def test_urls_without_a_host(spark, few_trees):
    odd = [None, "", "example.org/es/", "http://", "http://org", "x" * 50_000, "http://a.org/1\n2", "ftp://q://r"]
    known = [(f"http://a{i}.{t}/", ) for i in range(9) for t in ("com/de", "org")]
    got = url_filter.judge(spark.createDataFrame([(u,) for u in odd] + known, "url string")).collect()
    by = {r.url: r for r in got}
    assert len(got) == len(odd) + len(known) and all(0 <= r.score <= 1 and r.verdict in ("allow", "block") for r in got)
    assert {(r.host, r.path, r.rule) for u, r in by.items() if u in odd[:4] + odd[5:6]} == {("", "", None)}
    assert (by["http://org"].host, by["http://org"].rule) == ("org", None)  # no path, so no rule that asks for one
    assert (by["http://a.org/1\n2"].path, by["ftp://q://r"].host, by["ftp://q://r"].path) == ("/1\n2", "q:", "//r")


def test_without_examples_or_rows(spark):
    one = spark.createDataFrame([("http://a.net/",)], "url string")
    assert [tuple(r) for r in url_filter.judge(one).collect()] == [("http://a.net/", "a.net", "/", None, "allow", 0.0)]
    assert url_filter.judge(one, (Rule("b.net", "/", "block"),)).first().verdict == "allow"
    assert url_filter.judge(one.where("false")).count() == 0


def test_held_out_urls(spark):
    urls = spark.createDataFrame([made_up(i) for i in range(900)], "url string, blocked boolean")
    split = urls.select("*", url_filter.url_host(urls.url).alias("host"), url_filter.url_path(urls.url).alias("path"))
    model = url_filter.train(split.where("crc32(url) % 5 <> 0"))
    held_out = model.score(split.where("crc32(url) % 5 = 0")).collect()
    assert sum((r.score >= 0.5) == r.blocked for r in held_out) >= 0.95 * len(held_out) > 100
