"""Vector search against brute force, and web archives read back."""

from __future__ import annotations

import io
import zipfile

import numpy as np

from tillflow.llm import vp_search, web_archive
from tillflow.llm.zip_store import ZipStore


def test_nearest_with_exact_bounds(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 8))
    vectors[300:340] = vectors[0]  # a group of copies, which tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [
        (2000, None, "x"), (2001, [0.0] * 8, "x"), (2002, [None] + [1.0] * 7, "x"), (2003, [float("nan")] * 8, "x"), (None, [1.0] * 8, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string")
    got = {}
    for r in vp_search.nearest(table, table.where("vec_id % 50 = 0"), relax=1.0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in range(0, 900, 50):
        score = np.round(unit @ unit[query], 12)
        score[query] = -2
        assert got[query] == np.lexsort((np.arange(900), -score))[:5].tolist()
    assert set(got) == set(range(0, 900, 50))
    assert vp_search.nearest(table.where("false"), table).count() == 0


def test_ties_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vp_search, "SHARD", 150)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1200, 6))
    vectors[::3] = vectors[1] * rng.integers(1, 2000, 400)[:, None]  # equal directions, different lengths
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>").repartition(5)
    queries = table.where("vec_id % 50 = 0")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def found(relax):
        got = {}
        for r in vp_search.nearest(table.union(table), queries, relax=relax).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.vec_id, r.score))
        return got
    exact, relaxed, right = found(1.0), found(vp_search.RELAX), 0
    for query in range(0, 1200, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = np.sort(score)[::-1][:5]
        assert np.allclose([s for _, s in exact[query]], best, atol=1e-12)
        assert exact[query] == sorted(exact[query], key=lambda x: (-x[1], x[0]))
        right += len({v for v, _ in exact[query]} & {v for v, _ in relaxed[query]})
    assert right >= 0.9 * 5 * 24


def test_equal_scores_in_order_of_id(spark):
    # Powers of two keep the cosines of scaled copies exactly equal.
    rows = [(i, [float(2 ** (i % 7)), 0.0, float(2 ** (i % 7))]) for i in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    got = vp_search.nearest(table, table.where("vec_id = 3"), relax=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [0, 1, 2, 4, 5]


def test_pages_round_trip(spark, tmp_path):
    rows = [(1, "http://a/ b", "<p>é</p>", "x"), (2, None, "<p>é</p>", "x"), (3, "u", None, "x"), (4, "u", "", "x"), (5, "u", "own\r\n\r\n", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, sha1 string")
    got = {r.page_id: r for r in web_archive.read_packages(web_archive.write_packages(pages, str(tmp_path / "a"))).collect()}
    assert {k: (r.payload_bytes, r.record_type, r.refers_to) for k, r in got.items()} == {
        1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None), 5: (7, "response", None)}
    assert all(r.payload_digest == web_archive.digest((row[2] or "").encode()) for row in rows for r in [got[row[0]]])
    assert web_archive.read_packages(web_archive.write_packages(pages.where("false"), str(tmp_path / "b"))).count() == 0


def test_page_with_a_copied_and_an_own_payload(spark, tmp_path):
    rows = [(1, "u", "shared"), (1, "u", "its own"), (2, "v", "shared")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = web_archive.read_packages(web_archive.write_packages(pages, str(tmp_path))).collect()
    assert {r.payload_digest for r in got if r.record_type == "response"} == {web_archive.digest(b"shared"), web_archive.digest(b"its own")}
    assert [r.refers_to for r in got if r.record_type == "revisit"] == [2]


def test_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # as if the archive were larger than 4 GB
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("first.txt", b"0123456789abcdef")
        package.writestr("second.txt", b"ranges of this one")
    store = ZipStore(file)
    assert store.members["second.txt"].size == 18
    assert store.read(store.start("second.txt") + 10, 4) == b"this"
