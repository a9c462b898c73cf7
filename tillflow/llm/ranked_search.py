"""Rank documents for short texts, as benchmark items, by the words they share.

Each document is reduced to a vector of the query terms it holds. For a query,
the vectors of a shard are cut down to its own terms, most frequent first, so
that documents with the same common words share a path in a tree. A subtree's
greatest term counts and smallest length factor bound every score in it, and a
depth-first search leaves out subtrees that can't reach the best found so far.

All scores are whole numbers. A term held by df of N documents weighs
``floor(1000 ln((2N + 2) / (2df + 1)))``, and a document's length factor is
``m = 75 + 25 n N div L`` for its n of all L terms. A document gets
``weight * (10**9 tf div (1000 tf + 12 m))`` for each query term that it holds tf times.
"""

from __future__ import annotations

from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.words import ALPHANUMERIC, slices, text_bytes, word_hashes
from tillflow.session import work_folder
from tillflow.sources.tables import read_table

BEST = 20
#: Characters of query text that are searched in one pass over the documents.
BLOCK_CHARS = 1_000_000
#: Subtrees of at most so many documents are scored at once.
LEAF = 64
#: Stands for a missing ``doc_id`` while documents are ranked.
NO_ID = 2**63 - 1

_VECTOR = "doc_id long, n long, terms array<int>, counts array<int>"


def _vectors(shared):
    """Each document's number of terms, and which terms of the vocabulary it holds how often."""
    def run(batches):
        vocabulary = shared.value
        for batch in batches:
            for part in slices(batch):
                words, first = word_hashes(*text_bytes(part.column("text")), ALPHANUMERIC)
                sizes, size = np.diff(first), len(vocabulary)
                number = np.minimum(np.searchsorted(vocabulary, words), size - 1)
                known = vocabulary[number] == words
                doc = np.repeat(np.arange(len(sizes)), sizes)
                pairs, counts = np.unique(doc[known] * size + number[known], return_counts=True)
                ends = pa.array(np.searchsorted(pairs, np.arange(len(sizes) + 1) * size).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (pairs % size, counts)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], names=["doc_id", "n", "terms", "counts"])
    return run


class Query:
    """A query's terms, most frequent first, their weights, and the best documents found so far."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, best: int):
        self.terms, self.weights, self.most = terms, weights, best
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def bound(self, counts: np.ndarray, factor: np.ndarray) -> np.ndarray:
        """Scores of rows of term counts; for a subtree's maxima, no score in it is higher."""
        return (self.weights * (10**9 * counts // (1000 * counts + 12 * factor[:, None]))).sum(axis=1)

    def least(self) -> int:
        """The score from which on a document may still be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least()
        scores, docs = np.append(self.scores, scores[good]), np.append(self.docs, docs[good])
        order = np.lexsort((docs, -scores))[:self.most]
        self.scores, self.docs = scores[order], docs[order]

    def search(self, counts: np.ndarray, factor: np.ndarray, docs: np.ndarray) -> None:
        """Search documents, given their counts of the query's terms."""
        holds = counts > 0
        # Sorted by which terms they hold, documents of one subtree lie side by side.
        packed = np.packbits(holds, axis=1)
        order = np.lexsort(packed.T[::-1])
        counts, factor, docs, holds = counts[order], factor[order], docs[order], holds[order]
        differs = holds[1:] != holds[:-1]
        where = differs.argmax(axis=1)
        # Terms on the path that a document shares with the one before it.
        depth = (np.cumsum(holds[1:], axis=1) - holds[1:])[np.arange(len(where)), where]
        depth[~differs.any(axis=1)] = len(self.terms) + 1
        shared = np.append(-1, depth)
        stack = [(0, len(docs), 0, None)]
        while stack:
            a, b, level, bound = stack.pop()
            if bound is not None and bound < self.least():
                continue
            if b - a <= LEAF or (same := shared[a + 1:b].min()) > len(self.terms):
                self.add(self.bound(counts[a:b], factor[a:b]), docs[a:b])
                continue
            level = max(level, int(same))  # nodes with one child are passed over
            starts = a + np.append(0, np.flatnonzero(shared[a + 1:b] <= level) + 1)
            bounds = self.bound(np.maximum.reduceat(counts[a:b], starts - a), np.minimum.reduceat(factor[a:b], starts - a))
            ends = np.append(starts[1:], b)
            for k in np.argsort(bounds, kind="stable").tolist():  # the most promising child is visited first
                if bounds[k] >= self.least():
                    stack.append((int(starts[k]), int(ends[k]), level + 1, int(bounds[k])))


def _search(shared, n_docs: int, n_terms: int, best: int):
    def run(batches):
        items = [(item, Query(terms, weights, best)) for item, terms, weights in shared.value]
        for batch in batches:
            terms, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
            sizes = np.diff(terms.offsets.to_numpy())
            terms = terms.flatten().to_numpy()
            order = np.argsort(terms, kind="stable")
            rows, counts = np.repeat(np.arange(len(sizes)), sizes)[order], counts[order].astype(np.int64)
            places = np.append(0, np.cumsum(np.bincount(terms, minlength=1 + max((int(q.terms.max()) for _, q in items), default=0))))
            docs = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            factor = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            for _, query in items:
                table = np.zeros((len(sizes), len(query.terms)), np.int64)
                for k, term in enumerate(query.terms.tolist()):
                    at = slice(places[term], places[term + 1])
                    table[rows[at], k] = counts[at]
                some = np.flatnonzero(table.any(axis=1))
                if len(some):
                    query.search(table[some], factor[some], docs[some])
        found = [(item, doc, score) for item, q in items for doc, score in zip(q.docs.tolist(), q.scores.tolist())]
        columns = list(zip(*found)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item", "doc_id", "score"])
    return run


def _weights(df: int, n_docs: int) -> int:
    return floor(1000 * log((2 * n_docs + 2) / (2 * df + 1)))


def search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents for each item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``, equal scores by ascending ``doc_id``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Terms are runs of ASCII letters and digits and of non-ASCII
    characters, with A-Z as a-z. Null texts have none. Documents without any term of an
    item aren't listed for it. Repeated documents are each ranked; a repeated item counts
    once, and texts under one ``item_id`` are one item. A document without an id comes last among equals.

    Items are searched in blocks of bounded size, with one pass over the documents for each.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "ranked")
    items = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    result = None
    for block in range(blocks):
        texts: dict = {}
        for r in items.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")).orderBy("item_id", "text").collect():
            texts[r.item_id] = f"{texts[r.item_id]} {r.text}" if r.item_id in texts else r.text
        names, (words, first) = list(texts), word_hashes(*text_bytes(pa.array(texts.values(), pa.string())), ALPHANUMERIC)
        vocabulary, number = np.unique(words, return_inverse=True)
        if len(vocabulary):
            path = f"{folder}/{block}"
            docs.select("doc_id", "text").mapInArrow(_vectors(spark.sparkContext.broadcast(vocabulary)), _VECTOR).write.parquet(path)
            vectors = spark.read.parquet(path)
            n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
            held = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each query term
            df = np.array([held.get(k, 0) for k in range(len(vocabulary))])
            queries = []
            for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                terms, repeats = np.unique(number[a:b], return_counts=True)
                order = np.argsort(-df[terms], kind="stable")
                weights = np.array([_weights(int(df[t]), n_docs) for t in terms], np.int64) * repeats
                if b > a:
                    queries.append((k, terms[order], weights[order]))
            ids = spark.createDataFrame(list(enumerate(names)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            found = (vectors.where("size(terms) > 0").mapInArrow(
                _search(spark.sparkContext.broadcast(queries), n_docs, max(n_terms, 1), best), "item long, doc_id long, score long")
                .join(F.broadcast(ids), "item").select("item_id", "doc_id", "score"))
            result = found if result is None else result.unionByName(found)
    if result is None:
        result = items.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).where(F.lit(False))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score"))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents nearest to each ``benchmark`` item."""
    return search(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
