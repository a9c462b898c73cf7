"""Nearest neighbours by cosine with a vantage-point tree in each shard.

Unit vectors' distances obey the triangle inequality, so a subtree whose points
all lie beyond a query's best distance is passed over. ``relax`` of 1 keeps
that bound exact; larger values pass over more and may miss some neighbours.

A shard's tree is built once, by the task that holds the shard; the queries then
stream past it in batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.sources.tables import read_table

#: Vectors of a shard, and queries that search it at once.
SHARD, QUERIES = 16_384, 1024
LEAF = 128
RELAX = 1.15
#: Rounding errors of cosines and of the distances worked out from them. Ties lie within them.
COSINE_ERROR, DISTANCE_ERROR = 1e-12, 2e-6
#: Pairs of vectors whose exact cosine is taken at once.
PAIRS = 100_000

_FOUND = "query_id long, vec_id long, score double"


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The cosine of each row of ``a`` and the row of ``b`` beside it, equal for equal rows."""
    parts = [(a[i:i + PAIRS], b[i:i + PAIRS]) for i in range(0, len(a), PAIRS)]
    return np.concatenate([(x * y).sum(axis=1) / (np.sqrt((x * x).sum(axis=1)) * np.sqrt((y * y).sum(axis=1))) for x, y in parts] or [np.zeros(0)])


class Best:
    """The ``k`` best points found so far for each query: highest cosine first, then smallest id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.own, self.vectors, self.units = ids, vectors, unit(vectors)
        self.scores, self.ids = np.full((len(ids), k), -np.inf), np.full((len(ids), k), np.iinfo(np.int64).max)

    def reach(self, on: np.ndarray) -> np.ndarray:
        """The distance up to which a point may still be among the best."""
        return np.sqrt(np.maximum(2 - 2 * np.maximum(self.scores[on, -1], -1), 0)) + DISTANCE_ERROR

    def add(self, on: np.ndarray, ids: np.ndarray, vectors: np.ndarray, units: np.ndarray) -> None:
        """Compare some queries with some points; only pairs that may count are worked out exactly."""
        k = self.scores.shape[1]
        close = self.units[on] @ units.T >= self.scores[on, -1:] - COSINE_ERROR
        query, point = np.nonzero(close & (self.own[on][:, None] != ids[None, :]))
        if not len(query):
            return
        some, query = np.unique(query, return_inverse=True)
        of = on[some]
        which = np.concatenate([query, np.repeat(np.arange(len(some)), k)])
        scores = np.concatenate([cosines(self.vectors[of[query]], vectors[point]), self.scores[of].reshape(-1)])
        found = np.concatenate([ids[point], self.ids[of].reshape(-1)])
        order = np.lexsort((found, -scores, which))
        first = np.searchsorted(which[order], np.arange(len(some)))
        keep = order[first[:, None] + np.arange(k)]
        self.scores[of], self.ids[of] = scores[keep], found[keep]


class VPTree:
    """A tree over vectors: each node splits its points by the distance from a vantage point, at the median."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors, self.units = ids, vectors, unit(vectors)
        self.root = self._node(np.arange(len(ids)))

    def _node(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage = self.units[rows[len(rows) // 2]]
        away = distances(vantage[None, :], self.units[rows])[0]
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        near, far = order[:half], order[half:]
        return (vantage, (0.0, float(away[near[-1]])), self._node(rows[near]),
                (float(away[far[0]]), float(away[far[-1]])), self._node(rows[far]))

    def search(self, best: Best, relax: float) -> None:
        """Offer every query the points that may be among its best."""
        def visit(node, on: np.ndarray) -> None:
            """Each query goes first where it lies, then where its bound still lets it."""
            if isinstance(node, np.ndarray):
                best.add(on, self.ids[node], self.vectors[node], self.units[node])
                return
            vantage, near, inner, far, outer = node
            away = distances(best.units[on], vantage[None, :])[:, 0]
            inside = away <= (near[1] + far[0]) / 2
            for first, span, child in ((inside, near, inner), (~inside, far, outer),
                                       (~inside, near, inner), (inside, far, outer)):
                least = np.maximum(np.maximum(span[0] - away, away - span[1]) - DISTANCE_ERROR, 0)
                go = first & (relax * least <= best.reach(on))
                if go.any():
                    visit(child, on[go])

        visit(self.root, np.arange(len(best.own)))


def few_copies(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Leave out repeated rows and, of equal vectors, all but those with the ``most`` smallest ids."""
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    order = np.lexsort((ids, group := group.reshape(-1)))
    order = order[np.append(True, (np.diff(group[order]) != 0) | (np.diff(ids[order]) != 0))]
    starts = np.flatnonzero(np.append(True, np.diff(group[order]) != 0))
    place = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return ids[order[place < most]], vectors[order[place < most]]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _search(k: int, relax: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, and in each shard its points before the queries."""
        shard, points, tree = None, [], None
        for batch in batches:
            part = np.stack([batch.column(c).to_numpy() for c in ("size", "shard", "asks")], axis=1)
            cuts = [0, *(np.flatnonzero((part[1:] != part[:-1]).any(axis=1)) + 1).tolist(), len(part)]
            for begin, end in zip(cuts, cuts[1:]):
                if begin == end:
                    continue
                size, number, asks = part[begin].tolist()
                if (size, number) != shard:
                    shard, points, tree = (size, number), [], None
                rows = batch.slice(begin, end - begin)
                ids, vectors = rows.column("vec_id").to_numpy(), _vectors(rows.column("vector"))
                if not asks:
                    points.append((ids, vectors))
                elif points:
                    tree = tree or VPTree(*few_copies(*(np.concatenate(x) for x in zip(*points)), k + 1))
                    for at in range(0, len(ids), QUERIES):
                        best = Best(ids[at:at + QUERIES], vectors[at:at + QUERIES], k)
                        tree.search(best, relax)
                        good = np.isfinite(best.scores)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.repeat(best.own, good.sum(axis=1))), pa.array(best.ids[good]), pa.array(best.scores[good])],
                            names=["query_id", "vec_id", "score"])
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = RELAX) -> DataFrame:
    """The ``k`` vectors nearest to each query: ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the cosine in double precision.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. A
    query isn't its own neighbour, and ties go to the smaller ``vec_id``.
    Vectors that are null, empty, zero or hold null, infinite or not-a-number
    components take no part, nor do rows without an id. Equal rows count once,
    and only vectors of equal length are compared.
    """
    def usable(df: DataFrame) -> DataFrame:
        df = df.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
        good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (df.where(F.col("vec_id").isNotNull() & good & F.exists("vector", lambda x: x != 0))
                .withColumn("size", F.size("vector")))

    vectors, queries = usable(vectors), usable(queries)
    shards = vectors.agg((F.count("*") / SHARD + 1).cast("long")).first()[0]
    points = vectors.select("size", F.expr(f"pmod(xxhash64(vec_id), {shards})").alias("shard"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = queries.select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"), F.lit(1).alias("asks"), "vec_id", "vector")
    found = (points.unionByName(asked).repartition("size", "shard").sortWithinPartitions("size", "shard", "asks")
             .mapInArrow(_search(k, relax), _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector of ``embeddings`` among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
