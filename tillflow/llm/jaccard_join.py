"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when their sets of distinct 5-word shingles overlap by at
least 75 % of their union. The job returns each document's component of links.

Every shingle gets a place in several global orders. Two sets that link must
share a token in the front part (prefix) of each order, so only such pairs are
compared. The first order puts rare shingles first, the others are by hash.

1.  One pass over the texts gives each document its set's size and hash. Equal
    sets become one node, so copies never meet each other. Shingles that make
    up more than a fixed share of all are found too; their number is bounded.
2.  A second pass sends the shingles, packed in arrays, to buckets by hash.
    A bucket returns to each node the shingles that other nodes also hold, how
    many hold them and how large those nodes are. A node without enough shared
    shingles for any partner size can't link and leaves here.
3.  In each prefix token's group, every node is compared with one central node
    only. That joins most groups of near copies with few comparisons.
4.  What is left are nodes of different components that share a prefix token.
    Parity bitmaps bound their difference from below; pairs that pass are
    compared exactly. A large group is dealt out in pairs of blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.components import components
from tillflow.llm.words import mix, shingle_sets, slices
from tillflow.session import work_folder
from tillflow.sources.tables import read_table

#: A shingle is frequent when it makes up more than one in so many; there are no more of them than this.
FREQUENT = 1 << 16
#: Shingles that one bucket gets on average.
BUCKET_SHINGLES = 2_000_000
#: Nodes of one block where a token's group is dealt out in pairs of blocks.
BLOCK_NODES = 2048
#: Bits of a parity bitmap.
BITMAP = 1024
#: Global orders by hash besides the one by frequency.
HASH_ORDERS = 2

_SCAN = "doc_id long, n_shingles int, node long, token long, weight long"
_SENT = "bucket long, nodes binary, sizes binary, counts binary, tokens binary, frequent boolean"
_HELD = "part long, nodes binary, sizes binary, tokens binary, weights binary, bands binary"
_NODE = ("node long, n int, spread double, tokens array<long>, front array<long>, "
         "fronts array<array<long>>, bitmap binary")


def _node(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in slices(batch):
        yield part, shingle_sets(part.column("text"), size)


def _scan(size: int):
    """A row for each document, then one for each shingle frequent in its batch."""
    def run(batches):
        for batch in batches:
            for part, sets in _sets(batch, size):
                nodes = [_node(s) for s in sets]
                none = pa.nulls(len(sets), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()), pa.array(nodes, pa.int64()),
                     none, none], names=["doc_id", "n_shingles", "node", "token", "weight"])
                tokens, counts = np.unique(np.concatenate(list(dict(zip(nodes, sets)).values())), return_counts=True)
                often = counts > max(1, counts.sum() // FREQUENT)
                none = pa.nulls(int(often.sum()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [none, none.cast(pa.int32()), none, pa.array(tokens[often].view(np.int64)),
                     pa.array(counts[often], pa.int64())], names=["doc_id", "n_shingles", "node", "token", "weight"])
    return run


def _send(size: int, buckets: int, frequent):
    """Each node's shingles by bucket; the frequent ones go straight to their node."""
    def run(batches):
        often, weights = frequent.value
        for batch in batches:
            for _, sets in _sets(batch, size):
                sets = {_node(s): s for s in sets if len(s)}
                if not sets:
                    continue
                nodes, sizes = np.array(list(sets)), np.array([len(s) for s in sets.values()], np.int32)
                tokens, of = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets)), sizes)
                place = np.minimum(np.searchsorted(often, tokens), max(len(often) - 1, 0))
                hot = often[place] == tokens if len(often) else np.zeros(len(tokens), bool)
                bucket = np.where(hot, -1, (tokens % np.uint64(buckets)).astype(np.int64))
                order = np.argsort(bucket, kind="stable")
                bucket, tokens, of, place = bucket[order], tokens[order], of[order], place[order]
                starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
                rows = []
                for a, b in zip(starts, np.append(starts[1:], len(bucket))):
                    here, counts = np.unique(of[a:b], return_counts=True)
                    tail = weights[place[a:b]].astype(np.int64).tobytes() if bucket[a] < 0 else b""
                    rows.append((int(bucket[a]) if bucket[a] >= 0 else int(nodes[0] % buckets), nodes[here].tobytes(),
                                 sizes[here].tobytes(), counts.astype(np.int32).tobytes(), tokens[a:b].tobytes() + tail,
                                 bool(bucket[a] < 0)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), *[pa.binary()] * 4, pa.bool_()))],
                    names=["bucket", "nodes", "sizes", "counts", "tokens", "frequent"])
    return run


def band_starts(n: np.ndarray, percent: int, bands: int = 8) -> list[np.ndarray]:
    """The smallest partner size in each band of sizes that can link with n, and the first size beyond."""
    least, most = -(-percent * n // 100), 100 * n // percent
    return [least + (most + 1 - least) * k // bands for k in range(bands + 1)]


def _packed(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One binary value for each run of ``counts`` values."""
    ends = np.append(0, np.cumsum(counts)) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)),
                                 pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


#: What comes back for each shared shingle of a node.
_COLUMNS = {"nodes": np.int64, "sizes": np.int32, "tokens": np.uint64, "weights": np.int32, "bands": np.uint8}


def _held(parts: int, *values: np.ndarray) -> pa.Table:
    """Shared shingles packed into a row for each share of the nodes."""
    part = values[0] % parts
    order = np.lexsort((values[0], part))
    part = part[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    counts = np.diff(np.append(starts, len(part)))
    return pa.table([pa.array(part[starts]), *[_packed(v[order].astype(k), counts) for v, k in zip(values, _COLUMNS.values())]],
                    names=["part", *_COLUMNS])


def _share(percent: int, parts: int):
    """From a bucket's shingles, those of two nodes or more, for their nodes."""
    def run(table: pa.Table) -> pa.Table:
        out, rare = [], []
        for row in table.to_pylist():
            counts = np.frombuffer(row["counts"], np.int32)
            nodes = np.repeat(np.frombuffer(row["nodes"], np.int64), counts)
            sizes = np.repeat(np.frombuffer(row["sizes"], np.int32), counts).astype(np.int64)
            tokens = np.frombuffer(row["tokens"], np.uint64)
            if row["frequent"]:
                weights = np.minimum(tokens[len(nodes):], 2**31 - 1)
                out.append(_held(parts, nodes, sizes, tokens[:len(nodes)], weights, np.full(len(nodes), 255)))
            else:
                rare.append((tokens, nodes, sizes))
        if rare:
            tokens, nodes, sizes = (np.concatenate(x) for x in zip(*rare))
            order = np.argsort(tokens)
            tokens, nodes, sizes = tokens[order], nodes[order], sizes[order]
            same = tokens[1:] == tokens[:-1]
            twice = np.append(same, False) | np.append(False, same)
            tokens, nodes, sizes = tokens[twice], nodes[twice], sizes[twice]
            order = np.lexsort((nodes, sizes, tokens))
            tokens, nodes, sizes = tokens[order], nodes[order], sizes[order]
            fresh = np.append(True, (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1]))[:len(tokens)]
            tokens, nodes, sizes = tokens[fresh], nodes[fresh], sizes[fresh]  # a node that came in several batches
            group = np.cumsum(np.append(True, tokens[1:] != tokens[:-1]))[:len(tokens)] - 1
            weights = np.bincount(group, minlength=1)[group] if len(group) else np.zeros(0, np.int64)
            keys = group * (1 << 32) + sizes
            starts = band_starts(sizes, percent)
            at = [np.searchsorted(keys, group * (1 << 32) + s) for s in starts]
            bands = np.zeros(len(tokens), np.uint8)
            for k in range(8):
                own = (starts[k] <= sizes) & (sizes < starts[k + 1])
                bands |= ((at[k + 1] - at[k] - own > 0) << k).astype(np.uint8)
            many = weights > 1
            out.append(_held(parts, nodes[many], sizes[many], tokens[many], weights[many], bands[many]))
        return pa.concat_tables(out)
    return run


def _orders(percent: int):
    """Nodes that can link: their shared shingles, the prefix in each order and a bitmap."""
    def run(table: pa.Table) -> pa.Table:
        every = [np.concatenate([np.frombuffer(x, kind) for x in table.column(name).to_pylist()])
                 for name, kind in _COLUMNS.items()]
        order = np.argsort(every[0], kind="stable")
        nodes, sizes, *every = (x[order] for x in every)
        edges = np.append(np.flatnonzero(np.append(True, nodes[1:] != nodes[:-1])[:len(nodes)]), len(nodes))
        enough = np.flatnonzero(100 * np.diff(edges) >= percent * sizes[edges[:-1]].astype(np.int64))
        rows = []
        for a, b in zip(edges[enough].tolist(), edges[enough + 1].tolist()):
            n, (tokens, weights, bands) = int(sizes[a]), (x[a:b] for x in every)
            # A frequent shingle comes once from each batch that held the node.
            tokens, first = np.unique(tokens, return_index=True)
            weights, bands = weights[first], bands[first]
            starts = band_starts(np.array([n]), percent)
            if not any(np.count_nonzero(bands >> k & 1) >= -(-percent * (n + int(starts[k][0])) // (100 + percent))
                       and starts[k] < starts[k + 1] for k in range(8)):
                continue
            # Shingles that no other node holds come first in every order.
            front = len(tokens) - -(-percent * n // 100) + 1
            orders = [np.lexsort((tokens, weights))] + [np.argsort(mix(tokens + np.uint64(k))) for k in range(HASH_ORDERS)]
            fronts = [tokens[o[:max(front, 0)]].view(np.int64).tolist() for o in orders]
            bits = np.bincount((mix(tokens) % np.uint64(BITMAP)).astype(np.int64), minlength=BITMAP) & 1
            rows.append((int(nodes[a]), n, len(tokens) / n, tokens.view(np.int64).tolist(), fronts[0], fronts[1:],
                         np.packbits(bits.astype(np.uint8)).tobytes()))
        longs = pa.list_(pa.int64())
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, (
            pa.int64(), pa.int32(), pa.float64(), longs, longs, pa.list_(longs), pa.binary()))],
            names=["node", "n", "spread", "tokens", "front", "fronts", "bitmap"])
    return run


def _links(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The pairs that share a prefix token in every order and whose sets are near enough."""
    side = lambda s: nodes.select(F.col("node").alias(s), *[F.col(c).alias(f"{s}_{c}") for c in ("n", "tokens", "fronts")])
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    for k in range(HASH_ORDERS):
        both = both.where(F.arrays_overlap(F.col("a_fronts")[k], F.col("b_fronts")[k]))
    shared = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return both.where(100 * shared >= percent * (F.col("a_n") + F.col("b_n") - shared)).select("a", "b")


def _near(percent: int, nearest: bool):
    """Pairs of a token's group that lie in different components and whose
    sizes and bitmaps allow a link. A shingle held by one set only changes one
    bit, so differing bits never outnumber differing shingles. With ``nearest``,
    a node meets only the most similar node of each other component."""
    def run(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        node, label, n = (table.column(c).to_numpy() for c in ("node", "label", "n"))
        alone = n - table.column("n_shared").to_numpy()
        bits = np.frombuffer(b"".join(table.column("bitmap").to_pylist()), np.uint64).reshape(len(node), -1)
        block = table.column("block").to_numpy()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found = []
        for i in left.tolist():
            js = right[(label[right] != label[i]) & (node[right] > node[i] if low == high else True)]
            js = js[(100 * n[js] >= percent * n[i]) & (100 * n[i] >= percent * n[js])]
            differ = np.bitwise_count(bits[js] ^ bits[i]).sum(axis=1, dtype=np.int64) + alone[js] + alone[i]
            near = (100 + percent) * differ <= (100 - percent) * (n[js].astype(np.int64) + n[i])
            js, differ = js[near], differ[near]
            if nearest:
                order = np.lexsort((differ, label[js]))
                js = js[order[np.append(True, np.diff(label[js[order]]) != 0)[:len(js)]]]
            found.append(np.stack([np.full(len(js), node[i]), node[js]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})
    return run


def _open_pairs(nodes: DataFrame, labels: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs that share a prefix token, could link and aren't in one component yet."""
    labelled = (nodes.join(labels, "node", "left")
                .select("node", "n", "bitmap", F.size("tokens").alias("n_shared"), F.coalesce("label", "node").alias("label"),
                        F.explode("front").alias("token")))
    mixed = (labelled.groupBy("token").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.count("*").alias("size"))
             .where("x <> y").select("token", F.ceil(F.col("size") / BLOCK_NODES).cast("long").alias("blocks")))
    blocks = (labelled.join(mixed, "token").withColumn("block", F.expr("pmod(node, blocks)"))
              .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return blocks.groupBy("token", "low", "high").applyInArrow(_near(percent, nearest), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """For each document ``doc_id``, ``n_shingles`` and ``component_id``: the
    smallest ``doc_id`` that links lead to.

    Words are separated by white space, A-Z count as a-z. Fewer than ``size``
    words count as one shingle. Null or empty texts have none and link with
    nothing, so they are their own component. Repeated rows are copies. Other
    columns of ``docs`` are ignored. Shingles are compared by 64-bit hashes.
    """
    spark: SparkSession = docs.sparkSession
    folder = work_folder(spark, "jaccard")
    texts = docs.select("doc_id", "text")
    texts.mapInArrow(_scan(size), _SCAN).write.parquet(f"{folder}/scan")
    scan = spark.read.schema(_SCAN).parquet(f"{folder}/scan")
    members = scan.where("n_shingles is not null").select("doc_id", "n_shingles", "node")
    total = members.agg(F.sum("n_shingles")).first()[0] or 0
    often = (scan.where("token is not null").groupBy("token").agg(F.sum("weight").alias("weight"))
             .where(F.col("weight") > max(BUCKET_SHINGLES, total) // FREQUENT).toPandas())
    tokens = often["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    frequent = spark.sparkContext.broadcast((tokens[order], often["weight"].to_numpy(np.int64)[order]))

    buckets = max(1, total // BUCKET_SHINGLES)
    held = (texts.mapInArrow(_send(size, buckets, frequent), _SENT)
            .groupBy("bucket").applyInArrow(_share(percent, buckets), _HELD))
    held.groupBy("part").applyInArrow(_orders(percent), _NODE).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(_NODE).parquet(f"{folder}/nodes")

    posts = nodes.select("node", "n", "spread", F.explode("front").alias("token"))
    centres = (posts.groupBy("token").agg(F.min_by("node", F.struct(-F.col("spread"), "node")).alias("centre"),
                                          F.count("*").alias("size")).where("size > 1"))
    pairs = (posts.join(centres, "token").where("node <> centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())
    links = _links(pairs, nodes, percent).checkpoint()
    labels = components(links)
    for nearest in (True, False):  # the first round joins what belongs together, the second leaves out no pair
        more = _links(_open_pairs(nodes, labels, percent, nearest), nodes, percent).checkpoint()
        if not more.isEmpty():
            links = links.unionByName(more)
            labels = components(links)

    keyed = members.join(labels, "node", "left").withColumn("key", F.coalesce("label", "node"))
    least = keyed.where("n_shingles > 0").groupBy("key").agg(F.min("doc_id").alias("least"))
    return (keyed.join(least, "key", "left")
            .select("doc_id", F.col("n_shingles").cast("long").alias("n_shingles"),
                    F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id")))


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
