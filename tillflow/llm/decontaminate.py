"""Find benchmark passages in training documents.

The benchmark's phrases are all windows of 13 words of its items; an item of
fewer words is one phrase. Each shard of documents gets an FM-index in which
all phrases are searched at once. Places found are merged into spans.

A word that no phrase holds can't lie in a match, so the index covers only the
stretches of known words that are long enough for a phrase.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.fm_index import FMIndex
from tillflow.llm.words import ALPHANUMERIC, FOLD, run_hashes, slices, text_bytes, word_begins, word_hashes
from tillflow.sources.tables import read_table

WINDOW = 13
#: Characters of benchmark text that are searched in one pass over the documents.
BLOCK_CHARS = 16_000_000
#: A document is contaminated when at least one word in so many is in a match.
SHARE = 20

_FOUND = ("row_id string, doc_id long, n_words long, spans array<struct<first:long,last:long,begin:long,end:long>>, "
          "items array<string>")


class Phrases:
    """All distinct windows of some benchmark items, as numbers of their words."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int):
        words, first = word_hashes(*text_bytes(pa.array(texts, pa.string())), ALPHANUMERIC)
        self.words, numbers = np.unique(words, return_inverse=True)
        rows: dict[tuple, set] = {}
        for item, a, b in zip(item_ids, first[:-1].tolist(), first[1:].tolist()):
            for at in range(a, max(b - window, a) + 1 if b > a else a):
                rows.setdefault(tuple(numbers[at:min(at + window, b)].tolist()), set()).add(item)
        self.lengths = np.array([len(r) for r in rows], np.int64)
        self.table = np.zeros((len(rows), window), np.int64)
        for k, row in enumerate(rows):
            self.table[k, window - len(row):] = row
        self.items = [sorted(i for i in x if i is not None) for x in rows.values()]


def matches(phrases: Phrases, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word places where phrases occur in a shard, and which phrases they are.
    ``first`` holds the number of each document's first word."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words) or not len(phrases.lengths):
        return none
    number = np.minimum(np.searchsorted(phrases.words, words), len(phrases.words) - 1)
    known = phrases.words[number] == words
    edge = np.zeros(len(words) + 1, bool)
    edge[first] = True
    begins = np.flatnonzero(known & (edge[:-1] | ~np.append(False, known[:-1])))
    ends = np.flatnonzero(known & (edge[1:] | ~np.append(known[1:], False))) + 1
    long_enough = ends - begins >= phrases.lengths.min()
    begins, sizes = begins[long_enough], (ends - begins)[long_enough]
    if not len(begins):
        return none
    # Each stretch is followed by a number that no word has.
    starts = np.append(0, np.cumsum(sizes + 1))
    place = np.arange(starts[-1]) + np.repeat(begins - starts[:-1], sizes + 1)
    text = number[np.minimum(place, len(words) - 1)]
    text[starts[1:] - 1] = len(phrases.words)
    index = FMIndex(text)
    low, high = index.search(phrases.table, phrases.lengths)
    counts = high - low
    which = np.repeat(np.arange(len(low)), counts)
    at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
    return place[index.locate(at)], which


def _search(shared):
    """Each document's merged spans: first and last word, begin and end character."""
    def run(batches):
        phrases = shared.value
        for batch in batches:
            for part in slices(batch):
                data, starts = text_bytes(part.column("text"))
                folded = FOLD[data]
                begins, word = word_begins(folded, starts, ALPHANUMERIC)
                first = np.searchsorted(begins, starts)
                places, which = matches(phrases, run_hashes(folded, begins, word), first)
                doc = np.searchsorted(first, places, side="right") - 1
                cover = np.zeros(len(begins) + 1, np.int64)
                np.add.at(cover, places, 1)
                np.add.at(cover, places + phrases.lengths[which], -1)
                hit = np.cumsum(cover)[:-1] > 0
                spans, items = [[] for _ in range(part.num_rows)], [set() for _ in range(part.num_rows)]
                if len(places):
                    for d, k in set(zip(doc.tolist(), which.tolist())):
                        items[d].update(phrases.items[k])
                    chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
                    word_ends = np.flatnonzero(np.append(word, False) & ~np.append(word[1:], [False, False]))
                    for d in np.unique(doc).tolist():
                        a, b = int(first[d]), int(first[d + 1])
                        change = np.flatnonzero(np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]])))
                        for x, y in change.reshape(-1, 2).tolist():
                            stop = word_ends[np.searchsorted(word_ends, begins[a + y - 1])] + 1
                            spans[d].append({"first": x, "last": y - 1, "begin": int(chars[begins[a + x]] - chars[starts[d]]),
                                             "end": int(chars[min(stop, starts[d + 1])] - chars[starts[d]])})
                yield pa.RecordBatch.from_arrays(
                    [part.column("row_id"), part.column("doc_id"), pa.array(np.diff(first)),
                     pa.array(spans, pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "last", "begin", "end")]))),
                     pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                    names=["row_id", "doc_id", "n_words", "spans", "items"])
    return run


def _merge(parts: DataFrame) -> DataFrame:
    """One row for each document from those of several passes."""
    by = parts.groupBy("row_id").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                     F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
                                     F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))
    joined = """aggregate(spans, cast(array() as array<struct<first:long,last:long,begin:long,end:long>>), (done, s) ->
        if(size(done) > 0 and s.first <= element_at(done, -1).last + 1,
           concat(slice(done, 1, size(done) - 1), array(named_struct('first', element_at(done, -1).first,
               'last', greatest(element_at(done, -1).last, s.last), 'begin', element_at(done, -1).begin,
               'end', greatest(element_at(done, -1).end, s.end)))),
           concat(done, array(s))))"""
    return by.withColumn("spans", F.expr(joined))


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words in a match), ``spans`` of
    matches (first and last word, begin and end character), ``items`` (their
    ``item_id`` as text, sorted) and ``contaminated``. Words are runs of ASCII
    letters and digits and of non-ASCII characters; A-Z count as a-z. Null texts
    have no words. Repeated rows are each judged. Items without an id count as
    hits but aren't listed. Other columns are ignored.

    The benchmark is searched in blocks of bounded size, with one pass over the
    documents for each; common benchmarks are a single block.
    """
    spark = docs.sparkSession
    chars = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    texts = docs.select(F.uuid().alias("row_id") if blocks > 1 else F.lit("").alias("row_id"), "doc_id", "text")
    if blocks > 1:
        texts = texts.checkpoint()  # the same row_id in every pass
    found = None
    for block in range(blocks):
        rows = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
                .where(F.expr(f"pmod(xxhash64(text), {blocks}) = {block}")).collect())
        phrases = spark.sparkContext.broadcast(Phrases([r.item_id for r in rows], [r.text for r in rows], window))
        part = texts.mapInArrow(_search(phrases), _FOUND)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        found = _merge(found)
    hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.last - s.first + 1)")
    return (found.withColumn("n_hit", hit).withColumn("items", F.array_sort("items"))
            .select("doc_id", "n_words", "n_hit", "spans", "items",
                    ((F.col("n_hit") > 0) & (SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the ``documents`` table against the ``benchmark`` table."""
    found = find_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")
