"""Pack documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut so that all pieces but the first fill
one. What remains is bin packing, and there two pieces of equal length are the
same to it. So the plan is made on the number of pieces of each length, a table
of at most one row per length whatever the size of the corpus, and then dealt
out to the pieces by Spark.

The plan follows best-two-fit. A bin is filled greedily with the longest pieces
that fit. Then its smallest piece gives way to two unplaced ones if these fill
the widened gap better. The bin's pattern is repeated as often as pieces last.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.llm.tokens import default_tokenizer, encoder
from tillflow.llm.words import slices
from tillflow.session import work_folder
from tillflow.sources.tables import read_table

SEQUENCE = 2048
#: Shares into which pieces of one length are dealt to number them.
SHARES = 256

_PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def piece_lengths(n: int, sequence: int) -> list[int]:
    """How a document of ``n`` tokens is cut: only the first piece may be short."""
    first = n % sequence or sequence
    return [first] + [sequence] * ((n - first) // sequence)


def _cut(tokenizer: str, sequence: int):
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                rows = []
                ids, starts = encoder(tokenizer).encode(part.column("text"))
                for doc, a, b in zip(part.column("doc_id").to_pylist(), starts[:-1].tolist(), starts[1:].tolist()):
                    start = 0
                    for piece, length in enumerate(piece_lengths(b - a, sequence)):
                        crc = zlib.crc32(ids[a + start:a + start + length].tobytes())
                        rows.append((doc, piece, start, length, crc))
                        start += length
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def best_two_fit(counts: dict[int, int], sequence: int) -> list[tuple[list[int], int]]:
    """Patterns of lengths that fill a bin, and how often each is used, for
    ``counts`` pieces of each length. Every pattern uses up at least one length,
    so there are no more patterns than lengths."""
    left = np.zeros(sequence + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    while left.any():
        free, gap, bin_ = left.copy(), sequence, []
        while (fits := np.flatnonzero(free[1:gap + 1])).size:
            longest = int(fits[-1]) + 1
            bin_.append(longest)
            free[longest] -= 1
            gap -= longest
        if gap and len(bin_) > 1:
            room = gap + bin_[-1]
            lengths = np.flatnonzero(free[:room + 1])
            # For each first length, the longest second one that still fits.
            at = np.searchsorted(lengths, room - lengths, side="right") - 1
            ok = at >= 0
            sums = np.where(ok, lengths + lengths[at], 0)
            sums[ok & (lengths == lengths[at]) & (free[lengths] < 2)] = 0
            if sums.size and sums.max() > bin_[-1]:
                k = int(sums.argmax())
                bin_[-1:] = [int(lengths[k]), int(lengths[at[k]])]
        need = Counter(bin_)
        times = int(min(left[length] // n for length, n in need.items()))
        for length, n in need.items():
            left[length] -= n * times
        plan.append((bin_, times))
    return plan


def _slots(plan: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, runs of its pieces by number: length, first and last
    number, first sequence, pieces of this length in a sequence, offset."""
    used, rows, sequence = Counter(), [], 0
    for bin_, times in plan:
        offset = 0
        for length, n in sorted(Counter(bin_).items(), reverse=True):
            rows.append((length, used[length], used[length] + n * times, sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """Where each piece of each document goes.

    Returns ``doc_id``, ``piece``, ``start`` (the document's tokens before the
    piece), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` in that
    sequence. Each document ends with token 0, so a null or empty text is one
    token. Repeated rows and rows without a ``doc_id`` are packed like others;
    other columns are ignored. An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    folder = work_folder(spark, "packing")
    docs.select("doc_id", "text").mapInArrow(_cut(tokenizer, sequence), _PIECE).write.parquet(f"{folder}/pieces")
    pieces = spark.read.schema(_PIECE).parquet(f"{folder}/pieces")
    share = F.expr(f"pmod(xxhash64(doc_id, piece, ids_crc32), {SHARES})")
    pieces = pieces.withColumn("share", share)
    sizes = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = spark.createDataFrame(_slots(best_two_fit(counts, sequence)),
                                  "length long, first long, last long, sequence long, each long, offset long")

    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece", "start")
    numbered = (pieces.withColumn("k", F.row_number().over(within) - 1).join(sizes, ["length", "share"])
                .withColumn("k", F.col("k") + F.col("before")))
    # The slots have a row for each length in each pattern: their number depends on the sequence length alone.
    return (numbered.join(F.broadcast(slots), "length").where("k >= first and k < last")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    F.expr("sequence + (k - first) div each").alias("sequence_id"),
                    F.expr("offset + (k - first) % each * length").alias("offset")))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack the ``documents`` table into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer or default_tokenizer())
