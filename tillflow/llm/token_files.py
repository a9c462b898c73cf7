"""Token ids as binary files of patched frame-of-reference blocks.

A block holds up to 1024 ids. It stores its smallest id, then every id's
distance from it in as many bits as nine tenths of the distances need. The few
larger ones are exceptions: a list of places and full distances that patch the
block after unpacking.

File layout, all numbers little-endian::

    blocks     each: minimum u32, width u8, exceptions u16, then the packed
               distances by bit (128 bytes for each bit, lowest first), the
               exceptions' places (u16 each) and their distances (u32 each)
    index      block starts u64 (one more ends the last), doc_id i64 of each
               document, place of each document's first id u64 (one more ends
               the last)
    footer     number of blocks u64, number of documents u64, index place u64

Ids can be read from any place on: the index leads to the block.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.llm.files import new_file, open_file
from tillflow.llm.tokens import default_tokenizer, encoder
from tillflow.llm.words import slices
from tillflow.session import work_folder
from tillflow.sources.tables import read_table

BLOCK = 1024
PERCENTILE = 90
#: Blocks packed or unpacked at once.
CHUNK = 512
HEAD = np.dtype([("least", "<u4"), ("width", "u1"), ("exceptions", "<u2")])
#: Stands for a document without an id.
NO_ID = -(2**63)


def pack(ids: np.ndarray) -> list[bytes]:
    """The blocks of some ids; only the last may be short (it repeats its last id)."""
    blocks = np.pad(ids, (0, -len(ids) % BLOCK), mode="edge").reshape(-1, BLOCK)
    least = blocks.min(axis=1)
    away = blocks - least[:, None]
    usual = np.partition(away, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.frexp(usual.astype(np.float64))[1]  # bits that the number needs
    outlier = away >> np.minimum(widths, 31).astype(np.uint32)[:, None] > 0
    outlier[widths == 32] = False
    out: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = away[rows, None, :] >> np.arange(width, dtype=np.uint32)[None, :, None] & np.uint32(1)
        planes = np.packbits(bits.astype(np.uint8), axis=2)
        for row, plane in zip(rows.tolist(), planes):
            places = np.flatnonzero(outlier[row])
            head = np.array([(least[row], width, len(places))], HEAD)
            out[row] = b"".join((head.tobytes(), plane.tobytes(), places.astype("<u2").tobytes(),
                                 away[row, places].astype("<u4").tobytes()))
    return out


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that start at ``starts`` in ``data``."""
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for row, at in enumerate(starts.tolist()):
        head = np.frombuffer(data, HEAD, 1, at)[0]
        width, exceptions, at = int(head["width"]), int(head["exceptions"]), at + HEAD.itemsize
        if width:
            planes = np.frombuffer(data, np.uint8, width * BLOCK // 8, at).reshape(width, -1)
            bits = np.unpackbits(planes, axis=1)
            padded = np.zeros(((width + 7) // 8 * 8, BLOCK), np.uint8)
            padded[:width] = bits
            parts = np.packbits(padded.reshape(-1, 8, BLOCK), axis=1, bitorder="little")[:, 0]
            for k, part in enumerate(parts):
                out[row] |= part.astype(np.uint32) << np.uint32(8 * k)
        at += width * BLOCK // 8
        places = np.frombuffer(data, "<u2", exceptions, at)
        out[row, places] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
        out[row] += head["least"]
    return out.reshape(-1)


class Writer:
    """Writes documents' ids to a stream as they come."""

    def __init__(self, stream):
        self.stream, self.rest, self.at = stream, np.zeros(0, np.uint32), 0
        self.blocks, self.docs, self.firsts, self.total = [0], [], [], 0

    def _put(self, ids: np.ndarray) -> None:
        for block in pack(ids) if len(ids) else []:
            self.stream.write(block)
            self.at += len(block)
            self.blocks.append(self.at)

    def add(self, doc_ids: list[int | None], ids: np.ndarray, starts: np.ndarray) -> None:
        self.docs += [NO_ID if d is None else d for d in doc_ids]
        self.firsts.append(starts[:-1] + self.total)
        self.total += len(ids)
        ids = np.concatenate([self.rest, ids])
        whole = len(ids) // BLOCK * BLOCK
        for a in range(0, whole, CHUNK * BLOCK):
            self._put(ids[a:min(whole, a + CHUNK * BLOCK)])
        self.rest = ids[whole:]

    def close(self) -> None:
        self._put(self.rest)
        firsts = np.concatenate([*self.firsts, [self.total]])
        for values, kind in ((self.blocks, "<u8"), (self.docs, "<i8"), (firsts, "<u8"),
                             ((len(self.blocks) - 1, len(self.docs), self.at), "<u8")):
            self.stream.write(np.asarray(values, dtype=np.int64).astype(kind).tobytes())
        self.stream.close()


class Reader:
    """Reads ids of one file without loading it whole."""

    def __init__(self, path: str):
        self.file = open_file(path)
        size = self.file.size()
        n_blocks, n_docs, at = (int(x) for x in np.frombuffer(self._bytes(size - 24, 24), "<u8"))
        index = self._bytes(at, size - 24 - at)
        self.blocks = np.frombuffer(index, "<u8", n_blocks + 1).astype(np.int64)
        self.docs = np.frombuffer(index, "<i8", n_docs, 8 * (n_blocks + 1))
        self.firsts = np.frombuffer(index, "<u8", n_docs + 1, 8 * (n_blocks + 1 + n_docs)).astype(np.int64)

    def _bytes(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` to before ``end``."""
        a, b = start // BLOCK, -(-end // BLOCK)
        data = self._bytes(int(self.blocks[a]), int(self.blocks[b] - self.blocks[a]))
        return unpack(data, self.blocks[a:b] - self.blocks[a])[start - a * BLOCK:end - a * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """Each document's id, start, number of ids and their crc32."""
        chunk, a, b = np.zeros(0, "<u4"), 0, 0
        for doc, start, end in zip(self.docs.tolist(), self.firsts[:-1].tolist(), self.firsts[1:].tolist()):
            crc, at = 0, start
            while at < end:
                if at >= b:
                    a, b = at, min(at + CHUNK * BLOCK, int(self.firsts[-1]))
                    chunk = self.ids(a, b)
                to = min(end, b)
                crc, at = zlib.crc32(chunk[at - a:to - a].tobytes(), crc), to
            yield None if doc == NO_ID else doc, start, end - start, crc


def _write(folder: str, tokenizer: str):
    def run(batches):
        path, writer, first = None, None, None
        for batch in batches:
            for part in slices(batch):
                docs = part.column("doc_id").to_pylist()
                if writer is None:
                    path, stream = new_file(folder, ".tokens")
                    writer, first = Writer(stream), docs[0]
                writer.add(docs, *encoder(tokenizer).encode(part.column("text")))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "first_doc": first, "n_tokens": writer.total}])
    return run


def _read(batches):
    for batch in batches:
        for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
            rows = [(d, before + s, n, c) for d, s, n, c in Reader(path).documents()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])


def write_tokens(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Write the ids of all texts to files in ``folder``, ascending by
    ``doc_id`` within and between files, and return the table of files:
    ``path``, ``first_doc``, ``n_tokens`` and ``before`` (ids in earlier files).

    Each text ends with id 0; a null text is empty. Rows without a ``doc_id``
    come first, repeated rows are all kept, other columns are ignored. An empty
    table gives no files.
    """
    spark = docs.sparkSession
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write(f"{folder}/tokens", tokenizer), "path string, first_doc long, n_tokens long")
     .write.parquet(f"{folder}/files"))
    files = spark.read.schema("path string, first_doc long, n_tokens long").parquet(f"{folder}/files")
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file only
    return files.withColumn("before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def read_tokens(files: DataFrame) -> DataFrame:
    """A row for each document in the files: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and the ids' ``ids_crc32``."""
    return (files.repartition(max(1, files.count())).select("path", "before")
            .mapInArrow(_read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_tokens(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ``documents`` table as token files and list what they hold."""
    docs = read_table(spark, base_dir, "documents")
    return read_tokens(write_tokens(docs, work_folder(spark, "tokens"), tokenizer or default_tokenizer()))
