"""Objects under exact keys: one file for each key, at ``folder``/``key``.

Spark's own writers choose their file names, so the tasks write these files
themselves. Each file is streamed from sorted lines, appears whole or not at all,
and is written again in the same way if its task is repeated.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import checkpoint_root

#: Texts read back are passed on in batches of about this many bytes.
BATCH_BYTES = 16_000_000


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` and the path there. Nothing in a path is decoded."""
    if "://" in folder and not folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")


def names_file(key: Column) -> Column:
    """Whether a key names a file below its folder: it isn't null, and no part of it is empty, ``.`` or ``..``."""
    return key.isNotNull() & ~key.rlike(r"(?s)(^|/)\.{0,2}(/|\z)")


class _Object:
    """A file being written. In a file system it takes its place once it is complete; an object store does this itself."""

    def __init__(self, storage: fs.FileSystem, path: str):
        self.storage, self.path, self.size = storage, path, 0
        self.written = path
        if storage.type_name in ("local", "hdfs"):
            folder, name = posixpath.split(path)
            storage.create_dir(folder, recursive=True)
            self.written = posixpath.join(folder, f".{uuid.uuid4().hex}")
        self.out = storage.open_output_stream(self.written)

    def add(self, line: str) -> None:
        data = (line + "\r\n").encode()
        self.out.write(data)
        self.size += len(data)

    def close(self) -> int:
        self.out.close()
        if self.written != self.path:
            if self.storage.type_name == "hdfs" and self.storage.get_file_info(self.path).type == fs.FileType.File:
                self.storage.delete_file(self.path)  # a rename there doesn't replace the object of an earlier run
            self.storage.move(self.written, self.path)
        return self.size


def _put(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        key, now = None, None
        for batch in batches:
            done = []
            for k, line in zip(batch.column("bucket_key").to_pylist(), batch.column("line").to_pylist()):
                if k != key:
                    if now:
                        done.append((key, now.close()))
                    key, now = k, _Object(storage, f"{root}/{k}")
                now.add(line)
            yield _sizes(done)
        if now:
            yield _sizes([(key, now.close())])
    return run


def _sizes(done: list[tuple[str, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
                                      names=["bucket_key", "bytes"])


def put_objects(lines: DataFrame, folder: str) -> DataFrame:
    """Write (``bucket_key``, ``line_no``, ``line``) rows as one file for each key.

    Lines are UTF-8 and end in CRLF. A file of the same key is replaced, all others
    stay. Once this returns all files are in place; the result lists them with their
    size in ``bytes``. Keys that name no file below ``folder`` (see :func:`names_file`) aren't written or listed.
    """
    checkpoint_root(lines.sparkSession)
    ordered = (lines.where(names_file(F.col("bucket_key"))).select("bucket_key", "line_no", "line")
               .repartition("bucket_key").sortWithinPartitions("bucket_key", "line_no"))
    return ordered.mapInArrow(_put(folder), "bucket_key string, bytes long").checkpoint()


def _get(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, root = _storage(folder)
        for batch in batches:
            begin, texts, size = 0, [], 0
            for at, key in enumerate(batch.column("bucket_key").to_pylist(), 1):
                with storage.open_input_stream(f"{root}/{key}") as file:
                    texts.append(file.read().decode())
                size += len(texts[-1])
                if size >= BATCH_BYTES or at == batch.num_rows:
                    part = batch.slice(begin, at - begin)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "content"])
                    begin, texts, size = at, [], 0
    return run


def get_objects(keys: DataFrame, folder: str) -> DataFrame:
    """``keys`` with ``content``, the whole text of the file at ``folder``/``bucket_key``. A missing file is an error."""
    keys = keys.drop("content")
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in keys.schema)
    return keys.mapInArrow(_get(folder), f"{fields}, content string")
