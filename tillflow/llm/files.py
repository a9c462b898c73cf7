"""Files that tasks write to a shared folder, with a table of those that count.

A task writes under a name of its own and returns that name as a row. Only rows
of tasks that Spark committed end up in the table, so a retried or speculative
task leaves at most a file that nothing refers to. Paths may name any store
that pyarrow can open, as ``hdfs://``, ``s3://`` or a mounted folder.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def opened(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def new_file(folder: str, suffix: str) -> tuple[str, object]:
    """The full path of a new file in ``folder`` and a stream to write it."""
    store, path = opened(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", store.open_output_stream(f"{path}/{name}")


def open_file(path: str):
    """A file to seek and read in."""
    store, inner = opened(path)
    return store.open_input_file(inner)
