"""Web pages as WARC records in ZIP packages, and back.

A package holds ``archive/data.warc.gz``, a gzip member for each record, and
``indexes/index.jsonl`` with each record's place. Both are stored without ZIP
compression, so a reader can fetch single records from the package by range.

Pages of equal payload share one response record, that of the largest
``page_id``; the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm.files import new_file, open_file
from tillflow.llm.zip_store import ZipStore
from tillflow.session import work_folder
from tillflow.sources.tables import read_table

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of neighbouring records that are fetched at once.
FETCH = 4_000_000

_RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def name_of(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str) -> int | None:
    number = name[len("<urn:page:"):-1]
    return int(number) if number else None


def record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One compressed WARC record; a revisit has the HTTP head but no payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": name_of(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url else name_of(page_id)[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": name_of(refers_to)}
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """A compressed record's WARC head, HTTP head and payload."""
    head, _, rest = gzip.decompress(data).partition(b"\r\n\r\n")
    head = _fields(head)
    http, _, payload = rest[:int(head["Content-Length"])].partition(b"\r\n\r\n")
    return head, _fields(http), payload


class _Stream:
    """A sequential file for ``zipfile``."""

    def __init__(self, stream):
        self.write, self.flush = stream.write, stream.flush


def _write(folder: str):
    def run(batches):
        path, stream, package, archive, index, at = None, None, None, None, [], 0
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            for page in range(batch.num_rows):
                if archive is None:
                    path, stream = new_file(folder, ".wacz")
                    package = zipfile.ZipFile(_Stream(stream), "w", zipfile.ZIP_STORED)
                    archive = package.open(DATA, "w", force_zip64=True)
                row = [batch.column(n)[page].as_py() for n in ("page_id", "url", "html", "refers_to")]
                data = record(*row, date)
                archive.write(data)
                index.append(json.dumps({"page_id": row[0], "offset": at, "length": len(data)}))
                at += len(data)
        if archive:
            archive.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"path": path, "records": len(index)}])
    return run


def records(path: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Every record of a package, fetched by the ranges in its index."""
    store = ZipStore(open_file(path))
    size = store.members[INDEX].size
    entries = [json.loads(x) for x in store.read(store.start(INDEX), size).splitlines()]
    start, first = store.start(DATA), 0
    while first < len(entries):
        last, begin = first, entries[first]["offset"]
        while last + 1 < len(entries) and entries[last + 1]["offset"] - begin < FETCH:
            last += 1
        data = store.read(start + begin, entries[last]["offset"] + entries[last]["length"] - begin)
        for e in entries[first:last + 1]:
            yield parse(data[e["offset"] - begin:e["offset"] - begin + e["length"]])
        first = last + 1


def _read(batches):
    for batch in batches:
        for path in batch.column("path").to_pylist():
            rows = []
            for head, http, payload in records(path):
                response = head["WARC-Type"] == "response"
                rows.append((page_of(head["WARC-Record-ID"]), len(payload) if response else int(http["Content-Length"]),
                             digest(payload) if response else head["WARC-Payload-Digest"].removeprefix("sha1:"),
                             head["WARC-Type"], None if response else page_of(head["WARC-Refers-To"])))
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=[
                "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])


def write_packages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as packages in
    ``folder`` and return their ``path`` and number of ``records``.

    Payloads shorter than ``least_bytes`` are never revisits. A null page is an
    empty payload. A page without an id is a response of its own, and repeated
    rows of the response's page are responses too. Other columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sums = pages.where(F.length(payload) >= least_bytes).select("page_id", F.sha1(payload).alias("sha1"))
    kept = sums.groupBy("sha1").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = sums.join(kept, "sha1").where("page_id <> refers_to").distinct()
    # One id may come with several payloads, of which only some are copies.
    marked = pages.withColumn("sha1", F.sha1(payload)).join(revisits, ["page_id", "sha1"], "left").select(*pages.columns, "refers_to")
    (marked.mapInArrow(_write(f"{folder}/packages"), "path string, records long")
     .write.parquet(f"{folder}/files"))
    return spark.read.schema("path string, records long").parquet(f"{folder}/files")


def read_packages(files: DataFrame) -> DataFrame:
    """A row for each record: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and ``refers_to``."""
    return files.repartition(max(1, files.count())).select("path").mapInArrow(_read, _RECORD)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the ``pages`` table and list what the packages hold."""
    return read_packages(write_packages(read_table(spark, base_dir, "pages"), work_folder(spark, "archive")))
