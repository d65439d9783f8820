"""Web pages in WARC files: one compressed record each, written and read in order.

Every record is a gzip member of its own, so a reader can start at any of them. A page
whose payload another page has too is a ``revisit``, which names the record that holds
the payload instead of repeating it.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.storage import one_task_each, reading, run_folder, staged, writing
from airstar.sources.tables import read_table

REVISIT_BYTES = 1000  # equal payloads shorter than this are repeated
RECORDS_PER_FILE = 5000
_READ = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record(headers: dict[str, str], block: bytes) -> bytes:
    """A WARC record as a gzip member."""
    head = "".join(f"{k}: {v}\r\n" for k, v in {**headers, "Content-Length": len(block)}.items())
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def records(file: BinaryIO) -> Iterator[Record]:
    """Read the records one after another, a member at a time, in bounded pieces.

    Raises ValueError for a member that is cut off or whose length isn't what its
    header says.
    """
    rest = b""
    while rest or (rest := file.read(_READ)):
        unpack, parts = zlib.decompressobj(wbits=31), []
        while not unpack.eof:
            parts.append(unpack.decompress(rest))
            rest = unpack.unused_data
            if not unpack.eof and not (rest := file.read(_READ)):
                raise ValueError("the last record is cut off")
        head, _, body = b"".join(parts).partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        if not version.startswith("WARC/") or len(body) != size + 4 or not body.endswith(b"\r\n\r\n"):
            raise ValueError(f"a record of {len(body) - 4} bytes where {size} were announced")
        yield Record(headers, body[:size])


def _page_record(page: int | None, url: str | None, html: bytes, digest: str, first: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    headers = {"WARC-Type": "response" if first is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>",
               "WARC-Target-URI": "".join((url or f"urn:page:{page}").split()),
               "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Payload-Digest": f"sha1:{digest}",
               "Content-Type": "application/http; msgtype=response"}
    if first is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": _PROFILE}
    return record(headers, http.encode() + (html if first is None else b""))


def write_pages(pages: DataFrame, folder: str, least: int = REVISIT_BYTES,
                per_file: int = RECORDS_PER_FILE) -> DataFrame:
    """Write ``page_id, url, html`` as WARC files below ``folder``; return their paths.

    Among equal payloads of at least ``least`` bytes the one with the largest
    ``page_id`` is the response and the others revisit it. A null html is an empty
    payload, a null url is replaced by the record's own name. Rows that repeat both id
    and payload of the response are responses too; a row without an id never is one
    that others revisit. Other columns are ignored.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, rows = TaskContext.get().partitionId(), (
            row for batch in batches for row in zip(*(
                [x.as_py() for x in c] if k == 2 else c.to_pylist() for k, c in enumerate(batch.columns))))
        row, paths = next(rows, None), []
        while row:
            paths.append(f"{folder}/part-{part:07d}-{len(paths):05d}.warc.gz")
            with writing(paths[-1]) as out:
                for _ in range(per_file):
                    out.write(_page_record(*row))
                    row = next(rows, None)
                    if not row:
                        break
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["path"])

    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Only digests that occur twice, and never the payloads, are grouped.
    shared = (rows.where(F.octet_length("payload") >= least).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1 and first is not null").select("digest", "first"))
    revisited = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    linked = rows.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", revisited)
    return staged(linked.mapInArrow(write, "path string"), f"{folder}/files")


def read_pages(files: DataFrame) -> DataFrame:
    """Read page records back from the files in column ``path``, checking every digest.

    Raises ValueError where a stored payload doesn't match its digest.
    """

    def number(name: str | None) -> int | None:
        found = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(found) if found not in ("", "None") else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with reading(path) as file:
                    for headers, block in records(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = headers["WARC-Type"]
                        if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: {headers['WARC-Record-ID']} has another digest")
                        size = int(http.rpartition(b"Content-Length: ")[2])
                        rows.append((number(headers["WARC-Record-ID"]), size, digest, kind,
                                     number(headers.get("WARC-Refers-To")), headers["WARC-Target-URI"]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
    return one_task_each(files).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, "
              "refers_to long, url string")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    return read_pages(write_pages(read_table(spark, tables_dir, "pages"), run_folder(spark, "warc")))
