"""Fetch published datasets into landed lines, one task per dataset.

A manifest names each dataset and the URL of its CSV form. Each dataset is read by
one task that streams the response and yields its lines in batches, so no whole
file is held in memory or passes through the driver. The output has the layout of
landed lines (file, dataset, fetch time, line number, text; line 0 is the header),
ready to be appended to a landing folder that the ingest jobs read.

A response with any HTTP status but 200 fails the task, so a broken fetch never
passes for a dataset: Spark retries the task and, if it keeps failing, the job.
"""

from __future__ import annotations

import datetime as dt
import http.client
import io
import urllib.request
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FETCHED_SCHEMA = "dataset_id string, fetched_at timestamp, line_no bigint, line string"
_BATCH_LINES = 10_000


class FetchError(RuntimeError):
    """A dataset could not be fetched."""


def check_status(url: str, status: int | None) -> None:
    """Raise unless an HTTP(S) response has status 200; other schemes carry no status."""
    if url.lower().startswith(("http://", "https://")) and status != 200:
        raise FetchError(f"fetching {url} returned status {status}")


def _lines_of(dataset_id: str, url: str, timeout: float) -> Iterator[pd.DataFrame]:
    fetched_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with urllib.request.urlopen(url, timeout=timeout) as response:
        check_status(url, getattr(response, "status", None))
        text = io.TextIOWrapper(response, encoding="utf-8", newline="")
        batch: list[str] = []
        first = 0
        for raw in text:
            batch.append(raw.rstrip("\r\n"))
            if len(batch) >= _BATCH_LINES:
                yield _frame(dataset_id, fetched_at, first, batch)
                first += len(batch)
                batch = []
        if batch:
            yield _frame(dataset_id, fetched_at, first, batch)


def _frame(dataset_id: str, fetched_at: dt.datetime, first: int, lines: list[str]) -> pd.DataFrame:
    return pd.DataFrame({"dataset_id": dataset_id, "fetched_at": pd.Timestamp(fetched_at),
                         "line_no": range(first, first + len(lines)), "line": lines})


# With a number given, adaptive execution does not merge the few, small requests into one task.
FETCH_TASKS = 64


def fetch_lines(manifest: DataFrame, url_col: str = "url", timeout: float = 300.0) -> DataFrame:
    """Landed lines of every dataset of ``manifest`` (``dataset_id`` and ``url_col``).

    Datasets are spread over tasks by ``dataset_id``; ``file_id`` identifies one
    fetch, a hash of the dataset and the fetch time.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dataset_id, url in zip(batch["dataset_id"], batch[url_col]):
                yield from _lines_of(dataset_id, url, timeout)

    requests = manifest.select("dataset_id", url_col).repartition(FETCH_TASKS, "dataset_id")
    lines = requests.mapInPandas(fetch, FETCHED_SCHEMA)
    return lines.select(F.xxhash64("dataset_id", "fetched_at").alias("file_id"), "dataset_id",
                        "fetched_at", "line_no", "line")


def land_fetches(manifest: DataFrame, landing_dir: str, url_col: str = "url") -> None:
    """Fetch every dataset of ``manifest`` and append its lines to ``landing_dir``.

    Only a task's committed output is kept, so a fetch retried after a lost
    executor lands once.
    """
    fetch_lines(manifest, url_col).write.mode("append").parquet(landing_dir)


def _body_of(url: str, timeout: float) -> str:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            check_status(url, getattr(response, "status", None))
            return response.read().decode("utf-8")
    except (OSError, http.client.HTTPException, ValueError) as cause:
        # The reader's own errors often lack the URL; those for a bad status hold it.
        raise FetchError(f"fetching {url} failed: {cause}") from cause


def fetch_bodies(files: DataFrame, url_col: str = "url", timeout: float = 300.0,
                 tasks: int = FETCH_TASKS) -> DataFrame:
    """The whole UTF-8 text behind every URL as ``body``, beside the other columns of ``files``.

    The text stays as it is, byte-order mark and line breaks included; an empty file gives an
    empty string. A file that can't be had, or isn't UTF-8, ends the job with a ``FetchError``
    that names its URL and the status or cause. One text at a time is held in memory.
    """
    kept = [f for f in files.schema.fields if f.name != url_col]
    schema = StructType([*kept, StructField("body", StringType())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, url in enumerate(batch.column(url_col).to_pylist()):
                body = pa.array([_body_of(url, timeout)], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(f.name).slice(row, 1) for f in kept], body], schema.names)

    return files.repartition(tasks, url_col).mapInArrow(fetch, schema)


def land_bodies(files: DataFrame, folder: str, url_col: str = "url") -> DataFrame:
    """Fetch every file once and store the texts in ``folder``; return what is stored."""
    bodies = fetch_bodies(files, url_col)
    bodies.write.mode("overwrite").parquet(folder)
    return files.sparkSession.read.schema(bodies.schema).parquet(folder)
