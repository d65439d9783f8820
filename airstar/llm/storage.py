"""Files that tasks write into the shared folder and read back from it.

Spark's own writers cover tables. Archives and token files have formats of their own,
so tasks write them through ``pyarrow.fs``, which reaches the same stores as Spark
(local and network mounts, HDFS, S3, GCS) from a URI.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.session import shared_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A folder name of its own for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def staged(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` and go on from the files: later steps don't repeat its work.

    A lost executor costs at most the tasks that were running on it.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def writing(uri: str) -> Iterator[BinaryIO]:
    """Write a file that appears under its name only once it is complete.

    A repeated or speculative task writes the same content under a temporary name
    first, so readers never see half a file.
    """
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}.part"
    with store.open_output_stream(part) as out:
        yield out
    store.move(part, path)


def reading(uri: str) -> BinaryIO:
    """A file opened for random access."""
    store, path = fs.FileSystem.from_uri(uri)
    return store.open_input_file(path)


def one_task_each(files: DataFrame) -> DataFrame:
    """Spread a list of files so that each is read by a task of its own."""
    return files.repartition(max(1, files.count()), F.col("path"))
