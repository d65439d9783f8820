"""Token ids in files of directly addressable codes.

An id is cut into chunks of eight bits. The lowest chunk of every token forms the
first level; a bitmap beside it says which tokens go on, and only these have a chunk
on the next level. A directory of running bit counts makes the position on the next
level a matter of one lookup and a short count, so any token can be read from a file
by itself, without decoding its neighbours.

A file holds, one after another: a line of JSON that gives the sizes, the document
ids, the token offset of each document (one more than documents), and per level the
chunks, the bitmap and the directory.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstar.llm.storage import one_task_each, reading, run_folder, staged, writing
from airstar.llm.tokens import encoder, tokenizer_path
from airstar.sources.tables import read_table

END_ID = 2
TOKENS_PER_FILE = 8_000_000
_BLOCK = 64  # bytes of the bitmap per entry of the directory


def write_codes(uri: str, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> None:
    """Write the ids of consecutive documents as one file; a null document id as -1."""
    levels = []
    while len(ids) or not levels:
        more = ids > 255
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bitmap), np.arange(0, len(bitmap), _BLOCK),
                                 dtype=np.int64) if len(bitmap) else np.zeros(0, np.int64)
        levels.append(((ids & 255).astype(np.uint8), bitmap,
                       np.concatenate([[0], np.cumsum(counts)]).astype("<i8")))
        ids = ids[more] >> 8
    head = {"documents": len(doc_ids), "levels": [len(chunks) for chunks, _, _ in levels]}
    with writing(uri) as out:
        out.write(json.dumps(head).encode() + b"\n")
        out.write(np.array([-1 if d is None else d for d in doc_ids], "<i8").tobytes())
        out.write(np.concatenate([[0], np.cumsum(lengths)]).astype("<i8").tobytes())
        for level in levels:
            for part in level:
                out.write(part.tobytes())


class CodeFile:
    """Reads a file of codes: single tokens by position, or everything at once."""

    def __init__(self, uri: str):
        self._file = reading(uri)
        line = b""
        while not line.endswith(b"\n"):
            line += self._file.read(1)
        head = json.loads(line)
        at, n = len(line), head["documents"]
        self.doc_ids = self._array(at, n, "<i8")
        self.offsets = self._array(at + 8 * n, n + 1, "<i8")
        at += 8 * (2 * n + 1)
        self._levels = []
        for size in head["levels"]:
            bitmap = at + size
            directory = bitmap + (size + 7) // 8
            entries = (((size + 7) // 8) + _BLOCK - 1) // _BLOCK + 1
            self._levels.append((size, at, bitmap, directory))
            at = directory + 8 * entries

    def _array(self, at: int, n: int, kind: str) -> np.ndarray:
        self._file.seek(at)
        return np.frombuffer(self._file.read(n * np.dtype(kind).itemsize), kind)

    def token(self, position: int) -> int:
        """The id at ``position``, from a few bytes per level."""
        if not 0 <= position < self._levels[0][0]:
            raise IndexError(position)
        value = 0
        for k, (_, chunks, bitmap, directory) in enumerate(self._levels):
            value |= int(self._array(chunks + position, 1, np.uint8)[0]) << (8 * k)
            byte, bit = divmod(position, 8)
            block = byte // _BLOCK
            bits = self._array(bitmap + block * _BLOCK, byte - block * _BLOCK + 1, np.uint8)
            if not bits[-1] >> bit & 1:
                break
            position = int(self._array(directory + 8 * block, 1, "<i8")[0]
                           + np.bitwise_count(bits[:-1]).sum(dtype=np.int64)
                           + (int(bits[-1]) & ((1 << bit) - 1)).bit_count())
        return value

    def tokens(self) -> np.ndarray:
        """All ids of the file."""
        ids = np.zeros(self._levels[0][0], "<u4")
        at = slice(None)
        for k, (size, chunks, bitmap, _) in enumerate(self._levels):
            ids[at] |= self._array(chunks, size, np.uint8).astype("<u4") << (8 * k)
            more = np.unpackbits(self._array(bitmap, (size + 7) // 8, np.uint8), count=size,
                                 bitorder="little").astype(bool)
            at = np.flatnonzero(more) if k == 0 else at[more]
        return ids


def write_corpus(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                 tokens_per_file: int = TOKENS_PER_FILE) -> DataFrame:
    """Encode ``doc_id, text`` into files below ``folder``, in ascending document order.

    ``end_id`` closes every document, a null or empty text included, which is then the
    whole document. Rows that share an id, or have none (these come first), are all
    written, ordered by a hash of their text. Other columns are ignored. Returns one
    row per file: its path, place in the order, and numbers of documents and tokens;
    an empty table gives no file.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part, files = TaskContext.get().partitionId(), []
        doc_ids: list[int | None] = []
        texts: list[bytes] = []
        held = 0

        def close() -> None:
            path = f"{folder}/part-{part:07d}-{len(files):05d}.codes"
            write_codes(path, doc_ids, [len(t) // 4 for t in texts],
                        np.frombuffer(b"".join(texts), "<u4"))
            files.append((part, len(files), path, len(doc_ids), held))
            doc_ids.clear()
            texts.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                held += len(ids) // 4
                if held >= tokens_per_file:
                    close()
                    held = 0
        if doc_ids:
            close()
        if files:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*files)], ["part", "file", "path", "documents", "tokens"])

    order = [F.col("doc_id").asc_nulls_first(), F.col("_tie")]
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("_tie"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    written = ordered.mapInArrow(
        write, "part long, file long, path string, documents long, tokens long")
    return staged(written, f"{folder}/files")


def read_corpus(files: DataFrame) -> DataFrame:
    """Read the documents of ``write_corpus`` back: place, size and checksum of each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(c.to_pylist() for c in batch.columns)):
                codes = CodeFile(path)
                ids, ends = codes.tokens(), codes.offsets
                yield pa.RecordBatch.from_arrays([
                    pa.array([None if d == -1 else d for d in codes.doc_ids.tolist()], pa.int64()),
                    pa.array(before + ends[:-1], pa.int64()),
                    pa.array(np.diff(ends), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])],
                             pa.int64()),
                ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file, never per document.
    earlier = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("start"))
    return one_task_each(placed).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, tables_dir: str,
                      tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back and list what they hold."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "token-codes")
    return read_corpus(write_corpus(docs, folder, tokenizer_path(tokenizer)))
