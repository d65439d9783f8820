"""Packing of documents into training sequences of one length by sums of squares.

A sequence with room left is open. For every possible remainder the packer knows how
many open sequences have it, and it puts each document where the sum of the squares of
these counts becomes smallest. Remainders then stay spread over many sizes, so that
nearly every later document finds a place that it fills exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from airstar.llm.tokens import encoder, tokenizer_path
from airstar.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 0


class SumOfSquares:
    """Places lengths of 1 to ``size`` into sequences of ``size`` tokens, as they come."""

    def __init__(self, size: int):
        self.size, self.sequences = size, 0
        self._open: list[list[int]] = [[] for _ in range(size + 1)]
        self._counts = np.zeros(size + 1, np.int64)

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` tokens, and its offset there."""
        size, counts = self.size, self._counts
        # Moving a sequence from gap g to g - length changes the sum of squares by
        # 2 * (counts[g - length] - counts[g] + 1); a full sequence counts no more.
        change = 2 * (counts[:size - length + 1] - counts[length:] + 1)
        change[0] = 1 - 2 * counts[length]
        change[-1] = 2 * counts[size - length] + 1 if length < size else 0
        change[:-1][counts[length:-1] == 0] = np.iinfo(np.int64).max
        gap = int(change.argmin()) + length
        if gap == size:
            sequence = self.sequences
            self.sequences += 1
        else:
            sequence = self._open[gap].pop()
            counts[gap] -= 1
        if gap > length:
            self._open[gap - length].append(sequence)
            counts[gap - length] += 1
        return sequence, size - gap


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """Pack ``doc_id, text`` into sequences of at most ``size`` tokens.

    ``end_id`` closes every document; a null or empty text consists of it alone. A
    document longer than ``size`` is cut so that only its first piece is shorter than
    a sequence. Every input partition fills sequences of its own, each batch from its
    longest piece down, so no row moves between machines. Rows that share an id, or
    have none, are packed like others; other columns are ignored. One row per piece:
    its place in the document and in the sequence, and the checksum of its ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        packer, first = SumOfSquares(size), TaskContext.get().partitionId() << 33
        for batch in batches:
            pieces = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start - 1) % size + 1
                    pieces.append((doc_id, piece, start, length,
                                   zlib.crc32(ids[4 * start:4 * (start + length)])))
                    start, piece = start + length, piece + 1
            pieces.sort(key=lambda p: -p[3])
            if pieces:
                rows = [(*p, first + s, o) for p in pieces for s, o in (packer.place(p[3]),)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, "
             "sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str,
                     tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"), tokenizer_path(tokenizer))
