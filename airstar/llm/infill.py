"""Fill-in-the-middle training texts, rearranged as piece tables.

A model that is to fill gaps sees texts whose middle part was moved to the end. No text
is copied while parts move: a document is a list of pieces, each a stretch of a buffer
that never changes. One buffer holds the texts of a whole Arrow batch, the other the
sentinels. Cutting a document splits its pieces, an arrangement puts them into another
order, and the inverse order restores the document. Digests are taken piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.sources.tables import read_table

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
SENTINELS = PREFIX + SUFFIX + MIDDLE  # the buffer of sentinels
PLAIN = "plain"
# The order in which each form puts the parts: 0 is the prefix, 1 the middle, 2 the suffix.
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
_SENTINEL_OF = (0, 6, 3)  # where a part's sentinel starts in the buffer
_BATCH_BYTES = 16 << 20


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    end: int

    def bytes(self) -> memoryview:
        return self.buffer[self.start:self.end]


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after byte ``at``; one that it falls into is split."""
    before, after = [], []
    for piece in pieces:
        size = piece.end - piece.start
        split = piece.start + min(max(at, 0), size)
        if split > piece.start:
            before.append(piece._replace(end=split))
        if split < piece.end:
            after.append(piece._replace(start=split))
        at -= size
    return before, after


def arranged(parts: list[list[Piece]], form: str, sentinels: memoryview) -> list[Piece]:
    """The three parts in the order of ``form``, each after its sentinel."""
    out = []
    for part in ARRANGEMENTS[form]:
        out += [Piece(sentinels, _SENTINEL_OF[part], _SENTINEL_OF[part] + 3), *parts[part]]
    return out


def restored(output: bytes, form: str) -> list[Piece]:
    """The document's pieces, from nothing but an output text and its form."""
    rest = [Piece(memoryview(output), 0, len(output))]
    if form == PLAIN:
        return rest
    parts, marks = {}, [output.index(SENTINELS[_SENTINEL_OF[p]:_SENTINEL_OF[p] + 3]) for p in ARRANGEMENTS[form]]
    for part, start, end in zip(ARRANGEMENTS[form], marks, [*marks[1:], len(output)]):
        parts[part] = cut(cut(rest, end)[0], start + 3)[1]
    return parts[0] + parts[1] + parts[2]


def digest(pieces: list[Piece]) -> str:
    hashed = hashlib.sha256()
    for piece in pieces:
        hashed.update(piece.bytes())
    return hashed.hexdigest()


def choices(doc_id: int | None, seed: int) -> list[int]:
    """Four evenly spread numbers that depend on the document's id alone."""
    text = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(text[k:k + 8], 16) for k in range(0, 32, 8)]


def _length(text: memoryview) -> int:
    """Code points of UTF-8: bytes that don't continue one."""
    return int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) != 0x80))


_SCHEMA = ("doc_id long, n long, form string, prefix_chars long, middle_chars long, "
           "output string, output_sha256 string")


def infill(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """Rearrange ``doc_id, text``: a middle part of whole lines goes to the end.

    Of 100 documents about ``percent`` are rearranged, and of these ``suffix_first`` get
    the form ``spm`` (suffix, prefix, middle), the others ``psm``. ``output`` is the
    training text, ``n`` the number of lines; cuts fall between lines, so any part may be
    empty. A null or empty text, and one that holds a sentinel already, stays as it is
    (``plain``). The id decides the cuts, so repeated rows give equal results; rows
    without an id share one set of choices. Other columns are ignored, and an empty
    table gives an empty one.
    """

    def one(doc_id: int | None, text: memoryview) -> tuple:
        whole = [Piece(text, 0, len(text))]
        ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
        if len(text) and (not len(ends) or ends[-1] < len(text)):
            ends = np.append(ends, len(text))
        ends = np.append(0, ends)
        n = len(ends) - 1
        h1, h2, h3, h4 = choices(doc_id, seed)
        held = bytes(text)
        if not held or any(mark in held for mark in (PREFIX, SUFFIX, MIDDLE)) or h3 % 100 >= percent:
            return n, PLAIN, None, None, whole
        form = "spm" if h4 % 100 < suffix_first else "psm"
        first, second = sorted((h1 % (n + 1), h2 % (n + 1)))
        head, suffix = cut(whole, int(ends[second]))
        prefix, middle = cut(head, int(ends[first]))
        sizes = [_length(text[a:b]) for a, b in ((0, ends[first]), (ends[first], ends[second]))]
        return n, form, *sizes, arranged([prefix, middle, suffix], form, memoryview(SENTINELS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:]
            data = texts.buffers()[2]
            texts_buffer = memoryview(data) if data else memoryview(b"")
            rows, held = [], 0
            for k, doc_id in enumerate(batch.column(0).to_pylist()):
                text = texts_buffer[offsets[k]:offsets[k + 1]] if texts[k].is_valid else memoryview(b"")
                *facts, pieces = one(doc_id, text)
                rows.append((doc_id, *facts, b"".join(p.bytes() for p in pieces), digest(pieces)))
                held += len(rows[-1][5])
                if held >= _BATCH_BYTES:
                    yield _batch(rows, names, types)
                    rows, held = [], 0
            if rows:
                yield _batch(rows, names, types)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, _SCHEMA)


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        pa.array(column, pa.binary()).cast(pa.string()) if name == "output" else pa.array(column, kind)
        for name, column, kind in zip(names, zip(*rows), types)], names)


def restore(outputs: DataFrame) -> DataFrame:
    """Replace ``form`` and ``output`` by the original ``text``; other columns stay."""
    kept = [c for c in outputs.columns if c not in ("form", "output", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = zip(batch.column("output").cast(pa.binary()), batch.column("form"))
            texts = [b"".join(p.bytes() for p in restored(o.as_py(), f.as_py())) for o, f in held]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(texts, pa.binary()).cast(pa.string())],
                                             [*kept, "text"])

    rest = outputs.select(*[F.col(f"`{c}`") for c in kept])
    return outputs.mapInArrow(run, rest.withColumn("text", F.lit("")).schema)


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rearrange all documents, and prove that each can be restored from its output."""
    outputs = infill(read_table(spark, tables_dir, "documents"))
    facts = outputs.withColumn("_form", F.col("form"))
    return restore(facts).select("doc_id", "n", F.col("_form").alias("form"), "prefix_chars", "middle_chars",
                                 "output_sha256", F.sha2("text", 256).alias("restored_sha256"))
