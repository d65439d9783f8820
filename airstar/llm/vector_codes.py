"""Short codes for vectors: each part of a vector is named by its nearest codebook entry.

A codebook's entries stand in a GNAT, a tree for nearest-neighbour search. A node has a
few split points; every other entry belongs to the split point nearest to it. For each
pair of split point and child the node stores the smallest and largest distance between
the point and the child's entries. A query that has measured its distance to a split
point can thus rule out whole children: with the triangle inequality, none of their
entries can be nearer than the best one so far.

Components are integers, so squared distances are exact and ties are real ties. Bounds
need square roots; they are widened by more than any rounding error, and a child goes
only if it is strictly farther, so an equally near entry with a lower index is still found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.llm.storage import run_folder, staged
from airstar.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
SPLITS = 4  # split points of a node
_WIDER = 1 + 1e-9
_LARGEST = 1 << 28  # integer components below it can't overflow a sum of squares
_FEW_LABELS = 100_000


def squared(vectors: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = vectors - entry
    return np.einsum("ij,ij->i", apart, apart)


class Gnat:
    """A search tree over the rows of ``entries``, which are integer vectors."""

    def __init__(self, entries: np.ndarray, members: np.ndarray | None = None, splits: int = SPLITS):
        members = np.arange(len(entries)) if members is None else members
        self.entries, points = entries, [members[0]]
        # Split points lie far apart: each is the entry farthest from those before it.
        near = squared(entries[members], entries[members[0]])
        while len(points) < splits and near.max() > 0:
            points.append(members[near.argmax()])
            near = np.minimum(near, squared(entries[members], entries[points[-1]]))
        self.points = points
        apart = np.stack([squared(entries[members], entries[p]) for p in points])
        home = apart.argmin(axis=0)
        home[[np.flatnonzero(members == p)[0] for p in points]] = -1
        self.children: list[Gnat | None] = []
        # Distances from split point i to the entries below split point j.
        self.low, self.high = np.full((2, len(points), len(points)), np.inf)
        for j in range(len(points)):
            below = np.flatnonzero(home == j)
            self.children.append(Gnat(entries, members[below], splits) if len(below) else None)
            if len(below):
                roots = np.sqrt(apart[:, below].astype(float))
                self.low[:, j], self.high[:, j] = roots.min(axis=1) / _WIDER, roots.max(axis=1) * _WIDER

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest entry of each vector, ties to the lower one, and the squared distance."""
        index = np.full(len(vectors), len(self.entries))
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        self._search(vectors, np.arange(len(vectors)), index, best)
        return index, best

    def _search(self, vectors: np.ndarray, rows: np.ndarray, index: np.ndarray, best: np.ndarray) -> None:
        queries, away = vectors[rows], []
        for point in self.points:
            far = squared(queries, self.entries[point])
            away.append(np.sqrt(far.astype(float)))
            better = (far < best[rows]) | ((far == best[rows]) & (point < index[rows]))
            best[rows[better]], index[rows[better]] = far[better], point
        for j, child in enumerate(self.children):
            if child:
                reach, open_ = np.sqrt(best[rows].astype(float)) * _WIDER, np.ones(len(rows), bool)
                for i, d in enumerate(away):
                    open_ &= (self.low[i, j] <= (d + reach) * _WIDER) & (d <= (self.high[i, j] + reach) * _WIDER)
                if open_.any():
                    child._search(vectors, rows[open_], index, best)


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with components floor(scale * x), without unusable vectors.

    These are null, or hold a null, NaN or infinite component, or one whose integer has
    more than 28 bits, which no embedding reaches.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double") * scale) < _LARGEST, F.lit(False)))
    return vectors.where(usable & F.col("embedding").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", whole.cast("array<int>").alias("vector"))


def _matrices(batch: pa.RecordBatch, column: int, width: int) -> np.ndarray:
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if len(flat) != width * batch.num_rows:
        raise ValueError(f"not all vectors have {width} components")
    return flat.reshape(-1, width)


def refined(vectors: DataFrame, books: list[np.ndarray]) -> list[np.ndarray]:
    """Move every entry to the mean of the parts that are nearest to it; unused ones stay.

    Each task sends one sum per entry and component, however many vectors it reads.
    """
    width = sum(book.shape[1] for book in books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [Gnat(book) for book in books]
        sums = [np.zeros_like(book) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            parts = np.split(_matrices(batch, 0, width), len(books), axis=1)
            for tree, part, total, count in zip(trees, parts, sums, counts):
                index, _ = tree.nearest(part)
                np.add.at(total, index, part)
                count += np.bincount(index, minlength=len(count))
        columns = [(p, e, total[e].tolist(), int(count[e])) for p, (total, count) in enumerate(zip(sums, counts))
                   for e in np.flatnonzero(count).tolist()]
        if columns:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*columns), (pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64()))],
                ["part", "entry", "sums", "count"])

    partial = vectors.select("vector").mapInArrow(run, "part int, entry int, sums array<long>, count long")
    totals = (partial.select("part", "entry", "count", F.posexplode("sums").alias("place", "sum"))
              .groupBy("part", "entry", "place").agg(F.sum("sum").alias("sum"), F.sum("count").alias("count")))
    moved = [book.copy() for book in books]
    for part, entry, place, total, count in totals.collect():  # one row per entry and component
        moved[part][entry, place] = total // count
    return moved


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """A codebook for each part, from ``vec_id, vector``; empty without any vector.

    Each starts as that part of the vectors with the smallest ids and is refined
    ``rounds`` times over all vectors. Vectors without an id start none, and of vectors
    that share one the smallest come first.
    """
    first = vectors.where("vec_id is not null").orderBy("vec_id", "vector").select("vector").limit(entries).collect()
    if not first:
        return []
    books = [np.ascontiguousarray(b) for b in np.split(np.array([r[0] for r in first], np.int64), parts, axis=1)]
    for _ in range(rounds):
        books = refined(vectors, books)
    return books


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id, label, code, error``: the nearest entries and the squared distances' sum.

    ``code`` has two hex digits for each part. Repeated rows get equal codes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, width = [Gnat(book) for book in books], sum(book.shape[1] for book in books)
        for batch in batches:
            found = [tree.nearest(part) for tree, part in
                     zip(trees, np.split(_matrices(batch, 2, width), len(books), axis=1))]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(far for _, far in found), pa.int64())], ["vec_id", "label", "code", "error"])

    label = vectors.schema["label"].dataType.simpleString()
    schema = f"vec_id long, label {label}, code string, error long"
    if not books:
        return vectors.sparkSession.createDataFrame([], schema)
    return vectors.select("vec_id", "label", "vector").mapInArrow(run, schema)


def decode(codes: DataFrame, books: list[np.ndarray], scale: int = SCALE) -> DataFrame:
    """Add ``approximate``, the vector that each ``code`` stands for."""
    tables = [F.lit([[(x + 0.5) / scale for x in entry] for entry in book.tolist()]) for book in books]
    parts = [F.get(table, F.conv(F.substring("code", 2 * p + 1, 2), 16, 10).cast("int")) for p, table in enumerate(tables)]
    return codes.withColumn("approximate", F.concat(*parts))


def books_digest(books: list[np.ndarray]) -> str:
    """A digest of all entries' components, by part, entry and position."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def coded_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code all embeddings in eight bytes each, with the error of every vector and label."""
    folder = run_folder(spark, "vector-codes")
    vectors = staged(integer_vectors(read_table(spark, tables_dir, "embeddings")), f"{folder}/vectors")
    books = fit(vectors)
    coded = staged(encode(vectors, books), f"{folder}/codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if by_label.count() <= _FEW_LABELS:
        by_label = F.broadcast(by_label)
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(books_digest(books)).alias("codebooks_sha256"), "label")
