"""Language of whole texts by a bidirectional recurrent network over bytes.

One gated layer reads the bytes from the left and one from the right. Both states
together give every position a distribution over the languages, and a document's
distribution pools those of all its positions. Texts are cut into segments that are
read side by side, so the work is matrix products over thousands of segments at once.
The gates are piecewise linear, which costs a fraction of exponentials.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.sources.tables import read_table

SEGMENT = 64  # bytes that a state runs over
UNITS = 8
TEXTS_AT_ONCE = 500
LANES = 2048  # segments read side by side
SAMPLE_ROWS = 8000  # labelled texts to learn from, one excerpt each
EXCERPT = 120
BATCH = 256  # segments per update of the weights
UNKNOWN = "und"


class Reader(NamedTuple):
    """Weights of one direction: the upper half of the rows gates, the lower half proposes."""

    byte: np.ndarray  # 2 * units x 256
    state: np.ndarray  # 2 * units x units


class Model(NamedTuple):
    languages: list[str]
    readers: tuple[Reader, Reader]
    out: np.ndarray  # languages x (2 * units + 1), the last column a bias


def _read(reader: Reader, steps: np.ndarray, keep: bool = False) -> tuple:
    """States after every byte of ``steps`` (positions x segments)."""
    n = reader.state.shape[1]
    h = np.zeros((n, steps.shape[1]), np.float32)
    states, gates, news, inner = np.empty((len(steps), *h.shape), np.float32), [], [], []
    for k, column in enumerate(steps):
        given, own = np.take(reader.byte, column, axis=1), reader.state @ h
        gate = given[:n]
        gate += own[:n]
        np.clip(gate, 0, 1, out=gate)
        if keep:
            inner.append(own[n:].copy())
        new = own[n:]
        new *= gate
        new += given[n:]
        np.clip(new, -1, 1, out=new)
        if keep:
            gates.append(gate), news.append(new)
        h = np.add(h, gate * (new - h), out=states[k])
    return states, gates, news, inner


def _unread(reader: Reader, steps: np.ndarray, kept: tuple, slope: np.ndarray) -> Reader:
    """Backpropagation through time: the gradient of one direction's weights."""
    states, gates, news, inner = kept
    n = reader.state.shape[1]
    byte, state = np.zeros((256, 2 * n), np.float32), np.zeros_like(reader.state)
    back = np.zeros_like(states[0])
    for k in range(len(steps) - 1, -1, -1):
        before = states[k - 1] if k else np.zeros_like(back)
        back = back + slope[k]
        gate, new = gates[k], news[k]
        d_new = back * gate * (np.abs(new) < 1)
        d_gate = (back * (new - before) + d_new * inner[k]) * ((gate > 0) & (gate < 1))
        d_given = np.concatenate([d_gate, d_new])
        d_own = np.concatenate([d_gate, d_new * gate])
        np.add.at(byte, steps[k], d_given.T)
        state += d_own @ before.T
        back = back * (1 - gate) + reader.state.T @ d_own
    return Reader(byte.T, state)


def _positions(model: Model, steps: np.ndarray, keep: bool = False) -> tuple:
    """The distribution over languages at every position, and what led to it."""
    forth = _read(model.readers[0], steps, keep)
    back = _read(model.readers[1], steps[::-1], keep)
    n = UNITS
    logits = model.out[:, :n] @ forth[0] + model.out[:, n:2 * n] @ back[0][::-1]
    logits += model.out[:, 2 * n:]
    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits, forth, back


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as rows of SEGMENT bytes (0 fills the last), with their owner and length."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    rows = -(-sizes // SEGMENT)
    padded = b"".join([t.ljust(r * SEGMENT, b"\0") for t, r in zip(texts, rows.tolist())])
    owner = np.repeat(np.arange(len(texts)), rows)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    return (np.frombuffer(padded, np.uint8).reshape(-1, SEGMENT), owner,
            np.minimum(SEGMENT, sizes[owner] - nth * SEGMENT))


def train(texts: list[bytes], labels: list[str], updates: int = 320, rate: float = 0.01,
          seed: int = 5) -> Model:
    """Fit the network to labelled texts; a rare language weighs as much as a common one."""
    random = np.random.default_rng(seed)
    languages = sorted(set(labels))

    def reader() -> Reader:
        byte = random.normal(0, 0.3, (2 * UNITS, 256)).astype(np.float32)
        byte[:UNITS] += 0.5
        return Reader(byte, random.normal(0, 0.2, (2 * UNITS, UNITS)).astype(np.float32))

    model = Model(languages, (reader(), reader()),
                  random.normal(0, 0.1, (len(languages), 2 * UNITS + 1)).astype(np.float32))
    rows, owner, lengths = _segments(texts)
    target = np.array([languages.index(x) for x in labels])[owner]
    weight = (1 / np.bincount(target, minlength=len(languages)).clip(1))[target]
    weight = (weight / weight.mean()).astype(np.float32)
    weights = [*model.readers[0], *model.readers[1], model.out]
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    epochs = -(-updates * BATCH // max(1, len(rows)))
    for epoch in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(order), BATCH):
            batch = order[at:at + BATCH]
            steps = rows[batch].T.astype(np.intp)
            chances, forth, back = _positions(model, steps, keep=True)
            valid = np.arange(SEGMENT)[:, None] < lengths[batch]
            slope = chances
            slope[:, target[batch], np.arange(len(batch))] -= 1
            slope *= (valid * weight[batch] / valid.sum())[:, None]
            out = np.concatenate([
                np.einsum("tlb,tub->lu", slope, forth[0], optimize=True),
                np.einsum("tlb,tub->lu", slope, back[0][::-1], optimize=True),
                slope.sum((0, 2))[:, None]], 1)
            left = _unread(model.readers[0], steps, forth, model.out[:, :UNITS].T @ slope)
            right = _unread(model.readers[1], steps[::-1], back,
                            (model.out[:, UNITS:2 * UNITS].T @ slope)[::-1])
            step += 1
            pace = rate * (1 - epoch / epochs)
            for w, g, m, s in zip(weights, [*left, *right, out], means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return model


def document_chances(model: Model, texts: list[bytes]) -> np.ndarray:
    """Texts x languages: the mean distribution over all positions of each text."""
    rows, owner, lengths = _segments(texts)
    pooled = np.zeros((len(texts), len(model.languages)))
    for at in range(0, len(rows), LANES):
        steps = rows[at:at + LANES].T.astype(np.intp)
        chances = _positions(model, steps)[0]
        if (lengths[at:at + LANES] < SEGMENT).any():
            chances *= (np.arange(SEGMENT)[:, None] < lengths[at:at + LANES])[:, None]
        np.add.at(pooled, owner[at:at + LANES], chances.sum(0).T)
    return pooled / np.maximum(pooled.sum(1, keepdims=True), 1e-9)


def labelled_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """An excerpt from the middle of up to ``rows`` labelled texts, the same in every run.

    About twice as many texts are drawn by their hash, so that each task hands on only
    a few; equal excerpts count once, however many copies of a text there are.
    """
    labelled = docs.where("lang is not null")
    share = 2 * rows / max(1, labelled.count())
    middle = F.greatest(F.length("text") / 2 - EXCERPT / 2, F.lit(1)).cast("int")
    drawn = F.xxhash64("text", "lang")
    return (labelled.where(drawn / 2.0 ** 64 + 0.5 < share).where(F.col("text").rlike(r"\p{L}"))
            .select("lang", F.substring(F.col("text"), middle, F.lit(EXCERPT)).alias("text"))
            .distinct().orderBy(F.xxhash64("text", "lang"), "text", "lang").limit(rows))


def fit(docs: DataFrame) -> Model | None:
    """Train on a bounded sample of ``text, lang``; None if nothing is labelled."""
    sample = labelled_sample(docs).collect()
    return train([r.text.encode() for r in sample], [r.lang for r in sample]) if sample else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its share of all positions, from ``text`` alone.

    A null text, or one without a letter, is ``und`` with a score of 0, and so is every
    text if there is no model. All rows stay, repeated ones too; columns of these two
    names are replaced.
    """
    kept = docs.drop("lang_pred", "score")
    names = kept.columns
    plain = [f"_c{k}" for k in range(len(names))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, TEXTS_AT_ONCE))
        for batch in parts:
            texts = [t.encode() if t else b"" for t in batch.column(len(names)).to_pylist()]
            langs, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if model and any(texts):
                chances = document_chances(model, texts)
                for k, best in enumerate(chances.argmax(1)):
                    if texts[k]:
                        langs[k], scores[k] = model.languages[best], min(1.0, float(chances[k, best]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                [*plain, "lang_pred", "score"])

    readable = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    rows = kept.select("*", readable.alias("_text")).toDF(*plain, "_text")
    schema = ", ".join(f"{c} {t}" for c, t in zip(plain, (t for _, t in kept.dtypes)))
    return rows.mapInArrow(run, f"{schema}, lang_pred string, score double").toDF(
        *names, "lang_pred", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the quarter of the documents that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from three quarters of the labelled documents and predict for all."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
