"""Infilled texts, source mixtures and vector codes against plain Python versions.

All rows are made up for the tests.
"""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from airstar.llm import infill, mixture, vector_codes

# Ids without a value, repeated rows, blank and very long texts, sentinels inside a text.
TEXTS = [(0, "one\ntwo\nthree\n"), (1, "a\n\nb"), (2, None), (3, ""), (4, "\n"), (5, "é\n漢字\r\n👍 x"),
         (6, "with <S> inside\nit"), (7, "line\n" * 50_000), (None, "no id\nhere"), (8, "same\nrow"), (8, "same\nrow"),
         *[(k, "\n".join(f"line {i} of {k}" for i in range(k % 7))) for k in range(10, 60)]]
SOURCES = ["web", "web", "web", None, "a", "ß", ""]


@pytest.fixture(scope="module")
def docs(spark):
    # form, target and size clash with columns that the operators add.
    rows = [(i, t, SOURCES[k % len(SOURCES)], "x", k, 0.5) for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, form string, "
                                       "size int, target double").repartition(3)


def by_hand(doc_id, text):
    """Lines, form, parts and output of a document."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[k:k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    first, second = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:first], lines[first:second], lines[second:]))
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_infilled_texts_and_their_restoring(docs):
    outputs = infill.infill(docs)
    got = [tuple(r) for r in outputs.collect()]
    expected = [(i, *by_hand(i, t)) for i, t in TEXTS]
    expected = [(*row, hashlib.sha256(row[-1].encode()).hexdigest()) for row in expected]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}
    texts = infill.restore(outputs).select("doc_id", "text").collect()
    assert sorted(map(tuple, texts), key=str) == sorted(((i, t or "") for i, t in TEXTS), key=str)
    assert infill.infill(docs.limit(0)).isEmpty()


def test_share_of_rearranged_texts(docs):
    assert {r.form for r in infill.infill(docs, percent=0).collect()} == {"plain"}
    assert "psm" not in {r.form for r in infill.infill(docs, suffix_first=100).collect()}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_mixture_meets_its_targets(spark, docs, scratch_dir):
    weights = mixture.repeating_weights(docs)
    assert {r.source: r.weight for r in weights.collect()} == {"": 5, "a": 2, "web": 1, "ß": 5, None: 2}
    # A random row order and other partitions change nothing.
    mixed = mixture.mix(docs, weights, f"{scratch_dir}/a")
    rows = mixed.collect()
    again = mixture.mix(docs.orderBy(F.rand()).repartition(7), weights, f"{scratch_dir}/b").collect()
    assert sorted(rows, key=str) == sorted(again, key=str)
    sizes, sources = {}, [SOURCES[k % len(SOURCES)] for k in range(len(TEXTS))]
    for (_, text), source in zip(TEXTS, sources):
        sizes[source] = sizes.get(source, 0) + len(words(text))
    assert len(rows) == len(TEXTS) and all(r.source_size == sizes[r.source] for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    for source, target in targets.items():
        assert target <= 2 * sizes[source]
        assert abs(sum(r.taken for r in rows if r.source == source) - target) <= 0.5
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    assert mixture.mix(docs.limit(0), weights, f"{scratch_dir}/none").isEmpty()


def test_targets_by_repeated_sharing(spark):
    rows = [("a", 100, 5.0), ("b", 10, 5.0), ("c", 1000, 1.0), ("d", 0, 2.0), ("e", 40, 2.0), ("f", 30, 0.0)]
    got = {r.source: r.target for r in mixture.filled(
        spark.createDataFrame(rows, "source string, size long, weight double"), 700).collect()}
    expected, free, rest = {}, dict((s, (n, w)) for s, n, w in rows), 700.0
    while True:
        total = sum(w for _, w in free.values())
        full = {s: 2 * n for s, (n, w) in free.items() if rest * w / total > 2 * n}
        if not full:
            break
        expected |= full
        rest -= sum(full.values())
        free = {s: x for s, x in free.items() if s not in full}
    expected |= {s: rest * w / total for s, (_, w) in free.items()}
    assert got == pytest.approx(expected)


def test_mixed_texts_hold_the_words_taken(docs, scratch_dir):
    unique = docs.where("doc_id >= 10")
    mixed = mixture.mix(unique, mixture.repeating_weights(unique), scratch_dir)
    taken = {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    found, originals = {}, dict(TEXTS)
    for r in mixture.mixed_texts(unique, mixed).collect():
        assert originals[r.doc_id].startswith(r.text)
        found[r.doc_id] = found.get(r.doc_id, 0) + len(words(r.text))
    assert found == taken


@pytest.mark.parametrize("splits", [1, 2, 4])
def test_tree_finds_the_first_of_the_nearest_entries(splits):
    # A small range of values gives many ties and equal entries.
    rng = np.random.default_rng(splits)
    for size in (1, 2, 16, 60):
        entries, vectors = rng.integers(-3, 4, (size, 3)), rng.integers(-6, 7, (500, 3))
        index, far = vector_codes.Gnat(entries, splits=splits).nearest(vectors)
        apart = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (index == apart.argmin(axis=1)).all() and (far == apart.min(axis=1)).all()


def test_tree_rules_out_distant_entries(monkeypatch):
    rng = np.random.default_rng(0)
    entries = np.concatenate([rng.integers(0, 50, (16, 4)) + 10_000 * k for k in range(4)])
    tree, measured = vector_codes.Gnat(entries), []
    plain = vector_codes.squared
    monkeypatch.setattr(vector_codes, "squared", lambda v, e: measured.append(len(v)) or plain(v, e))
    tree.nearest(entries)
    assert sum(measured) < len(entries) ** 2 / 2


def test_codes_equal_plain_means(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(0, 0.2, 16).astype(np.float32)], k % 3 or None) for k in range(200)]
    odd = [(200, None, 1), (201, [None] * 16, 1), (202, [math.nan] * 16, 1), (203, [math.inf] + [0.0] * 15, 1)]
    table = spark.createDataFrame(rows + rows[:5] + odd, "vec_id long, embedding array<float>, label int").repartition(4)
    vectors = vector_codes.integer_vectors(table)
    books = vector_codes.fit(vectors, parts=4, entries=8, rounds=3)
    rows += rows[:5]
    whole = np.array([[math.floor(4096 * x) for x in v] for _, v, _ in rows])
    start = sorted(range(len(rows)), key=lambda k: rows[k][0])[:8]
    found = []
    for p, part in enumerate(np.split(whole, 4, axis=1)):
        book = part[start].copy()
        for turn in range(4):
            apart = ((part[:, None] - book[None]) ** 2).sum(axis=2)
            if turn < 3:
                for e in set(apart.argmin(axis=1)):
                    book[e] = part[apart.argmin(axis=1) == e].sum(axis=0) // (apart.argmin(axis=1) == e).sum()
        assert (books[p] == book).all()
        found.append((apart.argmin(axis=1), apart.min(axis=1)))
    expected = [(row[0], "".join(f"{i[k]:02x}" for i, _ in found), sum(int(d[k]) for _, d in found))
                for k, row in enumerate(rows)]
    codes = vector_codes.encode(vectors, books)
    assert sorted(map(tuple, codes.select("vec_id", "code", "error").collect())) == sorted(expected)
    near = vector_codes.decode(codes, books).where("vec_id = 7").first()
    apart = ((np.array(near.approximate) - np.array(rows[7][1])) ** 2).sum() * 4096 ** 2
    assert apart == pytest.approx(near.error, rel=0.01)
    none = vectors.limit(0)
    assert vector_codes.fit(none) == [] and vector_codes.encode(none, []).isEmpty()
