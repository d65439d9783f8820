"""License notices in texts, by phrases and by an exact set-similarity join.

The join finds every text with a window that holds enough of the words of a notice, in
any order and among other words. A window is half as long again as the notice and crosses
line breaks, as notices are often wrapped. The words of all notices are ordered by how
many documents hold them. A text can only reach the threshold if it shares one of the
notice's rarest words (the prefix) and has enough words left behind the first shared one;
only the windows of texts that pass these filters are counted out.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.sources.tables import read_table

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Label, notice, and the words that name the license: without them the rest proves nothing.
# A label may have several notices.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache", "2"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License", "gnu", "general"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License", "mozilla"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc", "nc"),
    ("cc-by-sa", "Licensed under the Creative Commons Attribution-ShareAlike License", "commons", "sharealike"),
    ("cc0", "To the extent possible under law, the author has waived all copyright", "waived"),
)
CONTAINMENT = 0.8
SPREAD = 1.5  # words of a window for each word of the notice

# A word is a run of a-z, 0-9 and bytes of non-ASCII characters, after lower-casing A-Z.
_SEPARATORS = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b >= 128 else 32 for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.lower().translate(_SEPARATORS).split()


class Notice(NamedTuple):
    label: str
    words: tuple[bytes, ...]  # distinct, rarest first
    need: int  # shared words that reach the threshold
    window: int  # words in a row that may hold them
    naming: frozenset[bytes]  # words that the window must hold


class NoticeIndex:
    """The notices by the words of their prefixes."""

    def __init__(self, notices: tuple, frequency: dict[bytes, int], threshold: float):
        vocabulary = {w for _, text, *_ in notices for w in words_of(text.encode())}
        rank = {w: k for k, w in enumerate(sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w)))}
        self.rank = rank
        self.by_prefix: dict[bytes, list[tuple[Notice, int]]] = defaultdict(list)
        for label, text, *naming in notices:
            given = words_of(text.encode())
            words = tuple(sorted(set(given), key=rank.__getitem__))
            need = math.ceil(threshold * len(words) - 1e-9)
            notice = Notice(label, words, need, math.ceil(SPREAD * len(given)),
                            frozenset(w.encode() for w in naming))
            for place, word in enumerate(words[:len(words) - need + 1]):
                self.by_prefix[word].append((notice, place))

    def matches(self, text: bytes) -> Iterator[tuple[str, float]]:
        """Labels and containments of the notices that the text holds."""
        places = [(at, word) for at, word in enumerate(words_of(text)) if word in self.rank]
        words = sorted({word for _, word in places}, key=self.rank.__getitem__)
        seen = set()
        for at, word in enumerate(words):
            for notice, place in self.by_prefix.get(word, ()):
                # The first shared word bounds what both sides can still share.
                if notice in seen or min(len(words) - at, len(notice.words) - place) < notice.need:
                    continue
                seen.add(notice)
                if len(set(words) & set(notice.words)) >= notice.need:
                    shared = most_shared(places, notice)
                    if shared >= notice.need:
                        yield notice.label, shared / len(notice.words)


def most_shared(places: list[tuple[int, bytes]], notice: Notice) -> int:
    """The most different words of the notice that one window with its naming words holds."""
    sought, held, most = set(notice.words), Counter(), 0
    own = [(at, word) for at, word in places if word in sought]
    first = 0
    for at, word in own:
        held[word] += 1
        while own[first][0] <= at - notice.window:
            held[own[first][1]] -= 1
            if not held[own[first][1]]:
                del held[own[first][1]]
            first += 1
        if len(held) > most and notice.naming <= held.keys():
            most = len(held)
    return most


def word_frequency(docs: DataFrame, notices: tuple) -> dict[bytes, int]:
    """In how many documents each word of the notices occurs, over all documents."""
    vocabulary = frozenset(w for _, text, *_ in notices for w in words_of(text.encode()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(vocabulary.intersection(words_of(text.as_py())))
        if counts:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()))], ["word", "n"])

    found = (docs.where("text is not null").select(F.col("text").cast("binary"))
             .mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    return {bytes(r.word): r.n for r in found.collect()}  # as many rows as notices have words


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Start and label of every place where a phrase's words stand in a row."""
    text, places = b" " + b" ".join(words) + b" ", []
    for phrase, label in PHRASES.items():
        sought = f" {phrase} ".encode()
        at, before, word = text.find(sought), 0, 0
        while at >= 0:
            word += text.count(b" ", before, at)  # words since the last place
            places.append((word, label))
            at, before = text.find(sought, at + 1), at
    return places


def licensed(docs: DataFrame, notices: tuple = NOTICES, threshold: float = CONTAINMENT) -> DataFrame:
    """Find phrases and notices in every ``text``.

    Labels are distinct, sorted and joined by commas. ``score`` is 1 where a phrase
    stands, else the largest containment of a notice, else 0. Places are counted in
    words from 0. A null or empty text has no words and no labels. Rows are judged one
    by one, so repeated rows get equal results; columns but ``doc_id`` are ignored.
    """
    index = NoticeIndex(notices, word_frequency(docs, notices), threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rare = frozenset(index.by_prefix)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                text = text.as_py() or b""
                words = words_of(text)
                places = phrase_places(words)
                held = list(index.matches(text)) if not rare.isdisjoint(words) else []
                base = {label for _, label in places}
                rows.append((
                    len(words), len(places), min(places)[0] if places else None,
                    max(places)[0] if places else None, ",".join(sorted(base)),
                    ",".join(sorted(base | {label for label, _ in held})),
                    1.0 if places else max((share for _, share in held), default=0.0)))
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, kinds)]], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [*[pa.int64()] * 4, *[pa.string()] * 2, pa.float64()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
             "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of all documents."""
    return licensed(read_table(spark, tables_dir, "documents"))
