"""Token ids of whole texts, with repeated words encoded once per worker."""

from __future__ import annotations

import functools
import os
import re
from array import array

from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"

# Punctuation at the end of a word is a word of its own to the tokenizer.
_ENDING = re.compile(r"(?<=[a-zA-Z])[.,!?;:|*#$%&]+\Z")


class _Words:
    """Ids of words that follow ``lead``, as little-endian 32-bit bytes.

    Holds about ``most`` words, then starts afresh: it saves time, not results.
    """

    def __init__(self, encode, lead: str, most: int):
        self.encode, self.lead, self.most = encode, lead, most
        self.ids: dict[str, bytes] = {}
        self.line_break = encode("\n")
        self.endings = functools.lru_cache(1000)(encode)

    def learn(self, words: set[str]) -> bool:
        """Make sure that all ``words`` are held; False if one isn't a plain word."""
        unknown = words.difference(self.ids)
        if any(not w or w[0].isspace() or w[-1].isspace() for w in unknown):
            return False
        if len(self.ids) > self.most:
            self.ids.clear()
            unknown = words
        rest = []
        for word in unknown:
            ending = _ENDING.search(word)
            stem = self.ids.get(word[:ending.start()]) if ending else None
            if stem:
                self.ids[word] = stem + self.endings(ending[0])
            else:
                rest.append(word)
        if rest:
            # A line break between words is a token of its own, so one call does for all.
            ids = array("I", self.encode("\n".join([self.lead + w for w in rest])))
            end = array("I", self.line_break)[0]
            at = 0
            for word in rest:
                to = ids.index(end, at) if word is not rest[-1] else len(ids)
                self.ids[word] = ids[at:to].tobytes()
                at = to + 1
        return True


class TextEncoder:
    """Encodes texts with a byte-level BPE file of the ``tokenizers`` library.

    ``encode`` gives the ids that the library gives for the whole text without
    special tokens, as little-endian unsigned 32-bit integers; null counts as empty.

    The tokenizer splits a text into words before it merges bytes, and a single space
    or line break between two visible characters always ends a word. So a text can be
    put together from words that have been encoded before; texts with wider white
    space are encoded as they are.
    """

    def __init__(self, path: str, most_words: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._first = _Words(self._whole, "", most_words // 4)
        self._rest = _Words(self._whole, " ", most_words)

    def _whole(self, text: str) -> bytes:
        encoded, = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return array("I", encoded.ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        body = text.rstrip(" \n")
        lines = [line.split(" ") for line in body.split("\n")]
        firsts = [line.pop(0) for line in lines]
        if not (self._first.learn(set(firsts)) and self._rest.learn(set().union(*lines))):
            return self._whole(text)
        ids = self._first.line_break.join([
            self._first.ids[first] + b"".join(map(self._rest.ids.__getitem__, rest))
            for first, rest in zip(firsts, lines)])
        return ids + self._whole(text[len(body):]) if len(body) < len(text) else ids


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE)
