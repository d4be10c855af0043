"""Word hashing for texts, vectorised over whole batches.

Words are the runs of characters other than space and the ASCII control
white space (tab to carriage return), with A-Z lower-cased. A word's hash is
a polynomial over its bytes, read off running sums, so that a batch of texts
costs a few passes over its bytes and no Python loop over words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

_RADIX = 0x9E3779B97F4A7C15
_RADIX_INVERSE = pow(_RADIX, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = _BYTE_CODES[_LOWER]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
CHUNK_BYTES = 1 << 19
_BETWEEN_WORDS = re.compile(r"[\x20\x09-\x0D]")


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the radix and of its inverse, grown to the longest buffer seen."""
    up = _powers(_RADIX, 1)
    down = _powers(_RADIX_INVERSE, 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_RADIX, n), _powers(_RADIX_INVERSE, n)
        return cls.up, cls.down


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordSpans:
    """The words of a group of texts: byte spans, owner text, and hashes of any part of a word."""

    def __init__(self, texts: list[str]):
        parts = [t.encode("utf-8", "replace") for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n", dtype=np.uint8)
        edges = np.flatnonzero(np.diff(~_SPACE[data], prepend=False))
        self.start, self.end = edges[::2], edges[1::2]
        bounds = np.cumsum([0, *(len(p) + 1 for p in parts)])
        self.text_first_word = np.searchsorted(self.start, bounds)
        self.up, self.down = _Tables.of(len(data) + 1)
        sums = np.empty(len(data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_CODES[data] * self.up[:len(data)], out=sums[1:])
        self._sums = sums

    def hashes(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of the bytes [start, end) of each word; whole words by default."""
        start = self.start if start is None else start
        end = self.end if end is None else end
        return mix((self._sums[end] - self._sums[start]) * self.down[start])


def grouped(texts: list[str], most_bytes: int = 1 << 22) -> Iterator[tuple[int, list[str]]]:
    """Consecutive groups of whole texts of about `most_bytes`, each with its first position."""
    first, held, group = 0, 0, []
    for i, text in enumerate(texts):
        group.append(text)
        held += len(text)
        if held >= most_bytes:
            yield first, group
            first, held, group = i + 1, 0, []
    if group:
        yield first, group


def pieces(text: str) -> Iterator[str]:
    """A text in pieces of about CHUNK_BYTES that end between words."""
    start = 0
    while len(text) - start > CHUNK_BYTES and (end := _BETWEEN_WORDS.search(text, start + CHUNK_BYTES)):
        yield text[start:end.start()]
        start = end.end()
    yield text[start:]


def split(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """All texts in pieces, and the position of the text that each piece belongs to."""
    parts = [list(pieces(text)) for text in texts]
    return [piece for some in parts for piece in some], np.repeat(np.arange(len(texts)), [len(some) for some in parts])


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and where each text's words begin and the last one's end.

    Works on pieces of long texts, so that only the hashes are held for a whole text.
    """
    parts, owner = split(texts)
    hashes, count = [np.zeros(0, np.uint64)], np.zeros(len(texts) + 1, np.int64)
    for first, group in grouped(parts, CHUNK_BYTES):
        spans = WordSpans(group)
        hashes.append(spans.hashes())
        np.add.at(count[1:], owner[first:first + len(group)], np.diff(spans.text_first_word))
    return np.concatenate(hashes), np.cumsum(count)
