"""Token ids of texts by way of their distinct units.

A unit is a stretch of text that a tokenizer never joins with its neighbours,
such as a word with the space before it. Corpora repeat units a great deal, so
each distinct one is encoded once per Python worker and texts are then put
together from the remembered ids with array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import chain

import numpy as np

MOST_UNITS = 250_000


class _Codes(dict):
    """Numbers units in the order in which they are first looked up."""

    def __missing__(self, unit: str) -> int:
        self[unit] = code = len(self)
        self.new.append(unit)
        return code


class UnitMemo:
    """Remembers the ids of up to about MOST_UNITS units, then forgets all but those looked up most.

    Most distinct units of a corpus occur once, so a small memory serves nearly as well as
    one of everything, and workers hold it for as long as they live.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]]):
        self._encode = encode
        self._codes = _Codes()
        self._codes.new = []
        self._ids = np.zeros(0, np.int32)
        self._length = np.zeros(0, np.int64)
        self._first = np.zeros(0, np.int64)
        self._used = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Keep the units that were looked up more than once, at most half of MOST_UNITS."""
        kept = np.argsort(-self._used, kind="stable")[:MOST_UNITS // 2]
        kept = np.sort(kept[self._used[kept] > 1])
        units, new = list(self._codes), _Codes()
        new.new = []
        new.update((units[code], i) for i, code in enumerate(kept.tolist()))
        self._codes, self._used = new, self._used[kept] // 2
        self._ids, self._length = self._flat(kept), self._length[kept]
        self._first = np.cumsum(self._length) - self._length

    def _flat(self, codes: np.ndarray) -> np.ndarray:
        """The ids of the units, one after another."""
        length = self._length[codes]
        ends = np.cumsum(length)
        return self._ids[np.arange(length.sum()) + np.repeat(self._first[codes] - ends + length, length)]

    def ids(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The ids of each text, given as its units."""
        if len(self._codes) > MOST_UNITS:
            self._forget()
        count = np.fromiter(map(len, texts), np.int64, len(texts))
        codes = np.fromiter(map(self._codes.__getitem__, chain.from_iterable(texts)), np.int64, int(count.sum()))
        if self._codes.new:
            self._learn(self._codes.new)
            self._codes.new = []
        self._used += np.bincount(codes, minlength=len(self._used))
        ends = np.concatenate([[0], np.cumsum(self._length[codes])])
        return np.split(self._flat(codes), ends[np.cumsum(count)][:-1]) if texts else []

    def _learn(self, units: list[str]) -> None:
        found = self._encode(units)
        length = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(length.sum()))
        self._first = np.concatenate([self._first, len(self._ids) + np.cumsum(length) - length])
        self._length = np.concatenate([self._length, length])
        self._used = np.concatenate([self._used, np.zeros(len(length), np.int64)])
        self._ids = np.concatenate([self._ids, flat])
