"""A compact set of row keys, for picking rows of large texts without sending the texts through a shuffle.

A Bloom filter in parts, each packed by one task: 2 bytes a key. Chosen keys are always
found; of the others one in about two hundred is taken for a chosen one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.words import mix

PART_BITS = 20  # a part has 2 ** PART_BITS slots
PART_KEYS = 1 << (PART_BITS - 4)


def _slots(keys: np.ndarray) -> Iterator[np.ndarray]:
    """Three slots of each key within its part."""
    spread = mix(keys.view(np.uint64))
    for i in range(3):
        yield ((spread >> np.uint64(i * PART_BITS)) & np.uint64((1 << PART_BITS) - 1)).astype(np.int64)


class KeyFilter:
    """Tells which keys (longs) were chosen."""

    def __init__(self, parts: int, packed: Iterable[tuple[int, bytes]]):
        self._bits = np.zeros((parts, (1 << PART_BITS) // 8), np.uint8)
        for part, bits in packed:
            self._bits[part] = np.frombuffer(bits, np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        part, found = keys % len(self._bits), np.ones(len(keys), bool)
        for slot in _slots(keys):
            found &= (self._bits[part, slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
        return found


def key_filter(chosen: DataFrame) -> KeyFilter:
    """The filter of the column `key` (long) of `chosen`, a stored table."""
    parts = chosen.count() // PART_KEYS + 1

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << PART_BITS, np.uint8)
        for slot in _slots(rows["key"].to_numpy(np.int64)):
            bits[slot] = 1
        return pd.DataFrame({"part": rows["part"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    packed = chosen.select("key", F.pmod("key", F.lit(parts)).cast("int").alias("part")).groupBy("part")
    return KeyFilter(parts, packed.applyInPandas(pack, "part int, bits binary").toLocalIterator())
