"""Short codes for vectors: each of PARTS equal parts becomes the index of its nearest codebook entry.

Components become integers, floor(SCALE * x), so that results don't depend on
the order of additions. The distinct parts of all vectors, with their counts, are kept in
lexicographic order. Read in that order they are the leaves of a trie, depth
first: parts that begin alike share the nodes of their common prefix. A node holds its
distance so far to every codebook entry, which is its parent's plus one
component's share, so common prefixes are measured once. At the leaves the
nearest entry is taken, and counted sums give the codebook of the next round.

Dropped are vectors that are null or hold null, NaN or infinite components.
Components beyond LARGEST count as LARGEST, which keeps all sums within 64 bits. Shorter
vectors count as ending in zeros, and so do all vectors up to a multiple of
PARTS components. With fewer vectors than entries the codebooks are smaller. Of equally
near entries the first counts. Repeated rows each count. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm.stored import stored

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LARGEST = 1 << 24


def usable(vector: str) -> Column:
    """Whether a vector has only finite components."""
    return F.col(vector).isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vector: str) -> Column:
    """The components as integers, floor(SCALE * x)."""
    return F.transform(vector, lambda x: F.floor(
        F.greatest(F.least(x.cast("double") * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest codebook entry and the squared distance to it, for distinct sorted parts.

    Goes down the parts' trie one depth at a time; `node` tells each part's node at
    the depth reached.
    """
    node, known = np.zeros(len(parts), np.int64), np.zeros((1, len(codebook)), np.int64)
    begins = np.zeros(len(parts), bool)
    begins[:1] = True
    for values, entries in zip(parts.T, codebook.T, strict=True):
        begins[1:] |= values[1:] != values[:-1]
        first = np.flatnonzero(begins)
        known = known[node[first]] + (values[first, None] - entries) ** 2
        node = np.cumsum(begins) - 1
    best = known.argmin(1)
    return best[node], known[np.arange(len(known)), best][node]


def _distinct_parts(vectors: DataFrame, width: int) -> DataFrame:
    """Distinct parts with their position and count, in lexicographic order over all files."""
    parts = F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda i: F.slice("whole", i * width + 1, F.lit(width)))
    counted = vectors.select(F.posexplode(parts).alias("part", "whole")).groupBy("part", "whole").agg(F.count("*").alias("n"))
    return stored(counted.repartitionByRange("part", "whole").sortWithinPartitions("part", "whole"), "vector-parts")


def _next_codebooks(parts: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the mean of the parts nearest to it, rounded down; unused ones stay."""
    def totals(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
        for batch in batches:
            for part, rows in batch.groupby("part"):
                values, n = np.stack(rows["whole"]).astype(np.int64), rows["n"].to_numpy()
                best, _ = nearest_entries(values, codebooks[part])
                np.add.at(sums[part], best, np.column_stack([values, np.ones_like(n)]) * n[:, None])
        part, entry, at = np.nonzero(sums)
        yield pd.DataFrame({"part": part, "entry": entry, "at": at, "total": sums[part, entry, at]})

    # At most one row for each component of the codebooks reaches Spark's driver.
    found = parts.mapInPandas(totals, "part int, entry int, at int, total long").groupBy("part", "entry", "at").agg(F.sum("total").alias("total"))
    sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), np.int64)
    for row in found.collect():
        sums[row.part, row.entry, row.at] = row.total
    counts = sums[..., -1:]
    return np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks)


def learn_codebooks(vectors: DataFrame, width: int) -> np.ndarray:
    """Codebooks (part, entry, component) for rows (`id`, `whole`), started from the smallest ids."""
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "whole").limit(ENTRIES).collect()
    codebooks = np.array([r.whole for r in first], np.int64).reshape(len(first), PARTS, width).transpose(1, 0, 2)
    parts = _distinct_parts(vectors, width)
    for _ in range(ROUNDS):
        codebooks = _next_codebooks(parts, codebooks)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place, joined by commas."""
    return sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """`vectors` (`id`, `label`, `whole`) with `code`, two hexadecimal digits for each part, and `error`, the squared distance."""
    others = [f for f in vectors.schema.fields if f.name != "whole"]
    width = codebooks.shape[2]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array(batch["whole"].tolist(), np.int64).reshape(len(batch), PARTS, width)
            codes, error = np.zeros((len(batch), PARTS), np.uint8), np.zeros(len(batch), np.int64)
            for part in range(PARTS):
                distinct, which = np.unique(values[:, part], axis=0, return_inverse=True)
                best, distance = nearest_entries(distinct, codebooks[part])
                codes[:, part], error = best[which.ravel()], error + distance[which.ravel()]
            yield batch.drop(columns="whole").assign(code=[row.tobytes().hex() for row in codes], error=error)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in others)
    return vectors.mapInPandas(encode, f"{schema}, code string, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Per usable row of `vectors` (vec_id, embedding, label): vec_id, code, error, label_error, codebooks_sha256.

    `label_error` is the error summed over all rows with the same label; null
    labels count as one.
    """
    kept = vectors.where(usable("embedding")).select(
        F.col("vec_id").alias("id"), F.col("label").cast("long").alias("label"), whole_numbers("embedding").alias("whole"))
    kept = stored(kept, "whole-vectors")
    longest = kept.agg(F.max(F.size("whole"))).first()[0]
    width = max(1, -(-(longest or 0) // PARTS))
    kept = kept.withColumn("whole", F.concat("whole", F.array_repeat(F.lit(0), F.lit(PARTS * width) - F.size("whole"))))
    codebooks = learn_codebooks(kept, width) if longest is not None else np.zeros((PARTS, 0, width), np.int64)
    coded = stored(encode_vectors(kept, codebooks), "vector-codes")
    by_label = stored(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "same")
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("same")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")))
