"""Mixing sources to target weights by systematic sampling.

Every source gets a share of the words to take, by weight, but never more
than `most_repeats` times what it has; what is cut off is shared again among
the others. Within a source each document is expected to be taken
target / size times. These expectations are summed along the source's
documents, ordered by size, from one random start, and a document is taken
once for each whole number that its stretch of the sum passes. So each source
comes close to its target, no document is taken more often than the rounded-up
rate, and a rerun takes the same documents.

Running sums are built from counts per block (source, size class, salt), so a
source that holds most rows is still ordered in many separate pieces.

A null text has size 0. A null source is a source of its own, ordered last. A
source without words gets target 0 and gives nothing. Rows that repeat are
separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.session import materialize

SALTS = 64
CLASSES_PER_DOUBLING = 8


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float,
                   most_repeats: float) -> DataFrame:
    """Per source (columns `source`, `size`): its size and how many words to take from it.

    Weights repeat along the sources in code-point order. The common rate at
    which no source exceeds its limit is found in one pass over the sources
    ordered by limit per weight.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*(F.lit(float(w)) for w in weights))[place % len(weights)]
    everything = Window.partitionBy()
    weighed = (per_source.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * float(most_repeats))
               .withColumn("wanted", F.sum("source_size").over(everything) * float(total_share))
               .withColumn("all_weight", F.sum("weight").over(everything)))
    before = (Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    left = weighed.select(
        "*", (F.col("wanted") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))).alias("words_left"),
        (F.col("all_weight") - F.coalesce(F.sum("weight").over(before), F.lit(0.0))).alias("weight_left"))
    share = F.col("weight") * F.col("words_left") / F.col("weight_left")
    full = left.withColumn("full", F.col("limit") <= share)
    rate = F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), F.col("source").isNull(),
                                                 "source", F.col("words_left") / F.col("weight_left")))
                 ).over(everything).getField("col4")
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * rate)
    return full.select("source", "source_size", target.alias("target"))


def sampled_copies(rows: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5,
                   most_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """`rows` (with `source`, `size` and an ordering column `tie`) with `source_size`, `target` and `copies`."""
    size_class = F.floor(F.log2(F.col("size") + 1.0) * CLASSES_PER_DOUBLING)
    keyed = (rows.withColumn("size_class", size_class)
             .withColumn("salt", F.pmod(F.xxhash64("tie"), F.lit(SALTS))))
    sizes = materialize(keyed.groupBy("source", "size_class", "salt")
                        .agg(F.count("*").alias("n"), F.sum("size").alias("size")))
    targets = source_targets(sizes, weights, total_share, most_repeats)
    earlier = (Window.partitionBy("source").orderBy("size_class", "salt")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("source", "size_class", "salt",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    blocks = materialize(
        offsets.alias("o").join(targets.alias("t"), F.col("o.source").eqNullSafe(F.col("t.source")))
        .select("o.source", "size_class", "salt", "offset", "source_size", "target"))
    place = F.row_number().over(Window.partitionBy("source", "size_class", "salt").orderBy("size", "tie"))
    ranked = keyed.withColumn("place", place)
    joined = ranked.alias("r").join(
        blocks.alias("b"), F.col("r.source").eqNullSafe(F.col("b.source"))
        & (F.col("r.size_class") == F.col("b.size_class")) & (F.col("r.salt") == F.col("b.salt")))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    start = F.pmod(F.xxhash64(F.lit(seed), F.col("r.source")), F.lit(1 << 20)) / float(1 << 20)
    upto = F.col("offset") + F.col("place")
    copies = F.floor(start + rate * upto) - F.floor(start + rate * (upto - 1))
    return joined.select("r.*", "source_size", "target", copies.alias("copies")).drop("size_class", "salt", "place")


def mixture(docs: DataFrame, **settings) -> DataFrame:
    """Per row of `docs`: doc_id, size, source_size, target and `taken`, the words the mix takes of it."""
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.struct("doc_id", F.xxhash64("text")).alias("tie"))
    return (sampled_copies(materialize(rows), **settings)
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus: rows of `docs` with all their columns, each as often as it is taken."""
    rows = docs.select(F.struct("*").alias("doc"), "source", word_count(F.col("text")).alias("size"),
                       F.struct("doc_id", F.xxhash64("text")).alias("tie"))
    taken = sampled_copies(rows, **settings).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
