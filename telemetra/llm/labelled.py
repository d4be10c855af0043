"""Folds and bounded training samples of labelled documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of `folds` folds, by the CRC-32 of its id as text (null: empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds == fold


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: tuple[int, int],
                    most_rows: int, longest: int, rare: bool = False) -> pd.DataFrame:
    """Texts and labels to learn from, brought to Spark's driver: columns `text`, `label`.

    Takes at most `most_rows` labelled documents outside the held-out fold,
    chosen by a hash of their id, and only texts of at most `longest`
    characters, so its size is bounded by the product of the two. With `rare`, rows
    labelled 1 come first and fill up to half of it. Documents
    without a label, a null label or a null id are not used.
    """
    known = (labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
             .where(~in_fold(F.col("doc_id"), *held_out)).distinct())
    order = [F.xxhash64("doc_id"), F.col("label")]
    chosen = known.orderBy(*order).limit(most_rows)
    if rare:
        chosen = (known.where("label = 1").orderBy(*order).limit(most_rows // 2)
                  .unionByName(known.where("label != 1").orderBy(*order).limit(most_rows - most_rows // 2)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text", "label")
    return rows.limit(most_rows).select("text", "label").toPandas()


def positive_share(labels: DataFrame, label: str, held_out: tuple[int, int]) -> float:
    """Share of rows labelled 1 among all labelled ones outside the held-out fold."""
    found = labels.where(~in_fold(F.col("doc_id"), *held_out)).agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    return found or 0.0
