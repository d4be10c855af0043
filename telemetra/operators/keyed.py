"""Keyed-table semantics as DataFrame operators.

A keyed table holds one row per key: the row written last. Here that rule is
explicit ("last write wins"), together with upserts, time-based expiry and
newest-first listings.

`latest_per_key` is an aggregation (`max_by` over a struct), not a window:
Spark combines it map-side before the shuffle, so a key that holds a large
share of all rows still sends one partial row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Keep, per key, the whole row that is greatest in `order_by` order.

    NULLs of the winning row stay NULL; nothing is filled from older rows.
    Output columns keep the input's order. With `columns`, only these are returned, and
    no others go through the shuffle.
    """
    keys, columns = list(keys), list(columns or df.columns)
    others = [c for c in columns if c not in keys]
    if not others:
        return df.select(*keys).distinct().select(*columns)
    order = F.struct(*[F.col(c) for c in order_by])
    row = F.struct(*[F.col(c) for c in others])
    picked = df.groupBy(*keys).agg(F.max_by(row, order).alias("_row"))
    return picked.select(*keys, "_row.*").select(*columns)


def upsert(current: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace rows of `current` whose key is in `changes`, add new keys, keep the rest.

    `changes` must hold one row per key. Applying the same changes twice gives
    the same table.
    """
    kept = current.join(changes.select(*keys), list(keys), "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def retain(df: DataFrame, as_of: str | Column, ttl_seconds: int,
           time_col: str = "written_at") -> DataFrame:
    """Rows whose `time_col` is later than `as_of` minus the lifetime."""
    cutoff = (F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of)
    return df.where(F.col(time_col) > cutoff - F.make_dt_interval(secs=F.lit(ttl_seconds)))


def newest_first(df: DataFrame, keys: Sequence[str], time_col: str,
                 n: int | None = None, position_col: str = "position") -> DataFrame:
    """Number each key's rows from the newest (`position` 1); keep the first `n`.

    With `n`, Spark trims each key to its top rows before the shuffle
    (window group limit), so a large key costs at most `n` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(time_col).desc())
    ranked = df.withColumn(position_col, F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col(position_col) <= n)
    return ranked


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None,
            show: bool = True) -> DataFrame:
    """The first `n` rows, repeatably when `order_by` is given; prints the schema.

    An ordered limit runs as a top-n per partition and a final merge of at
    most n rows per partition.
    """
    if show:
        df.printSchema()
    ordered = df.orderBy(*order_by) if order_by else df
    return ordered.limit(n)
