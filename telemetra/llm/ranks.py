"""Positions of rows within sorted groups, without ever sorting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemetra.llm.stored import stored


def ranked(rows: DataFrame, key: str, order: Sequence[Column]) -> DataFrame:
    """`rows` with `pos`, their position from 0 within their `key` by `order`, and `count`, the key's rows.

    The table is range-partitioned and sorted once, so a key with a large share
    of all rows spreads over many tasks. What remains is a table with one row
    for each key and partition, which tells how many rows precede. Keys must
    not be null.
    """
    order = [F.col(key), *order]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("at", 33).alias("part")
    earlier = Window.partitionBy(key).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(key, part).agg(F.min("at").alias("first"), F.count("*").alias("n"))
             .select(key, "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                     F.sum("n").over(Window.partitionBy(key)).alias("count")))
    return (placed.withColumn("part", F.shiftright("at", 33)).join(stored(parts, "rank-shifts"), [key, "part"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("part", "at", "shift"))
