"""Statistical operators: approximate distinct counts and percentiles,
per-group outliers and an iterative robust baseline.

Distinct counts, percentiles and the baseline reduce readings with mergeable
aggregates (counts, sums, quantile summaries), so
each group is combined map-side and no group's raw values are gathered in
one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.session import materialize

# Rows of one sensor are dealt over this many tasks where they meet its statistics.
SHARES = 64
# Values of one sensor that the baseline keeps in one piece, about.
PIECE = 100_000


def _dealt(rows: DataFrame) -> DataFrame:
    """`rows` with a share number that spreads each key's rows evenly; write them before use."""
    return rows.withColumn("_share", F.pmod(F.monotonically_increasing_id(), F.lit(SHARES)).cast("int"))


def _for_every_share(statistics: DataFrame) -> DataFrame:
    """Small per-key `statistics`, once for each share of the key's rows."""
    return statistics.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))


def finite_values(readings: DataFrame) -> DataFrame:
    """Readings whose value is a finite number (NULL and NaN dropped)."""
    v = F.col("value")
    return readings.where(v.isNotNull() & ~F.isnan(v)
                          & (F.abs(v) != F.lit(float("inf"))))


def approx_active_sensors(readings: DataFrame) -> DataFrame:
    """Per UTC minute, the number of distinct reporting sensors.

    Sketches can miss by more than a tenth in minutes with a handful of
    sensors, so one row per minute and sensor is counted instead; repeats are
    already dropped within each input partition.
    """
    pairs = readings.select(F.date_trunc("minute", "ts").alias("minute"), "serial_number").distinct()
    return pairs.groupBy("minute").agg(F.count("serial_number").cast("double").alias("approx_sensors"))


def approx_value_percentiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per sensor and UTC day: reading count and estimated 50th, 95th and 99th percentile of value.

    Quantile summaries with rank error 1/accuracy are merged map-side.
    """
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], accuracy)
    return (finite_values(readings)
            .groupBy("serial_number", F.to_date("ts").alias("reading_date"))
            .agg(F.count("*").alias("n"), q.alias("_q"))
            .select("serial_number", "reading_date", "n",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def zscore_outliers(readings: DataFrame, limit: float = 3.0, min_count: int = 3) -> DataFrame:
    """Readings more than `limit` sample deviations from their sensor's mean that UTC day.

    Groups with fewer than `min_count` values or zero deviation give nothing.
    The narrow values are written once; each group's count, mean and
    deviation are aggregated from them (combined map-side) and joined back
    on (sensor, day). No group is ever gathered in one task: its rows are
    dealt into shares, and each share meets its own copy of the statistics.
    """
    values = materialize(_dealt(finite_values(readings).select(
        "partition", "offset", "serial_number", "ts", "value", F.to_date("ts").alias("_day"))))
    stats = (values.groupBy("serial_number", "_day")
             .agg(F.count("*").alias("_n"), F.avg("value").alias("_m"),
                  F.stddev_samp("value").alias("_s"))
             .where((F.col("_n") >= min_count) & (F.col("_s") > 0)))
    z = (F.col("value") - F.col("_m")) / F.col("_s")
    return (values.join(_for_every_share(stats), ["serial_number", "_day", "_share"], "inner")
            .where(F.abs(F.col("value") - F.col("_m")) > F.lit(limit) * F.col("_s"))
            .select("partition", "offset", "serial_number", "ts", "value", z.alias("z")))


def value_pieces(readings: DataFrame) -> DataFrame:
    """Each sensor's finite values as arrays: `serial_number`, `piece` (from 0) and `values`.

    A sensor has one piece, or as many as keep each to about PIECE values. The
    sensors to divide are at most one for every PIECE readings, so they are broadcast.
    """
    values = finite_values(readings).select("serial_number", "value")
    busy = (values.groupBy("serial_number").agg(F.count("*").alias("_n")).where(F.col("_n") > PIECE)
            .select("serial_number", F.ceil(F.col("_n") / PIECE).alias("_pieces")))
    piece = F.pmod(F.monotonically_increasing_id(), F.coalesce("_pieces", F.lit(1))).cast("int")
    return (values.join(F.broadcast(busy), "serial_number", "left").select("serial_number", piece.alias("piece"), "value")
            .groupBy("serial_number", "piece").agg(F.collect_list("value").alias("values")))


def robust_baseline(spark: SparkSession, readings: DataFrame, limit: float = 3.0,
                    min_count: int = 3) -> DataFrame:
    """Each sensor's mean and deviation after repeatedly discarding outliers.

    Each round computes, per still-active sensor, mean m and sample deviation
    s of its kept values, and removes every value with |v - m| > limit * s.
    A sensor stops when a round removes nothing, or when it has fewer than
    `min_count` values or s = 0 before a round. A value is kept while it lies
    within every earlier round's bounds, so a round is one scan of the values
    joined to the per-sensor bounds (a short array per sensor); the raw values
    are never rewritten. The values are materialized once in the checkpoint
    folder, packed into arrays, so a round moves little more than 8 bytes a
    value; the per-sensor state is checkpointed each round to keep the plan
    short. When half of the sensors have stopped, only the others' values are
    read on. A busy sensor's values lie in several pieces, and each piece meets
    its own copy of the bounds.
    """
    pieces = materialize(value_pieces(readings))
    state = (pieces.groupBy("serial_number").agg(F.max("piece").alias("last_piece"))
             .select("serial_number", "last_piece",
                     F.array().cast("array<struct<m:double,s:double>>").alias("bounds"),
                     F.lit(0).alias("rounds"), F.lit(True).alias("active"),
                     F.lit(None).cast("double").alias("mean"),
                     F.lit(None).cast("double").alias("sd"),
                     F.lit(None).cast("long").alias("kept")))
    state = state.checkpoint(eager=True)
    within = F.forall("bounds", lambda b: F.abs(F.col("value") - b["m"]) <= F.lit(limit) * b["s"])
    read = left = state.count()
    while left:
        active = state.where("active").select(
            "serial_number", "bounds", F.explode(F.sequence(F.lit(0), "last_piece")).alias("piece"))
        if read >= 2 * left:
            pieces, read = materialize(pieces.join(active, ["serial_number", "piece"], "left_semi")), left
        stats = (pieces.join(active, ["serial_number", "piece"], "inner")
                 .select("serial_number", "bounds", F.explode("values").alias("value")).where(within)
                 .groupBy("serial_number")
                 .agg(F.count("*").alias("n"), F.avg("value").alias("m"),
                      F.stddev_samp("value").alias("s"), F.min("value").alias("lo"),
                      F.max("value").alias("hi")))
        can_round = (F.col("n") >= min_count) & (F.col("s") > 0)
        removes = can_round & (
            (F.abs(F.col("lo") - F.col("m")) > F.lit(limit) * F.col("s"))
            | (F.abs(F.col("hi") - F.col("m")) > F.lit(limit) * F.col("s")))
        stats = stats.select("serial_number", "n", "m", "s", removes.alias("removes"))
        merged = (state.join(stats, "serial_number", "left")
                  .select(
                      "serial_number", "last_piece",
                      F.when(F.col("removes"),
                             F.array_append("bounds", F.struct(F.col("m").alias("m"),
                                                               F.col("s").alias("s"))))
                      .otherwise(F.col("bounds")).alias("bounds"),
                      (F.col("rounds") + F.when(F.col("removes"), 1).otherwise(0)).alias("rounds"),
                      F.coalesce(F.col("removes"), F.lit(False)).alias("active"),
                      F.when(F.col("active"), F.col("m")).otherwise(F.col("mean")).alias("mean"),
                      F.when(F.col("active"), F.col("s")).otherwise(F.col("sd")).alias("sd"),
                      F.when(F.col("active"), F.col("n")).otherwise(F.col("kept")).alias("kept")))
        state = merged.checkpoint(eager=True)
        left = state.where("active").count()
    return state.select("serial_number", F.col("mean").alias("baseline_mean"),
                        F.col("sd").alias("baseline_sd"), F.col("kept").cast("long"),
                        F.col("rounds").cast("int"))
