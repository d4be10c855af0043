"""Per-sensor statistics over event-time windows, and fleet-wide reading counts.

Every aggregate here is a hash aggregate that Spark splits into a map-side
partial step and a final step around one shuffle on the grouping key. The
grouping key always includes the window, so one busy sensor spreads over as
many groups as it has windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.text import time_bucket
from telemetra.schemas import MEASURES, SUMMARY_COLUMNS
from telemetra.session import materialize


def _stat_aggregates() -> list:
    aggs = []
    for stat, fn in (("max", F.max), ("min", F.min), ("sum", F.sum),
                     ("avg", F.avg), ("stddev", F.stddev_samp)):
        for m in MEASURES:
            aggs.append(fn(m).alias(f"{stat}_{m}"))
    return aggs


def summary_projection(grouped: DataFrame, bucket_col: str = "window_start") -> DataFrame:
    """Flatten aggregated groups into the summary layout.

    `time_bucket` is the window start as `yyyyMMddHHmm`; `mean_*` repeats
    `avg_*`; the row count is an int.
    """
    cols = {
        "serial_number": F.col("serial_number"),
        "time_bucket": time_bucket(bucket_col),
        "row_count": F.col("row_count").cast("int"),
    }
    for m in MEASURES:
        for stat in ("max", "min", "sum", "avg", "stddev"):
            cols[f"{stat}_{m}"] = F.col(f"{stat}_{m}").cast("double")
        cols[f"mean_{m}"] = F.col(f"avg_{m}").cast("double")
    return grouped.select(*[cols[c].alias(c) for c in SUMMARY_COLUMNS])


def window_summary(readings: DataFrame, duration: str = "1 minute",
                   watermark: str | None = None) -> DataFrame:
    """Statistics of depth and value per sensor and tumbling event-time window.

    Windows are [start, start + duration) on the reading's `ts`; empty windows
    give no row. For each measure over its non-NULL values: max, min, sum,
    avg (also stored as mean) and sample standard deviation (NULL with fewer
    than two values). NaN is a value: it is the max and makes sum, avg and
    deviation NaN. `row_count` counts readings, including those with NULL
    measures. Works on batch and streaming input; `watermark` bounds the
    state of a streaming aggregation.
    """
    if watermark:
        readings = readings.withWatermark("ts", watermark)
    grouped = (readings
               .groupBy(F.window("ts", duration).alias("window"), "serial_number")
               .agg(*_stat_aggregates(), F.count("ts").alias("row_count")))
    return summary_projection(grouped.withColumn("window_start", F.col("window.start")))


def summary_parts(readings: DataFrame) -> DataFrame:
    """Per sensor and minute, statistics that `continued_summary` can add later readings to.

    Columns: serial_number, ts (the minute's start), row_count, and for each
    measure its statistics and the count of its values.
    """
    return (readings.groupBy("serial_number", F.date_trunc("minute", "ts").alias("ts"))
            .agg(*_stat_aggregates(), *(F.count(m).alias(f"count_{m}") for m in MEASURES), F.count("*").alias("row_count")))


def continued_summary(readings: DataFrame, parts: DataFrame) -> DataFrame:
    """Per-minute statistics over `readings` and the earlier ones that `parts` sums up.

    Equals `window_summary` over all of them. `parts` holds one row per sensor and
    minute, made by `summary_parts`. Both may be streams; then the aggregation
    starts from the state that `parts` describes. Deviations are merged from counts,
    means and squared deviations, which stays exact where sums of squares would not.
    """
    earlier = [c for c in parts.columns if c not in ("serial_number", "ts")]
    rows = (readings.select("serial_number", "ts", *MEASURES, F.lit(1).alias("read"))
            .unionByName(parts.select("serial_number", "ts", *(F.col(c).alias(f"old_{c}") for c in earlier)), allowMissingColumns=True))
    both = (rows.groupBy(F.window("ts", "1 minute").alias("window"), "serial_number")
            .agg(*_stat_aggregates(), *(F.count(m).alias(f"count_{m}") for m in MEASURES), F.count("read").alias("row_count"),
                 *(F.max(f"old_{c}").alias(f"old_{c}") for c in earlier)))
    merged = {"row_count": F.col("row_count") + F.coalesce("old_row_count", F.lit(0))}
    for m in MEASURES:
        new, old = F.col(f"count_{m}"), F.coalesce(f"old_count_{m}", F.lit(0))
        total = F.coalesce(f"sum_{m}", F.lit(0.0)) + F.coalesce(f"old_sum_{m}", F.lit(0.0))
        squares = F.lit(0.0)
        for count, deviation in ((new, f"stddev_{m}"), (old, f"old_stddev_{m}")):
            squares += F.when(count > 1, F.col(deviation) * F.col(deviation) * (count - 1)).otherwise(0.0)
        apart = F.when((new > 0) & (old > 0), F.col(f"avg_{m}") - F.col(f"old_avg_{m}")).otherwise(0.0)
        count = new + old
        merged |= {
            f"max_{m}": F.greatest(f"max_{m}", f"old_max_{m}"), f"min_{m}": F.least(f"min_{m}", f"old_min_{m}"),
            f"sum_{m}": F.when(count > 0, total), f"avg_{m}": F.when(count > 0, total / count),
            f"stddev_{m}": F.when(count > 1, F.sqrt((squares + apart * apart * new * old / count) / (count - 1))),
        }
    return summary_projection(both.select("serial_number", F.col("window.start").alias("window_start"),
                                          *(column.alias(name) for name, column in merged.items())))


def sliding_summary(readings: DataFrame, length: str = "60 minutes",
                    slide: str = "10 minutes") -> DataFrame:
    """Per-sensor reading count, average and maximum value on sliding windows.

    A reading lies in length/slide windows; each window is
    [start, start + length) with starts on whole multiples of `slide`.
    """
    return (readings
            .groupBy("serial_number", F.window("ts", length, slide).alias("window"))
            .agg(F.count("ts").alias("readings"),
                 F.avg("value").alias("avg_value"),
                 F.max("value").alias("max_value"))
            .select("serial_number", F.col("window.start").alias("window_start"),
                    "readings", "avg_value", "max_value"))


def trailing_mean(df: DataFrame, time_col: str, value_col: str, n: int,
                  out_col: str) -> DataFrame:
    """Mean of `value_col` over each row and up to n-1 preceding rows in time order.

    The scan runs per UTC day, so no single task sees the whole table. Rows
    near the start of a day take their missing predecessors from a carry: the
    last n-1 values before that day, built from each day's last n-1 values.
    Only that per-day carry (one short array per non-empty day) is ordered
    globally.
    """
    k = n - 1
    day = F.date_trunc("day", F.col(time_col))
    rows = df.withColumn("_day", day)
    within = Window.partitionBy("_day").orderBy(time_col)
    rows = rows.withColumn("_own", F.collect_list(F.col(value_col).cast("double"))
                           .over(within.rowsBetween(-k, 0)))
    if k == 0:
        carried = rows.withColumn("_carry", F.array().cast("array<double>"))
    else:
        tails = (rows.groupBy("_day")
                 .agg(F.sort_array(F.collect_list(
                     F.struct(F.col(time_col), F.col(value_col).cast("double").alias("v"))))
                     .alias("_vals"))
                 .select("_day", F.expr(
                     f"transform(slice(_vals, greatest(size(_vals) - {k - 1}, 1), {k}), x -> x.v)")
                     .alias("_tail")))
        days = Window.orderBy("_day").rowsBetween(-k, -1)
        carry = (tails
                 .withColumn("_before", F.flatten(F.collect_list("_tail").over(days)))
                 .select("_day", F.expr(
                     f"slice(_before, greatest(size(_before) - {k - 1}, 1), {k})")
                     .alias("_carry")))
        carried = rows.join(carry, "_day", "left")
    window_vals = F.expr(
        f"slice(concat(coalesce(_carry, array()), _own), "
        f"greatest(size(coalesce(_carry, array())) + size(_own) - {k}, 1), {n})")
    mean = F.aggregate(window_vals, F.lit(0.0), lambda acc, x: acc + x) / F.size(window_vals)
    return carried.withColumn(out_col, mean).drop("_day", "_own", "_carry")


def reading_counts(readings: DataFrame, duration: str = "1 minute", n: int = 5) -> DataFrame:
    """Readings per non-empty window over all sensors, and their moving average.

    `count_ma` is the mean count over the window and the up to n-1 preceding
    non-empty windows. `pk` is always 0: the fleet-wide series. The counts
    (one row per window) are written once, since the moving average reads
    them in several branches.
    """
    counts = materialize(readings.groupBy(F.window("ts", duration).start.alias("ts"))
                         .agg(F.count("ts").alias("count")))
    return counts_with_average(counts, n)


def counts_with_average(counts: DataFrame, n: int = 5) -> DataFrame:
    """Add `pk` and `count_ma` to a table of (ts, count)."""
    averaged = trailing_mean(counts, "ts", "count", n, "count_ma")
    return averaged.select(F.lit(0).alias("pk"), "ts", F.col("count").cast("long"), "count_ma")
