"""Alarm episodes: runs of consecutive alarm readings per sensor.

An episode is a maximal run of one sensor's consecutive alarm readings in
which each step to the next reading is shorter than the gap limit; a normal
reading or a longer gap ends it. Reporting gaps are the long pauses between
a sensor's consecutive readings.

The narrow input (sensor, time, value) is written once to the checkpoint
folder, because the scan reads it in several branches.

Ordering every reading of a sensor in one window would put a busy sensor's
whole history in one task. Instead the scan runs per (sensor, UTC hour):
one task holds at most one sensor's hour. What crosses an hour boundary
travels through two small per-hour tables: the hour's last reading (for the
first reading of the next non-empty hour) and the start of an episode still
open at the hour's end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.text import is_alarm
from telemetra.schemas import ALARM_THRESHOLD
from telemetra.session import materialize


# Length of the time slices the ordered scans run in.
SCAN_BUCKET = "hour"


def with_previous(rows: DataFrame, key: str, time_col: str, cols: list[str],
                  bucket: str = SCAN_BUCKET) -> DataFrame:
    """Add `prev_<c>` for `time_col` and each of `cols`: the previous row of the same key in time order.

    The ordered scan runs per (key, time bucket). The first row of a bucket
    takes the previous non-empty bucket's last row from a small per-bucket
    table, so a key's whole history never has to sit in one task. Adds the
    bucket start as column `slice`.
    """
    carried = [time_col, *cols]
    rows = rows.withColumn("slice", F.date_trunc(bucket, time_col))
    in_slice = Window.partitionBy(key, "slice").orderBy(time_col)
    for c in carried:
        rows = rows.withColumn(f"prev_{c}", F.lag(c).over(in_slice))
    last = (rows.groupBy(key, "slice")
            .agg(F.max_by(F.struct(*carried), F.col(time_col)).alias("_last")))
    by_slice = Window.partitionBy(key).orderBy("slice")
    before = last.select(key, "slice", F.lag("_last").over(by_slice).alias("_before"))
    rows = (rows.join(before, [key, "slice"], "inner")
            .withColumn("_first", F.col(f"prev_{time_col}").isNull()))
    for c in carried:
        rows = rows.withColumn(f"prev_{c}", F.when(F.col("_first"), F.col(f"_before.{c}"))
                               .otherwise(F.col(f"prev_{c}")))
    return rows.drop("_before", "_first")


def alarm_episodes(readings: DataFrame, gap: str = "5 minutes",
                   threshold: float = ALARM_THRESHOLD, bucket: str = SCAN_BUCKET, with_ended: bool = False) -> DataFrame:
    """One row per episode: serial_number, start_ts, end_ts, readings, max_value.

    `readings` must have one row per (serial_number, ts); rows with a NULL
    value are ignored. NaN values count as alarms and make max_value NaN.
    `with_ended` adds `ended`: whether a normal reading within the gap limit ended it.
    """
    rows = materialize(readings.where(F.col("value").isNotNull())
                       .select("serial_number", "ts", "value",
                               is_alarm("value", threshold).alias("alarm")))
    rows = with_previous(rows, "serial_number", "ts", ["alarm"], bucket)
    in_slice = Window.partitionBy("serial_number", "slice").orderBy("ts")
    by_slice = Window.partitionBy("serial_number").orderBy("slice")
    continues = (F.col("prev_alarm") & (F.col("ts") < F.col("prev_ts") + F.expr(f"INTERVAL {gap}")))
    rows = rows.withColumn("start", F.when(F.col("alarm") & ~F.coalesce(continues, F.lit(False)),
                                           F.col("ts")))
    rows = rows.withColumn("slice_start", F.last("start", ignorenulls=True).over(
        in_slice.rowsBetween(Window.unboundedPreceding, 0)))

    # Start of the episode still open at each bucket's end, carried to the next one.
    ends = (rows.groupBy("serial_number", "slice")
            .agg(F.max_by(F.struct("alarm", "slice_start"), "ts").alias("end")))
    latest_start = F.last("end.slice_start", ignorenulls=True).over(
        by_slice.rowsBetween(Window.unboundedPreceding, 0))
    ends = ends.withColumn("open_start", F.when(F.col("end.alarm"), latest_start))
    carry = ends.select("serial_number", "slice",
                        F.lag("open_start").over(by_slice).alias("carry"))

    alarm_rows = (rows.where("alarm")
                  .join(carry, ["serial_number", "slice"], "inner")
                  .withColumn("episode", F.coalesce("slice_start", "carry")))
    episodes = (alarm_rows.groupBy("serial_number", F.col("episode").alias("start_ts"))
                .agg(F.max("ts").alias("end_ts"), F.count("*").alias("readings"),
                     F.max("value").alias("max_value")))
    if not with_ended:
        return episodes
    ended = rows.where(~F.col("alarm") & continues).select("serial_number", F.col("prev_ts").alias("end_ts"), F.lit(True).alias("ended"))
    return episodes.join(ended, ["serial_number", "end_ts"], "left").select(
        *episodes.columns, F.coalesce("ended", F.lit(False)).alias("ended"))


def reporting_gaps(readings: DataFrame, min_gap_minutes: float = 30.0) -> DataFrame:
    """Periods longer than `min_gap_minutes` between a sensor's consecutive readings.

    One row per gap: the reading before it (`gap_start`), the reading after
    it (`gap_end`) and its length in minutes. Repeated readings count as
    readings; serial numbers compare as exact text.
    """
    rows = with_previous(materialize(readings.select("serial_number", "ts")),
                         "serial_number", "ts", [])
    minutes = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(60_000_000.0)
    return (rows.where(minutes > F.lit(min_gap_minutes))
            .select("serial_number", F.col("prev_ts").alias("gap_start"),
                    F.col("ts").alias("gap_end"), minutes.alias("gap_minutes")))
