"""Fleet and data-quality reports over readings and messages.

All of them are grouped aggregates. Where a report needs several levels
(distinct minutes per day, distinct spellings per sensor) it aggregates in
steps, each with a map-side partial aggregate, instead of one distinct
count; joins with metadata come after aggregation, so only one row per
sensor and group crosses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telemetra.functions.text import is_alarm, to_millis
from telemetra.schemas import ALARM_THRESHOLD, ARRIVAL_ORDER
from telemetra.session import materialize

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _seconds_between(later: str, earlier: str):
    return (F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / F.lit(1_000_000.0)


def top_sensors_by_readings(readings: DataFrame, n: int = 20) -> DataFrame:
    """The n sensors with the most readings (ties by serial number), with their share of all readings.

    The per-sensor counts (one row per sensor) are written once; the top
    rows and the grand total (a scalar subquery) both read them.
    """
    counts = materialize(readings.groupBy("serial_number").agg(F.count("*").alias("readings")))
    total = counts.agg(F.sum("readings")).scalar()
    top = counts.orderBy(F.col("readings").desc(), F.col("serial_number").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("readings").desc(), F.col("serial_number").asc()))
    return top.select(rank.cast("int").alias("rank"), "serial_number", "readings",
                      (F.col("readings") / total).cast("double").alias("share"))


def top_alarm_sensors_daily(readings: DataFrame, n: int = 10,
                            threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Per UTC day, the n sensors with the most alarm readings (ties by serial number)."""
    daily = (readings.where(is_alarm("value", threshold))
             .groupBy(F.to_date("ts").alias("alarm_date"), "serial_number")
             .agg(F.count("*").alias("alarms")))
    w = Window.partitionBy("alarm_date").orderBy(F.col("alarms").desc(), F.col("serial_number").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("alarm_date", F.col("rank").cast("int"), "serial_number", "alarms")


def active_sensors_hourly(readings: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Per UTC hour: distinct sensors, readings, and distinct sensors with an alarm."""
    per_sensor = (readings
                  .groupBy(F.date_trunc("hour", "ts").alias("hour"), "serial_number")
                  .agg(F.count("*").alias("n"),
                       F.max(is_alarm("value", threshold).cast("int")).alias("alarmed")))
    return per_sensor.groupBy("hour").agg(
        F.count("*").alias("sensors"), F.sum("n").alias("readings"),
        F.sum("alarmed").cast("long").alias("alarm_sensors"))


def edge_hourly_traffic(readings: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Per gateway (exact text) and UTC hour: readings, distinct sensors, alarm readings."""
    per_sensor = (readings
                  .groupBy("edge_id", F.date_trunc("hour", "ts").alias("hour"), "serial_number")
                  .agg(F.count("*").alias("n"),
                       F.sum(is_alarm("value", threshold).cast("long")).alias("a")))
    return per_sensor.groupBy("edge_id", "hour").agg(
        F.sum("n").alias("readings"), F.count("*").alias("sensors"), F.sum("a").alias("alarms"))


def sensor_active_minutes(readings: DataFrame) -> DataFrame:
    """Per sensor and UTC day: minutes with a reading, readings, first and last ts."""
    per_minute = (readings
                  .groupBy("serial_number", F.date_trunc("minute", "ts").alias("minute"))
                  .agg(F.count("*").alias("n"), F.min("ts").alias("first_ts"),
                       F.max("ts").alias("last_ts")))
    return (per_minute.groupBy("serial_number", F.to_date("minute").alias("reading_date"))
            .agg(F.count("*").alias("active_minutes"), F.sum("n").alias("readings"),
                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")))


def late_arrival_report(readings: DataFrame, late_seconds: float = 60.0) -> DataFrame:
    """Per UTC day of arrival: readings, readings later than `late_seconds`, greatest lateness."""
    lateness = _seconds_between("timestamp", "ts")
    return (readings.select(F.to_date("timestamp").alias("arrival_date"), lateness.alias("lat"))
            .groupBy("arrival_date")
            .agg(F.count("*").alias("readings"),
                 F.sum((F.col("lat") > late_seconds).cast("long")).alias("late"),
                 F.max("lat").alias("max_lateness_s")))


def clock_skew_sensors(readings: DataFrame, ahead_seconds: float = 5.0) -> DataFrame:
    """Sensors with a reading whose ts is ahead of the broker time by more than `ahead_seconds`."""
    ahead = _seconds_between("ts", "timestamp")
    return (readings.select("serial_number", ahead.alias("ahead"))
            .groupBy("serial_number")
            .agg(F.sum((F.col("ahead") > ahead_seconds).cast("long")).alias("readings_ahead"),
                 F.max("ahead").alias("max_ahead_s"), F.count("*").alias("readings"))
            .where(F.col("readings_ahead") > 0))


def duplicate_messages(decoded: DataFrame) -> DataFrame:
    """Message texts that occur in two or more messages, with their first and last arrival."""
    return (decoded.groupBy(F.col("value").alias("text"))
            .agg(F.count("*").alias("copies"), F.min("timestamp").alias("first_arrival"),
                 F.max("timestamp").alias("last_arrival"))
            .where(F.col("copies") >= 2))


def corrected_readings(readings: DataFrame) -> DataFrame:
    """Readings of one sensor and millisecond sent with two or more distinct measure pairs.

    NULL equals NULL and NaN equals NaN. `kept_*` are the measures of the
    last-arriving message, which the history table keeps.
    """
    arrival = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    versions = (readings.select("serial_number", to_millis("ts").alias("ts"), "depth", "value",
                                arrival.alias("arrival"))
                .groupBy("serial_number", "ts", "depth", "value")
                .agg(F.max("arrival").alias("arrival")))
    return (versions.groupBy("serial_number", "ts")
            .agg(F.count("*").alias("versions"),
                 F.max_by(F.struct("depth", "value"), "arrival").alias("kept"))
            .where(F.col("versions") >= 2)
            .select("serial_number", "ts", "versions",
                    F.col("kept.depth").alias("kept_depth"), F.col("kept.value").alias("kept_value")))


def reject_rate_by_hour(parsed: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: messages, rejects, accepted readings with a NULL measure, reject share."""
    serial = F.col("serial_number")
    ok = F.col("ts").isNotNull() & serial.isNotNull() & (serial != F.lit(""))
    bad_measure = ok & (F.col("depth").isNull() | F.col("value").isNull())
    counts = (parsed.groupBy(F.date_trunc("hour", "timestamp").alias("hour"))
              .agg(F.count("*").alias("messages"),
                   F.sum((~ok).cast("long")).alias("rejects"),
                   F.sum(bad_measure.cast("long")).alias("bad_measure")))
    return counts.withColumn("reject_ratio", F.col("rejects") / F.col("messages"))


def serial_case_variants(readings: DataFrame) -> DataFrame:
    """Serial numbers that arrive in more than one letter case (ASCII folding only)."""
    folded = F.translate("serial_number", ASCII_UPPER, ASCII_LOWER)
    spellings = (readings.groupBy(folded.alias("serial_folded"), "serial_number")
                 .agg(F.count("*").alias("n")))
    return (spellings.groupBy("serial_folded")
            .agg(F.count("*").alias("spellings"), F.sum("n").alias("readings"),
                 F.sum(F.when(F.col("serial_number") != F.col("serial_folded"), F.col("n"))
                       .otherwise(F.lit(0))).alias("minority_readings"))
            .where(F.col("spellings") >= 2))


def sensor_reading_span(readings: DataFrame) -> DataFrame:
    """Per sensor: readings, first and last ts."""
    return readings.groupBy("serial_number").agg(
        F.count("*").alias("readings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def unknown_sensors(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Serial numbers with readings but no metadata row of exactly the same text."""
    return sensor_reading_span(readings).join(meta.select("serial_number"), "serial_number", "left_anti")


def retired_sensor_readings(readings: DataFrame, meta: DataFrame) -> DataFrame:
    """Sensors marked retired that still send readings."""
    retired = meta.where(F.col("retired") == F.lit(True)).select("serial_number", "main_date")
    return (sensor_reading_span(readings).join(retired, "serial_number", "inner")
            .select("serial_number", "readings", "first_ts", "last_ts", "main_date"))


def silent_sensors(readings: DataFrame, meta: DataFrame, as_of: str,
                   window_hours: int = 24) -> DataFrame:
    """Described, non-retired sensors with no reading in [as_of - window, as_of).

    One aggregation per sensor gives both its last reading and whether it
    reported in the window; the metadata is then joined to that.
    """
    end = F.lit(as_of).cast("timestamp")
    start = end - F.make_dt_interval(hours=F.lit(window_hours))
    in_window = (F.col("ts") >= start) & (F.col("ts") < end)
    per_sensor = readings.groupBy("serial_number").agg(
        F.max("ts").alias("last_ts"), F.max(in_window.cast("int")).alias("_recent"))
    candidates = meta.where(~F.coalesce(F.col("retired"), F.lit(False))).select("serial_number")
    return (candidates.join(per_sensor, "serial_number", "left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("serial_number", "last_ts"))


def alarms_by_wing_daily(readings: DataFrame, meta: DataFrame,
                         threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Per building wing and UTC day: alarm readings and distinct alarming sensors."""
    per_sensor = (readings.where(is_alarm("value", threshold))
                  .groupBy("serial_number", F.to_date("ts").alias("alarm_date"))
                  .agg(F.count("*").alias("n")))
    return (per_sensor.join(meta.select("serial_number", "wing"), "serial_number", "inner")
            .groupBy("wing", "alarm_date")
            .agg(F.sum("n").alias("alarms"), F.count("*").alias("sensors")))


def vendor_type_daily_rollup(readings: DataFrame, meta: DataFrame,
                             threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Readings, alarms and distinct sensors per day by vendor and sensor type, with subtotals.

    level 0: (vendor, sensor_type); level 1: vendor; level 2: the whole day.
    NULL vendor or type from the metadata is a group of its own; `level`
    tells subtotals apart.
    """
    per_sensor = (readings
                  .groupBy("serial_number", F.to_date("ts").alias("reading_date"))
                  .agg(F.count("*").alias("n"),
                       F.sum(is_alarm("value", threshold).cast("long")).alias("a")))
    joined = per_sensor.join(meta.select("serial_number", "vendor", "sensor_type"),
                             "serial_number", "inner")
    rolled = (joined.rollup("reading_date", "vendor", "sensor_type")
              .agg(F.sum("n").alias("readings"), F.sum("a").alias("alarms"),
                   F.countDistinct("serial_number").alias("sensors"),
                   F.grouping_id().alias("_gid")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return (rolled.where(F.col("_gid") <= 3)
            .select("reading_date", "vendor", "sensor_type", level.cast("int").alias("level"),
                    "readings", "alarms", "sensors"))


def peer_comparison(daily: DataFrame) -> DataFrame:
    """Each sensor's daily average value beside that of its peers: sensors of its type in its wing.

    `daily` holds enriched daily statistics. A peer counts once, however many
    readings it sent. Sensors are never paired: a group's count and total are
    added up once, and each sensor takes itself out. Without a known type or wing
    there are no peers, and without peers no average of theirs.
    """
    value = F.col("avg_value")
    sensors = daily.where(value.isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))).select(
        "serial_number", "time_bucket", "sensor_type", "wing", "avg_value")
    group = ["time_bucket", "sensor_type", "wing"]
    totals = sensors.groupBy(*group).agg(F.count("*").alias("n"), F.sum("avg_value").alias("total"))
    peers = F.coalesce(F.col("n") - 1, F.lit(0))
    return sensors.join(totals, group, "left").select(
        "serial_number", "time_bucket", "sensor_type", "wing", "avg_value", peers.alias("peers"),
        F.when(peers > 0, (F.col("total") - value) / peers).alias("peer_avg_value"))
