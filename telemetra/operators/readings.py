"""From decoded messages to readings: parsing, acceptance, rejects and alarms.

Parsing is one projection over the message text: split once, pick fields by
position, and validate each with built-in expressions. It never raises and
never drops a message; acceptance is a separate, explicit filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import (
    field, is_alarm, time_bucket, parse_event_time, parse_measure, split_fields, to_millis,
)
from telemetra.operators.keyed import latest_per_key
from telemetra.schemas import (
    ALARM_KEY, ALARM_THRESHOLD, ARRIVAL_ORDER, DETAIL_KEY, KEYED_READING_COLUMNS, LAST_KEY,
)

PARSED_COLUMNS = ["partition", "offset", "edge_id", "serial_number", "ts",
                  "depth", "value", "time_bucket"]


def parse_messages(decoded: DataFrame) -> DataFrame:
    """Parse every decoded message into reading columns, keeping the envelope.

    Fields count from 1: edge_id = 1, serial_number = 2, ts = 4, depth = 5,
    value = 6; field 3 is ignored and extra fields are too. Missing or
    malformed fields become NULL. The message text is kept as `text`.
    """
    parts = split_fields(F.col("value"))
    parsed = decoded.select(
        "topic", "partition", "offset", "timestamp",
        F.col("value").alias("text"),
        field(parts, 1).alias("edge_id"),
        field(parts, 2).alias("serial_number"),
        parse_event_time(field(parts, 4)).alias("ts"),
        parse_measure(field(parts, 5)).alias("depth"),
        parse_measure(field(parts, 6)).alias("value"),
    )
    return parsed.withColumn("time_bucket", time_bucket("ts"))


def accepted_condition() -> Column:
    """A message becomes a reading when it has an event time and a serial number."""
    serial = F.col("serial_number")
    return F.col("ts").isNotNull() & serial.isNotNull() & (serial != F.lit(""))


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted readings: non-NULL ts and a non-NULL, non-empty serial number."""
    return parsed.where(accepted_condition())


def rejects(parsed: DataFrame) -> DataFrame:
    """Messages that cannot become a reading, with the reason.

    `no_serial` when the serial number is NULL or empty, otherwise `bad_ts`.
    Bad measures alone never reject a message.
    """
    serial = F.col("serial_number")
    no_serial = serial.isNull() | (serial == F.lit(""))
    return (parsed.where(~F.coalesce(accepted_condition(), F.lit(False)))
            .select("partition", "offset", "timestamp", "text",
                    F.when(no_serial, F.lit("no_serial")).otherwise(F.lit("bad_ts"))
                    .alias("reason")))


def alarms(readings: DataFrame, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """Readings whose value is strictly above the threshold (NaN included)."""
    return readings.where(is_alarm("value", threshold))


def keyed_readings(readings: DataFrame) -> DataFrame:
    """Readings as stored in keyed tables: ts at millisecond precision.

    The envelope's arrival columns (timestamp, partition, offset) are kept so
    that later writes can be ordered by arrival.
    """
    ts = to_millis("ts")
    return readings.select(
        "edge_id", "serial_number", time_bucket(ts).alias("time_bucket"),
        ts.alias("ts"), "depth", "value", "timestamp", "partition", "offset",
    )


def reading_view(keyed: DataFrame) -> DataFrame:
    """The six columns of a keyed reading table."""
    return keyed.select(*KEYED_READING_COLUMNS)


def _order(by: str) -> list[str]:
    if by == "arrival":
        return ARRIVAL_ORDER
    if by == "event_time":
        return ["ts", *ARRIVAL_ORDER]
    raise ValueError(f"unknown order {by!r}: use 'arrival' or 'event_time'")


def sensor_detail(readings: DataFrame) -> DataFrame:
    """The reading history: one row per sensor and millisecond; the last arrival wins.

    The winner's NULL measures replace older values. `written_at` is the
    broker time of the winning message, which starts its retention period.
    """
    latest = latest_per_key(keyed_readings(readings), DETAIL_KEY, ARRIVAL_ORDER)
    return latest.select(*KEYED_READING_COLUMNS, F.col("timestamp").alias("written_at"))


def latest_reading(readings: DataFrame, by: str = "arrival") -> DataFrame:
    """Each sensor's latest reading.

    `arrival`: the reading whose message arrived last, even when an earlier
    arrival has a greater event time. `event_time`: the greatest ts, ties
    going to the later arrival, so late messages cannot overwrite newer
    readings.
    """
    return reading_view(latest_per_key(keyed_readings(readings), LAST_KEY, _order(by)))


def latest_alarm(readings: DataFrame, threshold: float = ALARM_THRESHOLD,
                 by: str = "arrival") -> DataFrame:
    """Each sensor's latest alarm reading; normal readings never clear it."""
    return reading_view(latest_per_key(keyed_readings(alarms(readings, threshold)),
                                       ALARM_KEY, _order(by)))
