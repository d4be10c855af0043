"""Shared inputs of the jobs: parsed messages, accepted readings, sensor metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators.readings import accepted, parse_messages
from telemetra.session import use_utc
from telemetra.sources.messages import decode_messages, read_table


def parsed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the `sensor_messages` table, parsed; nothing dropped."""
    use_utc(spark)
    return parse_messages(decode_messages(message_table(spark, data_dir)))


def message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored `sensor_messages` table."""
    use_utc(spark)
    return read_table(spark, data_dir, "sensor_messages")


def accepted_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings of `sensor_messages`, one per message, repeats kept."""
    return accepted(parsed_messages(spark, data_dir))


def sensor_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sensor_meta table loaded from the `meta_lines` CSV lines."""
    from telemetra.sources.meta import load_sensor_meta
    use_utc(spark)
    return load_sensor_meta(read_table(spark, data_dir, "meta_lines"))
