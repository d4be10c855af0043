"""Jobs over the message table: decoding, parsing, rejects, alarms and summaries.

Each job takes a session and the folder holding the input tables, and
returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.encode import encode_readings
from telemetra.operators.readings import PARSED_COLUMNS, accepted, alarms, rejects
from telemetra.operators.summary import reading_counts, sliding_summary, window_summary
from telemetra.plans.common import accepted_readings, message_table, parsed_messages
from telemetra.schemas import COUNT_COLUMNS, COUNT_KEY, SUMMARY_COLUMNS, SUMMARY_KEY
from telemetra.session import run_folder, use_utc
from telemetra.sources.messages import decode_messages
from telemetra.sources.archive import append_archive, read_archive
from telemetra.sources.tables import KeyedTable


def decode_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with key and value as UTF-8 text, position and broker time kept."""
    use_utc(spark)
    return decode_messages(message_table(spark, data_dir))


def parse_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed into a reading; malformed fields become NULL."""
    return parsed_messages(spark, data_dir).select(*PARSED_COLUMNS)


def reject_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages without a usable event time or serial number, with the reason."""
    return rejects(parsed_messages(spark, data_dir))


def alarm_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings with value above 101, one per message."""
    return alarms(accepted_readings(spark, data_dir)).select(*PARSED_COLUMNS)


def minute_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor statistics of depth and value for every one-minute window."""
    return window_summary(accepted_readings(spark, data_dir), "1 minute")


def daily_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor statistics of depth and value for every UTC day."""
    return window_summary(accepted_readings(spark, data_dir), "1 day")


def sliding_hour_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor hourly statistics on windows that advance every ten minutes."""
    return sliding_summary(accepted_readings(spark, data_dir), "60 minutes", "10 minutes")


def reading_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the count table: readings per minute over all sensors and their five-minute moving average."""
    table = KeyedTable(run_folder(spark, "count"), COUNT_KEY, columns=COUNT_COLUMNS)
    table.replace(spark, reading_counts(accepted_readings(spark, data_dir), "1 minute", 5))
    return table.read(spark)


def replay_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted readings re-encoded as millisecond-dialect messages in a topic folder."""
    messages = encode_readings(accepted_readings(spark, data_dir))
    topic = run_folder(spark, "replay_topic")
    messages.write.mode("errorifexists").parquet(topic)
    return spark.read.parquet(topic).select(
        "partition", "offset", "hours", F.col("value").cast("string").alias("text"))


def rebuild_summary(spark: SparkSession, archive: str, table: KeyedTable) -> DataFrame:
    """Recompute the per-minute summary from an archive folder and replace `table` with it.

    Reads the archive once; only its accepted rows count. The history table
    is never used, since it has collapsed repeated messages.
    """
    rows = accepted(read_archive(spark, archive))
    table.replace(spark, window_summary(rows, "1 minute"))
    return table.read(spark)


def rebuild_summary_from_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every parsed message, then rebuild the per-minute summary from the archive."""
    folder = run_folder(spark, "rebuild")
    archive = append_archive(parsed_messages(spark, data_dir), f"{folder}/archive")
    table = KeyedTable(f"{folder}/sensor_summary", SUMMARY_KEY, columns=SUMMARY_COLUMNS)
    return rebuild_summary(spark, archive, table)
