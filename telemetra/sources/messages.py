"""Message sources: a topic read as a batch or a stream, and envelope decoding.

A topic is either a Kafka topic (format "kafka") or, where no broker is
available, a Parquet folder holding Kafka's envelope columns. Both give the
same DataFrame, so every transformation downstream is transport-agnostic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.schemas import MESSAGE_SCHEMA


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_messages(spark: SparkSession, source: str, topic: str = "stream_ts",
                  fmt: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """All messages of a topic as a batch DataFrame with the envelope columns.

    For Kafka, `source` is the bootstrap server list; for Parquet it is the
    folder holding the topic's files.
    """
    if fmt == "kafka":
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest"))
        return reader.options(**(options or {})).load().select(*MESSAGE_SCHEMA.names)
    return spark.read.schema(MESSAGE_SCHEMA).options(**(options or {})).parquet(source)


def stream_messages(spark: SparkSession, source: str, topic: str = "stream_ts",
                    fmt: str = "parquet", starting: str = "latest",
                    max_files_per_trigger: int | None = None,
                    options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a streaming DataFrame with the envelope columns.

    Kafka subscriptions start at `starting` and tolerate lost offsets. A
    Parquet folder is read file by file in modification order; each new file
    is new input.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting)
                  .option("failOnDataLoss", "false"))
        return reader.options(**(options or {})).load().select(*MESSAGE_SCHEMA.names)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.options(**(options or {})).parquet(source)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, with each message's position and broker time."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )
