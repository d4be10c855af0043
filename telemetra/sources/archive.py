"""The Parquet archive of parsed messages, in batch.

The streaming ingest appends to it with a file sink (`write_archive` in
`telemetra.streaming.ingest`); backfills and recovery jobs use these batch
forms. The archive keeps every parsed message, repeats and rejects included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telemetra.operators.readings import PARSED_COLUMNS


def append_archive(parsed: DataFrame, path: str) -> str:
    """Append parsed messages (rejects included) to a Parquet archive folder."""
    parsed.select(*PARSED_COLUMNS).write.mode("append").parquet(path)
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archived message with the parsed columns."""
    return spark.read.parquet(path).select(*PARSED_COLUMNS)
