"""Message sinks: publishing rows to a topic, and filling a topic folder.

With Kafka, messages go through Spark's Kafka sink (one message per row,
NULL key). Without a broker, a topic is a Parquet folder with Kafka's
envelope columns, which `stream_messages` reads back as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from telemetra.schemas import MESSAGE_SCHEMA
from telemetra.session import run_folder
from telemetra.sources.files import COMPRESSION


def publish(messages: DataFrame, sink: str, topic: str = "full_summary",
            fmt: str = "parquet", extra_columns: Sequence[str] = (),
            options: dict[str, str] | None = None, mode: str = "errorifexists") -> str:
    """Send one message per row of `messages` (a `value` column) to `topic`.

    Keys are NULL. Fails when the write fails. For Kafka, `sink` is the
    bootstrap server list; for Parquet, a new folder that receives the
    envelope columns (plus `extra_columns`); with mode "overwrite", a folder that a
    retried batch may fill again. Returns `sink`.
    """
    out = messages.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        *extra_columns,
    )
    if fmt == "kafka":
        (out.select("key", "value", "topic").write.format("kafka")
         .option("kafka.bootstrap.servers", sink).options(**(options or {})).save())
        return sink
    out.write.mode(mode).options(**{"compression": COMPRESSION, **(options or {})}).parquet(sink)
    return sink


def publish_rows(df: DataFrame, sink: str, topic: str = "full_summary", fmt: str = "row_text",
                 transport: str = "parquet", key_columns: Sequence[str] = (),
                 options: dict[str, str] | None = None, mode: str = "errorifexists") -> str:
    """Send every row of `df` as one message: `[v1,...]` text (`row_text`) or a JSON object (`json`).

    Columns keep `df`'s order. `key_columns` are copied next to the message
    (Parquet transport only), e.g. to check what was sent.
    """
    from telemetra.operators.encode import render_json, render_rows
    render = {"row_text": render_rows, "json": render_json}[fmt]
    messages = df.select(*key_columns, render(df).alias("value"))
    return publish(messages, sink, topic, transport, key_columns if transport == "parquet" else (),
                   options, mode)


def write_topic(messages: DataFrame, folder: str, slice_starts: Sequence[str] = (), single_files: bool = False) -> list[str]:
    """Write envelope rows into a topic folder as consecutive slices of arrival time.

    Slice i holds messages with broker `timestamp` in
    [slice_starts[i-1], slice_starts[i]); the slices are written one after
    another, so a file stream over the folder sees them in arrival order.
    With several slices the messages are first divided in one pass, without a
    shuffle, so the source is read once however many there are. With `single_files` a slice is one
    file, so a stream that takes a file at a time gets strict arrival order between
    its micro-batches. Returns the written slice folders.
    """
    spark = messages.sparkSession
    rows = messages.select(*MESSAGE_SCHEMA.names)
    parts = [rows]
    if slice_starts:
        starts = F.array(*(F.lit(start).cast("timestamp") for start in slice_starts))
        number = F.size(F.filter(starts, lambda start: start <= F.col("timestamp")))
        divided = run_folder(spark, "topic_slices")
        (rows.withColumn("slice", F.when(F.col("timestamp").isNull(), 0).otherwise(number))
         .write.partitionBy("slice").parquet(divided, compression=COMPRESSION))
        divided = spark.read.schema(StructType([*rows.schema, StructField("slice", IntegerType())])).parquet(divided)
        parts = [divided.where(F.col("slice") == i).drop("slice") for i in range(len(slice_starts) + 1)]
    written = []
    for i, part in enumerate(parts):
        target = f"{folder.rstrip('/')}/slice={i:05d}"
        (part.coalesce(1) if single_files else part).write.mode("errorifexists").parquet(target, compression=COMPRESSION)
        written.append(target)
    return written
