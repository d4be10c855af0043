"""Jobs without a fixed expected output: models by held-out accuracy, replay by
round trip, and the watermarked summary against the exact one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from support import data_dir
from telemetra.functions.text import to_millis
from telemetra.operators.readings import parse_messages
from telemetra.operators.summary import window_summary
from telemetra.plans import readings, streams
from telemetra.plans.common import accepted_readings
from telemetra.schemas import MESSAGE_SCHEMA


def test_replayed_messages_parse_back_to_the_readings(spark):
    folder = data_dir("sf0.001")
    replayed = readings.replay_readings_job(spark, folder)
    envelope = replayed.select(
        F.lit(None).cast("binary").alias("key"), F.col("text").cast("binary").alias("value"),
        F.lit("stream_ts").alias("topic"), "partition", "offset",
        F.current_timestamp().alias("timestamp"))
    decoded = envelope.select(*[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA.fields])
    back = parse_messages(decoded.withColumn("value", F.col("value").cast("string")))
    cols = ["partition", "offset", "edge_id", "serial_number", "ts", "depth", "value"]
    original = accepted_readings(spark, folder).withColumn("ts", to_millis("ts"))
    assert_same_rows(spark_rows(back.select(*cols)), spark_rows(original.select(*cols)),
                     label="replay")
    hours = {r["offset"]: r["hours"] for r in replayed.select("offset", "hours").collect()}
    for r in original.select("offset", (F.unix_micros("ts") / 3_600_000_000).cast("long").alias("h")).collect():
        assert hours[r["offset"]] == r["h"]


def test_watermarked_summary_never_exceeds_the_exact_one(spark):
    folder = data_dir("sf0.001")
    exact = {(r["serial_number"], r["time_bucket"]): r["row_count"]
             for r in window_summary(accepted_readings(spark, folder), "1 minute").collect()}
    emitted = streams.watermarked_minute_summary_job(spark, folder).collect()
    assert emitted
    for r in emitted:
        key = (r["serial_number"], r["time_bucket"])
        assert key in exact and 0 < r["row_count"] <= exact[key]
