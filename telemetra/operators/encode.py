"""Readings back to messages, and rows to published text.

`encode_readings` turns a readings table into input-topic messages so it can
be replayed; `render_rows` and `render_json` turn table rows into the text of
outbound messages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import epoch_hour, measure_text, to_millis

# Timestamp layouts of the two message dialects.
MILLIS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def encode_readings(readings: DataFrame, dialect: str = "epoch_hour") -> DataFrame:
    """Message text for each reading, in the envelope layout.

    `epoch_hour`: `edge;serial;hours;ts;depth;value` with ts truncated to
    milliseconds and the third field the whole hours since 1970.
    `repeat_value`: microsecond ts, the third field repeats value, and the
    message ends with a newline. A NULL field is written as empty text, so
    every field keeps its position. Keeps partition and offset, adds `hours`.
    """
    ts = to_millis("ts") if dialect == "epoch_hour" else F.col("ts")
    fmt = MILLIS_FORMAT if dialect == "epoch_hour" else MICROS_FORMAT
    hours = epoch_hour("ts")
    third = hours.cast("string") if dialect == "epoch_hour" else measure_text("value")
    fields = [
        F.coalesce(F.col("edge_id"), F.lit("")),
        F.coalesce(F.col("serial_number"), F.lit("")),
        F.coalesce(third, F.lit("")),
        F.coalesce(F.date_format(ts, fmt), F.lit("")),
        measure_text("depth"),
        measure_text("value"),
    ]
    text = F.concat_ws(";", *fields)
    if dialect != "epoch_hour":
        text = F.concat(text, F.lit("\n"))
    return readings.select(
        F.lit(None).cast("binary").alias("key"),
        text.cast("binary").alias("value"),
        F.lit("stream_ts").alias("topic"),
        "partition", "offset",
        F.current_timestamp().alias("timestamp"),
        hours.alias("hours"),
    )


def _field_text(c: Column, dtype: str) -> Column:
    if dtype == "timestamp":
        text = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit("null"))


def render_rows(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """`[v1,v2,...]` per row: values joined by ',' with no quoting, NULL as `null`.

    Doubles and booleans use Spark's text form, which reads back to the same
    value; timestamps are UTC with microseconds.
    """
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    parts = [_field_text(F.col(c), types[c]) for c in columns]
    return F.concat(F.lit("["), F.concat_ws(",", *parts), F.lit("]"))


def render_json(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """One JSON object per row with NULLs kept as JSON null.

    Timestamps are written as UTC `yyyy-MM-dd HH:mm:ss.SSSSSS` text.
    """
    columns = list(columns or df.columns)
    return F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
