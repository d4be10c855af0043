"""Fixed schemas and keys of the telemetry tables.

Nothing is inferred from data: the message envelope, readings and the stored
tables all have the layouts below.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType, BooleanType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

# Envelope of a message topic: Kafka's columns. (topic, partition, offset)
# identifies a message; timestamp is the broker's append time.
MESSAGE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
])

# Arrival order of messages: broker time, then partition, then offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]

READING_COLUMNS = ["edge_id", "serial_number", "ts", "depth", "value", "time_bucket"]

# Columns of the keyed reading tables (history, latest reading, latest alarm).
KEYED_READING_COLUMNS = ["edge_id", "serial_number", "time_bucket", "ts", "depth", "value"]

MEASURES = ["depth", "value"]

SUMMARY_COLUMNS = [
    "serial_number", "time_bucket",
    "max_depth", "max_value", "min_depth", "min_value",
    "sum_depth", "sum_value", "avg_depth", "avg_value",
    "mean_depth", "mean_value", "stddev_depth", "stddev_value",
    "row_count",
]

# Header of the sensor metadata CSV file, in file order.
META_COLUMNS = [
    "serial_number", "deploy_date", "floor", "hive_num", "latitude", "longitude",
    "main_date", "manuf_date", "retired", "sensor_type", "vendor", "wing", "lat_long",
]
META_HEADER = ",".join(META_COLUMNS)
META_TYPES = {
    "serial_number": StringType(), "deploy_date": TimestampType(), "floor": IntegerType(),
    "hive_num": IntegerType(), "latitude": StringType(), "longitude": StringType(),
    "main_date": TimestampType(), "manuf_date": TimestampType(), "retired": BooleanType(),
    "sensor_type": StringType(), "vendor": StringType(), "wing": StringType(),
    "lat_long": StringType(),
}
META_SCHEMA = StructType([StructField(c, META_TYPES[c]) for c in META_COLUMNS])

# The enriched summary: the 15 summary columns, then the 12 other metadata columns.
FULL_SUMMARY_COLUMNS = SUMMARY_COLUMNS + META_COLUMNS[1:]

# The narrow copy drops averages and deviations.
NARROW_SUMMARY_COLUMNS = [
    c for c in FULL_SUMMARY_COLUMNS
    if not c.startswith(("avg_", "mean_", "stddev_"))
]

SUMMARY_SCHEMA = StructType(
    [StructField("serial_number", StringType()), StructField("time_bucket", StringType())]
    + [StructField(c, DoubleType()) for c in SUMMARY_COLUMNS[2:-1]]
    + [StructField("row_count", IntegerType())]
)

COUNT_COLUMNS = ["pk", "ts", "count", "count_ma"]

# Keys of the stored tables.
DETAIL_KEY = ["serial_number", "ts"]
LAST_KEY = ["serial_number"]
ALARM_KEY = ["serial_number"]
SUMMARY_KEY = ["serial_number", "time_bucket"]
META_KEY = ["serial_number"]
COUNT_KEY = ["pk", "ts"]

# Retention of the reading history: rows expire this long after their last write.
DETAIL_TTL_SECONDS = 604_800

# A reading is an alarm when its value is strictly above this threshold.
ALARM_THRESHOLD = 101.0

# A step this long between two alarm readings of a sensor separates them.
ALARM_GAP = "5 minutes"
