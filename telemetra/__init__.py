"""Sensor telemetry analytics on Spark.

Parses streams of delimited sensor readings, keeps their history, a Parquet
archive, each sensor's latest reading and latest alarm, per-sensor statistics
over event-time windows, and enriches them with sensor metadata. The same
DataFrame transformations serve batch jobs and Structured Streaming queries.
"""

__version__ = "0.1.0"
