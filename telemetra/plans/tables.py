"""Jobs over the keyed tables: scans of write logs, latest rows, upserts,
expiry, enrichment, copies and publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.functions.text import time_bucket
from telemetra.operators.enrich import enrich_summary
from telemetra.operators.keyed import latest_per_key, newest_first, preview, retain
from telemetra.operators.readings import latest_alarm, latest_reading, sensor_detail
from telemetra.operators.summary import window_summary
from telemetra.plans.common import accepted_readings, sensor_meta
from telemetra.schemas import (
    ALARM_KEY, DETAIL_TTL_SECONDS, FULL_SUMMARY_COLUMNS, KEYED_READING_COLUMNS, META_COLUMNS,
    META_KEY, NARROW_SUMMARY_COLUMNS, SUMMARY_COLUMNS, SUMMARY_KEY,
)
from telemetra.session import run_folder, use_utc
from telemetra.sources.messages import read_table
from telemetra.sources.meta import meta_line_rejects
from telemetra.sources.tables import KeyedTable, copy_table, write_snapshot
from telemetra.sources.topics import publish_rows

# Order of stored write logs: the write time, then the micro-batch id.
WRITE_ORDER = ["written_at", "batch_id"]


# --- reading tables -------------------------------------------------------

def latest_reading_by_event_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's newest reading by event time, so late arrivals cannot overwrite it."""
    return latest_reading(accepted_readings(spark, data_dir), by="event_time")


def newest_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's five newest history rows, newest first, with their position."""
    detail = sensor_detail(accepted_readings(spark, data_dir)).select(*KEYED_READING_COLUMNS)
    return newest_first(detail, ["serial_number"], "ts", n=5)


def detail_retention_job(spark: SparkSession, data_dir: str,
                         as_of: str = "2026-05-17 00:00:00") -> DataFrame:
    """History rows still alive at `as_of` (7 days after their last write), as a new snapshot."""
    detail = sensor_detail(accepted_readings(spark, data_dir))
    alive = retain(detail, as_of, DETAIL_TTL_SECONDS, "written_at")
    target = write_snapshot(alive, run_folder(spark, "detail_snapshot"),
                            source_paths=[f"{data_dir.rstrip('/')}/sensor_messages.parquet"])
    return spark.read.parquet(target)


# --- stored summary and alarm tables --------------------------------------

def summary_scan(summary_writes: DataFrame) -> DataFrame:
    """Current rows of the stored summary: per key, the write with the greatest (written_at, batch_id)."""
    return latest_per_key(summary_writes.select(*SUMMARY_COLUMNS, *WRITE_ORDER),
                          SUMMARY_KEY, WRITE_ORDER).select(*SUMMARY_COLUMNS)


def alarm_scan(alarm_writes: DataFrame) -> DataFrame:
    """Current rows of the stored alarm table: per sensor, its newest write."""
    return latest_per_key(alarm_writes.select(*KEYED_READING_COLUMNS, *WRITE_ORDER),
                          ALARM_KEY, WRITE_ORDER).select(*KEYED_READING_COLUMNS)


def summary_table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored per-minute summary table as its current rows."""
    use_utc(spark)
    return summary_scan(read_table(spark, data_dir, "summary_writes"))


def alarm_table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored latest-alarm table as its current rows."""
    use_utc(spark)
    return alarm_scan(read_table(spark, data_dir, "alarm_writes"))


def newest_summary_buckets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's three newest stored minute summaries, newest first."""
    ranked = newest_first(summary_table_scan_job(spark, data_dir), ["serial_number"], "time_bucket", n=3)
    return ranked.select("serial_number", "time_bucket", F.col("position").cast("int"),
                         "row_count", "max_value", "min_value", "avg_value")


def ten_minute_slice(summary: DataFrame, as_of: str | None = None) -> DataFrame:
    """Summary rows of one ten-minute slice, by the label's first eleven characters.

    The slice holds `as_of` when given, else the newest stored minute. The
    newest label is a scalar subquery (one aggregate over the table), so the
    filter runs in parallel with no join.
    """
    if as_of is not None:
        prefix = F.substring(time_bucket(F.lit(as_of).cast("timestamp")), 1, 11)
    else:
        prefix = summary.agg(F.substring(F.max("time_bucket"), 1, 11)).scalar()
    return summary.where(F.substring("time_bucket", 1, 11) == prefix).select(*SUMMARY_COLUMNS)


def ten_minute_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored summaries of the current ten-minute slice."""
    return ten_minute_slice(summary_table_scan_job(spark, data_dir))


def upsert_minute_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fresh minute summaries upserted into the stored summary table, written as the new current table."""
    stored = summary_table_scan_job(spark, data_dir)
    fresh = window_summary(accepted_readings(spark, data_dir), "1 minute")
    table = KeyedTable(run_folder(spark, "sensor_summary"), SUMMARY_KEY, columns=SUMMARY_COLUMNS)
    table.replace(spark, stored.select(*SUMMARY_COLUMNS))
    table.append(spark, fresh.select(*SUMMARY_COLUMNS))
    return table.read(spark)


def alarm_state_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream's newest alarms merged into the stored latest-alarm table."""
    stored = alarm_table_scan_job(spark, data_dir)
    fresh = latest_alarm(accepted_readings(spark, data_dir))
    table = KeyedTable(run_folder(spark, "sensor_alarm"), ALARM_KEY, columns=KEYED_READING_COLUMNS)
    table.append(spark, stored)
    table.append(spark, fresh)
    return table.read(spark).select("edge_id", "serial_number", "time_bucket", "ts", "depth", "value")


# --- metadata -------------------------------------------------------------

def load_sensor_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metadata lines into sensor_meta, setting rejected lines aside."""
    use_utc(spark)
    folder = run_folder(spark, "sensor_meta_load")
    lines = read_table(spark, data_dir, "meta_lines")
    meta_line_rejects(lines).write.mode("errorifexists").parquet(f"{folder}/rejects")
    table = KeyedTable(f"{folder}/sensor_meta", META_KEY, columns=META_COLUMNS)
    table.append(spark, sensor_meta(spark, data_dir))
    return table.read(spark)


def meta_line_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata lines the loader could not accept."""
    return meta_line_rejects(read_table(spark, data_dir, "meta_lines"))


def preview_sensor_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 rows of sensor_meta with the smallest serial numbers; prints the schema."""
    return preview(sensor_meta(spark, data_dir), 20, order_by=["serial_number"])


def copy_sensor_meta_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace dup_sensor_meta with a full copy of sensor_meta."""
    folder = run_folder(spark, "meta_copy")
    source = KeyedTable(f"{folder}/sensor_meta", META_KEY, columns=META_COLUMNS)
    source.append(spark, sensor_meta(spark, data_dir))
    target = KeyedTable(f"{folder}/dup_sensor_meta", META_KEY, columns=META_COLUMNS)
    return copy_table(spark, source, target, confirm_truncate=True)


def summary_by_day(spark: SparkSession, data_dir: str, path: str) -> KeyedTable:
    """The stored minute summaries as a keyed table in the folder `path`, laid out by day."""
    table = KeyedTable(path, SUMMARY_KEY, columns=SUMMARY_COLUMNS, part_by="day")
    table.replace(spark, with_day(summary_table_scan_job(spark, data_dir)))
    return table


def with_day(summary: DataFrame) -> DataFrame:
    """`summary` with `day`, the first eight digits of its minute label as a number."""
    return summary.withColumn("day", F.substring("time_bucket", 1, 8).cast("int"))


def enrich_slice(spark: SparkSession, summary: KeyedTable, full: KeyedTable, meta: DataFrame) -> DataFrame:
    """Enrich the newest ten minutes of `summary`, laid out by day, and upsert them into `full`.

    The newest day follows from the folders' names, and only its files are opened, so
    the job costs as much in a table's tenth year as on its first day. Returns the rows written.
    """
    newest = summary.history(spark).agg(F.max("day")).first()[0]
    minutes = summary.read(spark, where=F.col("day") == F.lit(newest))
    return full.read_batch(spark, full.append(spark, enrich_summary(ten_minute_slice(minutes), meta)))


# --- enrichment and publication -------------------------------------------

def enriched_summary(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Stored minute summaries joined to sensor metadata; with `as_of`, only its ten-minute slice."""
    summary = summary_table_scan_job(spark, data_dir)
    if as_of is not None:
        summary = ten_minute_slice(summary, as_of)
    return enrich_summary(summary, sensor_meta(spark, data_dir))


def _rows_to_publish(spark: SparkSession, data_dir: str, stored: str | None) -> DataFrame:
    """The enriched table kept in the folder `stored`, or else a fresh join."""
    if stored is not None:
        return KeyedTable(stored, SUMMARY_KEY, columns=FULL_SUMMARY_COLUMNS).read(spark)
    return enriched_summary(spark, data_dir).select(*FULL_SUMMARY_COLUMNS)


def enrich_summary_job(spark: SparkSession, data_dir: str, target: str | None = None,
                       as_of: str | None = None) -> DataFrame:
    """Join stored summaries to metadata and upsert into sensor_full_summary.

    `as_of` enriches only the ten-minute slice that holds this time.
    Shows a 20-row preview of the join. The join runs once: it is written
    as a batch of the target, and the preview reads that batch back.
    Re-running with the same `target` replaces its keys and keeps its other
    rows.
    """
    joined = enriched_summary(spark, data_dir, as_of)
    table = KeyedTable(target or run_folder(spark, "sensor_full_summary"), SUMMARY_KEY,
                       columns=FULL_SUMMARY_COLUMNS)
    batch = table.append(spark, joined)
    preview(table.read_batch(spark, batch), 20, show=False).show(20, truncate=False)
    return table.read(spark)


def narrow_summary_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched summary without averages and deviations, written over dup_full_summary."""
    folder = run_folder(spark, "narrow_copy")
    full = KeyedTable(f"{folder}/sensor_full_summary", SUMMARY_KEY, columns=FULL_SUMMARY_COLUMNS)
    full.append(spark, enriched_summary(spark, data_dir))
    narrow = KeyedTable(f"{folder}/dup_full_summary", SUMMARY_KEY, columns=NARROW_SUMMARY_COLUMNS)
    return copy_table(spark, full, narrow, confirm_truncate=True, columns=NARROW_SUMMARY_COLUMNS)


def upsert_full_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-run the enrichment with fresh minute summaries and upsert them into the enriched table."""
    meta = sensor_meta(spark, data_dir)
    current = enrich_summary(summary_table_scan_job(spark, data_dir), meta)
    changes = enrich_summary(window_summary(accepted_readings(spark, data_dir), "1 minute"), meta)
    table = KeyedTable(run_folder(spark, "sensor_full_summary"), SUMMARY_KEY,
                       columns=FULL_SUMMARY_COLUMNS)
    table.replace(spark, current)
    table.append(spark, changes)
    return table.read(spark)


def publish_full_summary_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Send every enriched summary row as `[v1,...,v27]` text on the full_summary topic."""
    rows = _rows_to_publish(spark, data_dir, stored)
    sink = publish_rows(rows, run_folder(spark, "full_summary_topic"), "full_summary", "row_text")
    return spark.read.parquet(sink).select("topic", F.col("value").cast("string").alias("value"))


def publish_full_summary_json_job(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """Send every enriched summary row as a JSON object on the full_summary topic."""
    rows = _rows_to_publish(spark, data_dir, stored)
    sink = publish_rows(rows, run_folder(spark, "full_summary_topic"), "full_summary", "json",
                        key_columns=["serial_number", "time_bucket"])
    return spark.read.parquet(sink).select(
        "serial_number", "time_bucket", F.col("value").cast("string").alias("value"))


def enrich_current_slice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the newest ten minutes of stored summaries, upsert them, and return them."""
    folder = run_folder(spark, "enrich_slice")
    full = KeyedTable(f"{folder}/sensor_full_summary", SUMMARY_KEY, columns=FULL_SUMMARY_COLUMNS)
    return enrich_slice(spark, summary_by_day(spark, data_dir, f"{folder}/sensor_summary"), full, sensor_meta(spark, data_dir))
