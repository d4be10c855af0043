"""Streaming jobs: the ingest run over a topic folder filled from the message table.

Each job replays the stored `sensor_messages` table into a topic folder as
consecutive slices of arrival time, runs the ingest queries until the topic
is drained (`availableNow`), and returns what the sinks hold.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.operators.enrich import enrich_summary
from telemetra.plans.common import message_table, sensor_meta
from telemetra.plans.tables import summary_table_scan_job
from telemetra.schemas import FULL_SUMMARY_COLUMNS
from telemetra.session import run_folder, use_utc
from telemetra.sources.messages import read_table
from telemetra.sources.topics import publish_rows, write_topic
from telemetra.streaming.alarms import EpisodeTables, Notifications, start_alarm_stream
from telemetra.streaming.ingest import IngestConfig, IngestTables, await_queries, load_tables, run_ingest

# A replay is cut into arrival-time slices, and each micro-batch takes about
# one: at least this many, so that every run spans several batches, and more
# when slices would hold more messages than this for each core.
LEAST_SLICES = 4
MESSAGES_PER_CORE = 1_000_000


def slice_starts(messages: DataFrame, slices: int | None = None) -> list[str]:
    """Broker times that cut `messages` into slices of about equal numbers, as many as its size needs."""
    if slices is None:
        batch = MESSAGES_PER_CORE * messages.sparkSession.sparkContext.defaultParallelism
        slices = max(LEAST_SLICES, math.ceil(messages.count() / batch))
    if slices < 2:
        return []
    cuts = messages.agg(F.percentile_approx("timestamp", [i / slices for i in range(1, slices)], 100 * slices)).first()[0]
    return [cut.strftime("%Y-%m-%d %H:%M:%S.%f") for cut in cuts or []]


def fill_topic(spark: SparkSession, messages: DataFrame, folder: str, slices: int | None = None,
               until: str | None = None, since: str | None = None, single_files: bool = False) -> int:
    """Replay envelope rows into a topic folder in arrival-time slices.

    `until` / `since` restrict the replay to broker times before / from a
    point, to run a stream in parts. Returns the largest number of files in
    a slice: used as the files per trigger, a micro-batch takes about one
    slice, and exactly one with `single_files`.
    """
    if until is not None:
        messages = messages.where(F.col("timestamp") < F.lit(until).cast("timestamp"))
    if since is not None:
        messages = messages.where(F.col("timestamp") >= F.lit(since).cast("timestamp"))
    written = write_topic(messages, f"{folder}/replay-{uuid.uuid4().hex[:12]}",
                          slice_starts(messages, slices), single_files)
    return max([len(spark.read.parquet(w).inputFiles()) for w in written] + [1])


def replay_config(spark: SparkSession, topic: str, root: str, files_per_trigger: int = 1,
                  **options) -> IngestConfig:
    """Ingest settings for draining a replayed topic folder once.

    State and per-batch shuffles get one partition per core of the session.
    """
    return IngestConfig(source=topic, root=root, available_now=True,
                        max_files_per_trigger=files_per_trigger,
                        state_partitions=spark.sparkContext.defaultParallelism,
                        source_options={"recursiveFileLookup": "true"}, **options)


def _ingest_run(spark: SparkSession, data_dir: str, **options) -> tuple[IngestTables, str]:
    use_utc(spark)
    root = run_folder(spark, "ingest")
    topic = f"{root}/topic"
    per_slice = fill_topic(spark, read_table(spark, data_dir, "sensor_messages"), topic)
    config = replay_config(spark, topic, f"{root}/tables", per_slice, **options)
    return run_ingest(spark, config), root


def ingest_sensor_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole ingest as a stream; one row per output with its final row count."""
    tables, _ = _ingest_run(spark, data_dir)
    return tables.row_counts(spark)


def stream_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Parquet archive after streaming every message: one row per message."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["archive"])
    return tables.read(spark, "archive")


def stream_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading history after streaming: one row per sensor and millisecond."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["detail"])
    return tables.read(spark, "detail")


def stream_last_reading_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last-arriving reading after streaming."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["last"])
    return tables.read(spark, "last")


def stream_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's last-arriving alarm after streaming."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["alarm"])
    return tables.read(spark, "alarm")


def stream_minute_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-minute summary table maintained by the stream."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["summary"])
    return tables.read(spark, "summary")


def stream_enriched_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-minute summary enriched with metadata as the stream runs."""
    meta = sensor_meta(spark, data_dir).persist()
    tables, _ = _ingest_run(spark, data_dir, outputs=["summary"], meta=meta)
    return tables.read(spark, "full_summary")


def stream_reading_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute reading counts and their moving average maintained by the stream."""
    tables, _ = _ingest_run(spark, data_dir, outputs=[], reading_counts=True)
    return tables.read(spark, "count")


def stream_debug_projection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print narrow views of readings and changed minutes; return the final minute view."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["summary"], debug=True)
    return tables.read(spark, "summary").select("serial_number", "time_bucket", "row_count")


def watermarked_minute_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute summary with a ten-minute lateness limit: each minute emitted once.

    Readings arriving after the watermark has passed their minute are
    dropped, which bounds the aggregation state.
    """
    tables, _ = _ingest_run(spark, data_dir, outputs=["summary"], watermark="10 minutes")
    return tables.read(spark, "summary")


def restart_ingest_stream_job(spark: SparkSession, data_dir: str,
                              stop_at: str = "2026-05-09 00:00:00") -> DataFrame:
    """Stop all outputs of the ingest at `stop_at`, restart them from their checkpoints, and return the summary."""
    use_utc(spark)
    root = run_folder(spark, "ingest_restart")
    topic = f"{root}/topic"
    messages = read_table(spark, data_dir, "sensor_messages")
    per_slice = fill_topic(spark, messages, topic, until=stop_at)
    run_ingest(spark, replay_config(spark, topic, f"{root}/tables", per_slice))
    per_slice = fill_topic(spark, messages, topic, since=stop_at)
    tables = run_ingest(spark, replay_config(spark, topic, f"{root}/tables", per_slice))
    return tables.read(spark, "summary")


def backfill_ingest_batch_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Build the ingest's six outputs in one batch over the whole message table.

    Each output becomes a new generation of its table, so a rerun replaces
    rather than duplicates it. Returns one row per output with its row count.
    """
    tables = IngestTables(root or f"{run_folder(spark, 'backfill')}/tables")
    load_tables(tables, message_table(spark, data_dir))
    return tables.row_counts(spark)


def backfill_then_stream_job(spark: SparkSession, data_dir: str, cut: str = "2026-05-09 12:00:30") -> DataFrame:
    """Load the messages before `cut` in one batch, stream the others into the same tables, and return the summary.

    The stream starts without a checkpoint, from the statistics of what the
    batch archived, so a minute that lies partly on each side is summed up whole.
    """
    use_utc(spark)
    root = run_folder(spark, "backfill_stream")
    messages = read_table(spark, data_dir, "sensor_messages")
    load_tables(IngestTables(f"{root}/tables"), messages.where(F.col("timestamp") < F.lit(cut).cast("timestamp")))
    per_slice = fill_topic(spark, messages, f"{root}/topic", since=cut)
    return run_ingest(spark, replay_config(spark, f"{root}/topic", f"{root}/tables", per_slice)).read(spark, "summary")


def recover_lost_checkpoint_job(spark: SparkSession, data_dir: str, lost_at: str = "2026-05-10 00:00:00",
                                kept_since: str = "2026-05-08 00:00:00") -> DataFrame:
    """Lose the checkpoints at `lost_at`, stream on with new ones, and count what the tables hold per sensor.

    The second run reads everything the topic still holds, from `kept_since`, and so sees
    many messages again. Archived readings must equal summarized ones.
    """
    use_utc(spark)
    root = run_folder(spark, "lost_checkpoint")
    messages = read_table(spark, data_dir, "sensor_messages")
    per_slice = fill_topic(spark, messages, f"{root}/topic", until=lost_at)
    run_ingest(spark, replay_config(spark, f"{root}/topic", f"{root}/tables", per_slice))
    per_slice = fill_topic(spark, messages, f"{root}/kept", since=kept_since)
    config = replay_config(spark, f"{root}/kept", f"{root}/tables", per_slice, checkpoints=f"{root}/new_checkpoints")
    return sensor_holdings(run_ingest(spark, config), spark)


def sensor_holdings(tables: IngestTables, spark: SparkSession) -> DataFrame:
    """Per sensor in `last`: what the archive, summary, detail, last and alarm tables hold of it."""
    def counted(output: str, column: str, value, name: str) -> DataFrame:
        return tables.read(spark, output, ["serial_number", column]).groupBy("serial_number").agg(value(column).cast("long").alias(name))

    found = tables.read(spark, "last").select("serial_number", F.col("ts").alias("last_ts"))
    for part in (counted("archive", "ts", F.count, "archived"), counted("summary", "row_count", F.sum, "summarized"),
                 counted("detail", "ts", F.count, "detail_rows"),
                 tables.read(spark, "alarm").select("serial_number", F.col("ts").alias("alarm_ts"))):
        found = found.join(part, "serial_number", "left")
    return found.select("serial_number", "archived", "summarized", "detail_rows", "last_ts", "alarm_ts")


def detail_history_compaction_job(spark: SparkSession, data_dir: str, every: int = 2) -> DataFrame:
    """The reading history after streaming, compacted after every `every` batches while the stream went on."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["detail"], compact_every=every)
    return tables.read(spark, "detail")


def stream_alarm_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alarm episodes kept up to date by the stream, with what ended each."""
    use_utc(spark)
    root = run_folder(spark, "alarm_episodes")
    per_slice = fill_topic(spark, read_table(spark, data_dir, "sensor_messages"), f"{root}/topic")
    tables = EpisodeTables(f"{root}/tables")
    config = replay_config(spark, f"{root}/topic", f"{root}/tables", per_slice)
    await_queries(spark, [start_alarm_stream(spark, config, "episodes", tables)])
    return tables.read(spark)


def alarm_notifications_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newly raised alarm, sent once to the alerts topic with the sensor's metadata."""
    use_utc(spark)
    root = run_folder(spark, "alarm_notifications")
    fill_topic(spark, read_table(spark, data_dir, "sensor_messages"), f"{root}/topic", single_files=True)
    tables = Notifications(f"{root}/tables", f"{root}/alerts", sensor_meta(spark, data_dir).persist())
    config = replay_config(spark, f"{root}/topic", f"{root}/tables")
    await_queries(spark, [start_alarm_stream(spark, config, "notifications", tables)])
    return tables.sent.read(spark)


def ingest_selected_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live status of every sensor: its latest reading and latest alarm, from an ingest of only these two."""
    tables, _ = _ingest_run(spark, data_dir, outputs=["last", "alarm"])

    def named(output: str) -> list:
        return [F.col(c).alias(f"{output}_{c}") for c in ("ts", "depth", "value")]

    last = tables.read(spark, "last").select("serial_number", "edge_id", *named("last"))
    return last.join(tables.read(spark, "alarm").select("serial_number", *named("alarm")), "serial_number", "left")


def ingest_enrich_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into the stored summaries, enrich them, publish the enriched table, and return what was sent.

    Each job works from the table that the one before it left, and fails the run when it fails.
    """
    use_utc(spark)
    root = run_folder(spark, "ingest_enrich_publish")
    tables = IngestTables(f"{root}/tables")
    tables.summary.replace(spark, summary_table_scan_job(spark, data_dir))
    per_slice = fill_topic(spark, read_table(spark, data_dir, "sensor_messages"), f"{root}/topic")
    tables = run_ingest(spark, replay_config(spark, f"{root}/topic", f"{root}/tables", per_slice))
    tables.full_summary.append(spark, enrich_summary(tables.summary.read(spark), sensor_meta(spark, data_dir)))
    return publish_stored(spark, tables, f"{root}/full_summary_topic")


def publish_stored(spark: SparkSession, tables: IngestTables, topic: str) -> DataFrame:
    """Send every row of the stored enriched table as a message, and return the rows that the topic holds."""
    publish_rows(tables.full_summary.read(spark), topic, "full_summary", "row_text", key_columns=FULL_SUMMARY_COLUMNS)
    return spark.read.parquet(topic).select(*FULL_SUMMARY_COLUMNS)
