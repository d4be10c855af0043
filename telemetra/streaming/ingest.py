"""The telemetry ingest as Structured Streaming queries.

One message stream feeds every output:

* archive: a Parquet file sink appending every parsed message (repeats and
  rejects included), on a slow trigger so that files stay large;
* detail, last, alarm and rejects: each micro-batch's rows (for last and alarm
  the latest arrival of each sensor), as one write of the output's table;
* summary: a stateful per-sensor, per-minute aggregation in update mode,
  whose changed rows replace the stored ones; without a watermark its state
  is never evicted, so late readings always revise their minute;
* optional: the summary enriched with static metadata, the fleet-wide
  per-minute reading counts with their moving average, and narrow views
  for debugging, written as lines of text.

Only the queries that the chosen outputs need are started.

Each output has its own checkpoint; writes are idempotent per batch id, so a
restart resumes offsets and state and a replayed batch changes nothing. An
output without a checkpoint adds to the tables that are there. The archive then tells
which messages are known: they are not archived or counted again, and the summary
starts from its statistics. So the stream can carry on from a backfill, survive the
loss of its checkpoints, and take up a new output.

With `compact_every`, tables are compacted while the stream writes to them.
Arrival order (broker timestamp, partition, offset) decides "last", so the
tables do not depend on how messages are split into micro-batches.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from threading import Thread

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from telemetra.operators.enrich import enrich_summary
from telemetra.operators.keyed import latest_per_key, retain
from telemetra.operators.readings import (
    PARSED_COLUMNS, accepted, alarms, keyed_readings, parse_messages, rejects,
)
from telemetra.operators.summary import continued_summary, counts_with_average, summary_parts, window_summary
from telemetra.schemas import (
    ALARM_KEY, ALARM_THRESHOLD, ARRIVAL_ORDER, COUNT_COLUMNS, COUNT_KEY, DETAIL_KEY,
    DETAIL_TTL_SECONDS, FULL_SUMMARY_COLUMNS,
    KEYED_READING_COLUMNS, LAST_KEY, SUMMARY_COLUMNS, SUMMARY_KEY,
)
from telemetra.session import use_utc
from telemetra.sources.files import COMPRESSION, make_folder, matching, numbers
from telemetra.sources.messages import decode_messages, stream_messages
from telemetra.sources.tables import KeyedTable

STORED_READING_COLUMNS = [*KEYED_READING_COLUMNS, *ARRIVAL_ORDER]
OUTPUTS = ["archive", "detail", "last", "alarm", "summary", "rejects"]
READING_OUTPUTS = ("detail", "last", "alarm", "rejects")


@dataclass
class IngestConfig:
    """Where the ingest reads, where it keeps its tables, and how it triggers."""

    source: str
    root: str
    fmt: str = "parquet"
    topic: str = "stream_ts"
    starting: str = "earliest"
    max_files_per_trigger: int | None = None
    archive_every: str = "240 seconds"
    every: str | None = None
    available_now: bool = False
    watermark: str | None = None
    threshold: float = ALARM_THRESHOLD
    outputs: Sequence[str] = tuple(OUTPUTS)
    meta: DataFrame | None = None
    reading_counts: bool = False
    debug: bool = False
    state_store: str = "rocksdb"
    state_partitions: int | None = None
    detail_ttl_seconds: int = DETAIL_TTL_SECONDS
    last_by: str = "arrival"
    compact_every: int | None = None
    checkpoints: str | None = None
    source_options: dict[str, str] = field(default_factory=dict)


class IngestTables:
    """The ingest's output tables and checkpoints under one root folder.

    History rows carry `written_at`, the time their batch was written; they
    expire `detail_ttl_seconds` after their last write, like a table TTL.
    """

    def __init__(self, root: str, detail_ttl_seconds: int = DETAIL_TTL_SECONDS,
                 last_by: str = "arrival", checkpoints: str | None = None):
        self.root = root.rstrip("/")
        self.checkpoints = checkpoints or f"{self.root}/_checkpoints"
        self.detail_ttl_seconds = detail_ttl_seconds
        # "arrival": the last-written reading wins; "event_time": the newest ts wins.
        self.last_order = ARRIVAL_ORDER if last_by == "arrival" else ["ts", *ARRIVAL_ORDER]
        self.archive = f"{self.root}/archive"
        self.backfill = KeyedTable(f"{self.archive}/loaded", ["partition", "offset"])
        self.rejects = KeyedTable(f"{self.root}/rejects", ["partition", "offset"])
        self.debug_readings = f"{self.root}/debug_readings"
        self.debug_minutes = f"{self.root}/debug_minutes"
        self.detail = KeyedTable(f"{self.root}/sensor_detail", DETAIL_KEY, ARRIVAL_ORDER,
                                 KEYED_READING_COLUMNS)
        self.last = KeyedTable(f"{self.root}/last", LAST_KEY, self.last_order, KEYED_READING_COLUMNS)
        self.alarm = KeyedTable(f"{self.root}/sensor_alarm", ALARM_KEY, ARRIVAL_ORDER,
                                KEYED_READING_COLUMNS)
        self.summary = KeyedTable(f"{self.root}/sensor_summary", SUMMARY_KEY, (), SUMMARY_COLUMNS)
        self.full_summary = KeyedTable(f"{self.root}/sensor_full_summary", SUMMARY_KEY, (),
                                       FULL_SUMMARY_COLUMNS)
        self.counts = KeyedTable(f"{self.root}/minute_counts", ["ts"], (), ["ts", "count"])
        self.count = KeyedTable(f"{self.root}/count", COUNT_KEY, (), COUNT_COLUMNS)
        self.compactors: list[Compactor] = []

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoints}/{name}"

    def join_in(self, spark: SparkSession, output: str, written: Sequence[KeyedTable]) -> int:
        """Make ready for a stream of `output`: its writer number, with the tables it writes pinned to it.

        The number is kept in the output's checkpoint. With a new checkpoint, the stream
        gets a new one and so adds to what the tables hold. Noted beside
        it is how far the archive had come, for outputs that must not take a
        message twice; the summary also takes its statistics from there.
        """
        checkpoint = self.checkpoint(output)
        known = numbers(spark, checkpoint, "writer")
        if known:
            number = known[0]
        elif output == "archive":
            number = max(numbers(spark, self.archive, "stream"), default=-1) + 1
        else:
            number = max(table.next_writer(spark) for table in written)
        for table in written:
            table.pin(spark, number)
        archived = self.archived(spark) if not known and output in ("archive", "summary") else None
        if archived is not None:
            (archived.groupBy("partition").agg(F.max("offset").alias("known"))
             .write.mode("overwrite").parquet(f"{checkpoint}/known"))
            if output == "summary":
                summary_parts(accepted(archived)).write.mode("overwrite").parquet(f"{checkpoint}/parts")
        if not known:
            make_folder(spark, f"{checkpoint}/writer={number}")
        return number

    def unknown(self, messages: DataFrame, output: str) -> DataFrame:
        """Messages behind the point up to which the archive had come when `output` started."""
        known, spark = f"{self.checkpoint(output)}/known", messages.sparkSession
        if not matching(spark, f"{known}/_SUCCESS"):
            return messages
        # One row for each partition of the topic.
        return (messages.join(spark.read.parquet(known), "partition", "left")
                .where(F.col("known").isNull() | (F.col("offset") > F.col("known"))).drop("known"))

    def minute_summary(self, readings: DataFrame, watermark: str | None) -> DataFrame:
        """The streamed minute summary, continued from the archive's statistics where there were any."""
        parts, spark = f"{self.checkpoint('summary')}/parts", readings.sparkSession
        if watermark or not matching(spark, f"{parts}/_SUCCESS"):
            return window_summary(readings, "1 minute", watermark)
        return continued_summary(readings, spark.readStream.schema(spark.read.parquet(parts).schema).parquet(parts))

    def read(self, spark: SparkSession, output: str, columns: Sequence[str] | None = None) -> DataFrame:
        """Current content of one output, or only some of its columns."""
        if output == "archive":
            archived = self.archived(spark)
            if archived is None:
                raise FileNotFoundError(f"{self.archive} has no data")
            return archived.select(*columns or archived.columns)
        if output == "detail":
            columns = columns or KEYED_READING_COLUMNS
            return self.detail_with_write_time(spark, columns=columns).select(*columns)
        return getattr(self, output).read(spark, columns=columns)

    def archived(self, spark: SparkSession) -> DataFrame | None:
        """Every archived message: those loaded in a batch, and those of each stream; None without any."""
        parts = [spark.read.parquet(f"{self.archive}/stream={n}") for n in numbers(spark, self.archive, "stream")
                 if matching(spark, f"{self.archive}/stream={n}/_spark_metadata/*")]
        if self.backfill.generation(spark) >= 0:
            parts.append(self.backfill.history(spark))
        found = None
        for part in parts:
            part = part.select(*PARSED_COLUMNS)
            found = part if found is None else found.unionByName(part)
        return found

    def detail_with_write_time(self, spark: SparkSession, as_of: Column | None = None,
                               columns: Sequence[str] = KEYED_READING_COLUMNS) -> DataFrame:
        """Live history rows with `written_at`: written less than the lifetime before `as_of` (now)."""
        history = self.detail.history(spark)
        latest = latest_per_key(history, DETAIL_KEY, self.detail.order_by, [*columns, "written_at"])
        now = as_of if as_of is not None else F.current_timestamp()
        return retain(latest, now, self.detail_ttl_seconds, "written_at")

    def row_counts(self, spark: SparkSession) -> DataFrame:
        """One row per output: its name and current row count."""
        rows = [(name, self.read(spark, name).count()) for name in OUTPUTS]
        return spark.createDataFrame(rows, "output string, rows bigint")


def output_rows(output: str, parsed: DataFrame, tables: IngestTables, threshold: float = ALARM_THRESHOLD) -> DataFrame:
    """What parsed messages add to one of detail, last, alarm and rejects.

    History rows are added as they arrive: nearly all have a key of their own, and readers
    take the latest of the others. In last and alarm there is one row per sensor.
    """
    if output == "rejects":
        return rejects(parsed)
    keyed = keyed_readings(accepted(parsed))
    if output == "detail":
        return keyed.select(*STORED_READING_COLUMNS, F.current_timestamp().alias("written_at"))
    if output == "last":
        return latest_per_key(keyed, LAST_KEY, tables.last_order).select(*STORED_READING_COLUMNS)
    return latest_per_key(alarms(keyed, threshold), ALARM_KEY, ARRIVAL_ORDER).select(*STORED_READING_COLUMNS)


def load_tables(tables: IngestTables, messages: DataFrame) -> None:
    """Fill the six outputs from past messages in one batch, replacing what an earlier load left.

    For tables that no stream has written to yet. The parsed messages are written first,
    as the archive; every other output is derived from there, so the
    messages are parsed once and a lost executor recomputes from files.
    """
    spark = messages.sparkSession
    tables.backfill.replace(spark, parse_messages(decode_messages(messages)))
    logged = tables.backfill.history(spark).drop("batch_id")
    for output in READING_OUTPUTS:
        getattr(tables, output).replace(spark, output_rows(output, logged, tables))
    tables.summary.replace(spark, window_summary(accepted(logged), "1 minute").select(*SUMMARY_COLUMNS))


class Compactor:
    """Compacts a table beside the stream that writes to it, after every `every` batches.

    A compaction runs while the next batches are written; when the next one
    is due, the stream waits for it. One that fails leaves the table as it was
    and is tried again.
    """

    def __init__(self, table: KeyedTable, every: int | None):
        self.table, self.every, self.running = table, every, None

    def before(self, spark: SparkSession, batch_id: int) -> None:
        """Called before a batch is written."""
        if self.every and batch_id > 0 and batch_id % self.every == 0:
            self.finish()
            self.running = Thread(target=self._compact, args=[spark])
            self.running.start()

    def _compact(self, spark: SparkSession) -> None:
        try:
            self.table.compact(spark)
        except Exception:
            logging.getLogger(__name__).exception("compaction of %s failed; the table is unchanged", self.table.path)

    def finish(self) -> None:
        if self.running is not None:
            self.running.join()


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_state_store(spark: SparkSession, config: IngestConfig) -> None:
    """Choose the state store for queries started next.

    Without a watermark the summary keeps one state row per sensor and
    minute forever. RocksDB keeps that state on local disk rather than the
    executor heap, and changelog checkpointing uploads only what changed in
    each batch. The choice is fixed by a query's first checkpoint.
    """
    if config.state_store == "rocksdb":
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


def refresh_moving_average(changed: DataFrame, batch_id: int, tables: IngestTables) -> None:
    """Rewrite the count table from the earliest minute whose count changed.

    A minute's moving average depends on it and the preceding non-empty
    minutes, so no average before the earliest changed minute can change.
    The per-minute count table has one row per minute, a size set by the
    time span, not by the message volume.
    """
    first = changed.agg(F.min("ts")).first()[0]
    if first is None:
        return
    spark = changed.sparkSession
    averaged = counts_with_average(tables.counts.read(spark))
    tables.count.write_batch(averaged.where(F.col("ts") >= F.lit(first)), batch_id)


def trigger(writer, every: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    if every:
        return writer.trigger(processingTime=every)
    return writer


def write_archive(parsed: DataFrame, path: str, checkpoint: str, every: str | None = "240 seconds",
                  available_now: bool = False) -> StreamingQuery:
    """Append every parsed message, rejects included, to a Parquet archive folder.

    A file sink on a slow trigger keeps files large. Its commit log makes a
    restart add no duplicate files; readers of the folder see only
    committed files.
    """
    writer = (parsed.select(*PARSED_COLUMNS).writeStream.format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint).option("compression", COMPRESSION)
              .outputMode("append"))
    return trigger(writer, every, available_now).start()


def write_keyed(updates: DataFrame, table: KeyedTable, checkpoint: str,
                output_mode: str = "update", every: str | None = None,
                available_now: bool = False,
                also: Callable[[DataFrame, int], None] | None = None,
                compactor: Compactor | None = None) -> StreamingQuery:
    """Write each micro-batch of `updates` as one batch of a keyed table.

    In update mode a stateful aggregation emits only the rows that changed,
    with their new totals, so each key's newest write is its current row.
    `also` receives the same (cached) micro-batch, for outputs derived from
    it. A replayed batch id overwrites its own batch, so restarts are safe.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if compactor is not None:
            compactor.before(batch.sparkSession, batch_id)
        if also is None:
            table.write_batch(batch, batch_id)
            return
        changed = batch.persist()
        try:
            table.write_batch(changed, batch_id)
            also(changed, batch_id)
        finally:
            changed.unpersist()

    writer = (updates.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return trigger(writer, every, available_now).start()


def debug_lines(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every row's chosen columns as one line of JSON text, untruncated."""
    return df.select(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("line"))


def debug_stream(stream: DataFrame, columns: Sequence[str], path: str, checkpoint: str,
                 every: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Print a narrow projection of all rows of a stream as text files, written by the executors."""
    writer = (debug_lines(stream, columns).writeStream.format("text")
              .option("path", path).option("checkpointLocation", checkpoint))
    return trigger(writer, every, available_now).start()


def start_ingest(spark: SparkSession, config: IngestConfig) -> tuple[IngestTables, list[StreamingQuery]]:
    """Start the queries that `config.outputs` needs; returns the tables and the running queries.

    `state_partitions` sets the shuffle partitioning of the stateful and
    per-batch work. Each query keeps the settings of the moment it starts
    (its first checkpoint fixes the state partitioning), so the session's
    own value is restored afterwards.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if config.state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(config.state_partitions))
    try:
        return _start_queries(spark, config)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _start_queries(spark: SparkSession, config: IngestConfig) -> tuple[IngestTables, list[StreamingQuery]]:
    use_utc(spark)
    use_state_store(spark, config)
    if config.last_by not in ("arrival", "event_time"):
        raise ValueError("last_by must be 'arrival' or 'event_time'")
    tables = IngestTables(config.root, config.detail_ttl_seconds, config.last_by, config.checkpoints)
    unknown = set(config.outputs) - set(OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs: {sorted(unknown)}")
    outputs, meta, debug = tuple(config.outputs), config.meta, config.debug
    written: dict[str, list[KeyedTable]] = {name: [getattr(tables, name)] for name in READING_OUTPUTS if name in outputs}
    if "summary" in outputs or meta is not None or debug:
        written["summary"] = [tables.summary, tables.full_summary]
    if config.reading_counts:
        written["count"] = [tables.counts, tables.count]
    if "archive" in outputs:
        written["archive"] = []
    # Before any query starts, since the archive tells what is known.
    writers = {name: tables.join_in(spark, name, of) for name, of in written.items()}

    every, now, threshold = config.every, config.available_now, config.threshold
    decoded = decode_messages(stream_messages(spark, config.source, config.topic, config.fmt, config.starting,
                                              config.max_files_per_trigger, config.source_options))
    parsed = parse_messages(decoded)
    queries = []

    def compactor(table: KeyedTable) -> Compactor:
        tables.compactors.append(Compactor(table, config.compact_every))
        return tables.compactors[-1]

    if "archive" in written:
        # The archive reads the topic without a per-trigger file limit: each
        # trigger (every `archive_every`, or once when draining) writes one set
        # of large files.
        archive_source = decode_messages(stream_messages(spark, config.source, config.topic, config.fmt,
                                                         config.starting, None, config.source_options))
        queries.append(write_archive(parse_messages(tables.unknown(archive_source, "archive")),
                                     f"{tables.archive}/stream={writers['archive']}",
                                     tables.checkpoint("archive"), config.archive_every, now))

    def write_output(name: str) -> StreamingQuery:
        table = getattr(tables, name)
        compaction = compactor(table)

        def write(batch: DataFrame, batch_id: int) -> None:
            compaction.before(batch.sparkSession, batch_id)
            table.write_batch(output_rows(name, batch, tables, threshold), batch_id)

        writer = parsed.writeStream.foreachBatch(write).option("checkpointLocation", tables.checkpoint(name))
        return trigger(writer, every, now).start()

    queries += [write_output(name) for name in READING_OUTPUTS if name in written]

    def summary_outputs(changed: DataFrame, batch_id: int) -> None:
        if meta is not None:
            tables.full_summary.write_batch(enrich_summary(changed, meta), batch_id)
        if debug:
            (debug_lines(changed, ["serial_number", "time_bucket", "row_count"])
             .write.mode("overwrite").text(f"{tables.debug_minutes}/batch_id={batch_id}"))

    if "summary" in written:
        readings = accepted(parse_messages(tables.unknown(decoded, "summary")))
        queries.append(write_keyed(tables.minute_summary(readings, config.watermark), tables.summary,
                                   tables.checkpoint("summary"), "append" if config.watermark else "update", every, now,
                                   summary_outputs if meta is not None or debug else None, compactor(tables.summary)))

    if config.reading_counts:
        counts = (accepted(parsed).groupBy(F.window("ts", "1 minute").start.alias("ts"))
                  .agg(F.count("ts").alias("count")))
        queries.append(write_keyed(counts, tables.counts, tables.checkpoint("count"),
                                   "update", every, now,
                                   also=lambda changed, bid: refresh_moving_average(changed, bid, tables)))

    if debug:
        queries.append(debug_stream(parsed, ["serial_number", "ts"], tables.debug_readings,
                                    tables.checkpoint("debug_readings"), every, now))
    return tables, queries


def await_queries(spark: SparkSession, queries: list[StreamingQuery],
                  poll_seconds: int = 2) -> None:
    """Wait until every query ends. When any fails, stop all of them and re-raise.

    Only these queries are watched: a failure of another query in the same
    session is not theirs to report.
    """
    try:
        while True:
            for q in queries:
                error = q.exception()
                if error is not None:
                    raise error
            active = [q for q in queries if q.isActive]
            if not active:
                return
            try:
                active[0].awaitTermination(poll_seconds)
            except StreamingQueryException:
                continue
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


def run_ingest(spark: SparkSession, config: IngestConfig) -> IngestTables:
    """Start the ingest and wait for it to end (for `available_now` runs and backfills)."""
    tables, queries = start_ingest(spark, config)
    await_queries(spark, queries)
    for compactor in tables.compactors:
        compactor.finish()
    return tables
