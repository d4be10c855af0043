"""Alarm episodes and alarm notifications kept up to date by streams.

Both keep what they need of earlier readings in keyed tables, laid out by day, and
write each micro-batch's results as one batch. A batch that is processed again after
a restart reads the tables as they were before it and writes the same
rows again, so nothing is lost, doubled or sent twice.

There is no lateness limit. A late or corrected reading can lengthen, join, split
or remove episodes: those near the sensor's changed hours are computed anew from
the stored readings, and those no longer found are struck out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemetra.functions.text import is_alarm
from telemetra.operators.episodes import alarm_episodes
from telemetra.operators.keyed import latest_per_key
from telemetra.operators.readings import accepted, alarms, keyed_readings, parse_messages
from telemetra.schemas import ALARM_GAP, ALARM_THRESHOLD, ARRIVAL_ORDER, DETAIL_KEY, META_COLUMNS
from telemetra.session import materialize, use_utc
from telemetra.sources.messages import decode_messages, stream_messages
from telemetra.sources.tables import KeyedTable
from telemetra.sources.topics import publish_rows
from telemetra.streaming.ingest import IngestConfig, IngestTables, trigger

NOTIFICATION_COLUMNS = ["serial_number", "ts", "edge_id", "depth", "value", *META_COLUMNS[1:]]
EPISODE_COLUMNS = ["serial_number", "start_ts", "end_ts", "readings", "max_value", "ended"]
EPISODE_SCHEMA = "serial_number string, start_ts timestamp, end_ts timestamp, readings long, max_value double, ended boolean"
READINGS_SCHEMA = "serial_number string, ts timestamp, value double, timestamp timestamp, partition int, offset long, day date"
SEEN_SCHEMA = "serial_number string, slot long, first_ts timestamp, last_ts timestamp, day date"
# Sensor hours, about 100 bytes each, that are sent to every executor rather than shuffled with the readings.
MOST_BROADCAST = 300_000


def _gap() -> Column:
    return F.expr(f"INTERVAL {ALARM_GAP}")


def _slot_length() -> Column:
    """The gap limit in microseconds."""
    return F.unix_micros(F.timestamp_seconds(F.lit(0)) + _gap())


def _days(rows: DataFrame) -> tuple:
    """First and last day of the readings in `rows`."""
    return rows.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()


def _hours(first: Column, last: Column) -> Column:
    """Every hour that a period touches, one row each."""
    return F.explode(F.sequence(F.date_trunc("hour", first), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR"))).alias("hour")


class EpisodeTables:
    """The episode table and the readings it is made of."""

    def __init__(self, root: str):
        self.readings = KeyedTable(f"{root}/episode_readings", DETAIL_KEY, ARRIVAL_ORDER, ["serial_number", "ts", "value"], "day")
        self.episodes = KeyedTable(f"{root}/alarm_episodes", ["serial_number", "start_ts"], (), EPISODE_COLUMNS)
        self.clock = KeyedTable(f"{root}/newest_reading", ["clock"], ["ts"])

    def all(self) -> list[KeyedTable]:
        return [self.readings, self.episodes, self.clock]

    def update(self, readings: DataFrame, batch_id: int, threshold: float = ALARM_THRESHOLD) -> None:
        """Take in a micro-batch of keyed readings and revise the episodes that it touches."""
        spark = readings.sparkSession
        self.readings.write_batch(readings.select("serial_number", "ts", "value", *ARRIVAL_ORDER, F.to_date("ts").alias("day")), batch_id)
        changed = self.readings.read_batch(spark, self.readings.writer_batch(batch_id), READINGS_SCHEMA)
        touched = materialize(changed.groupBy("serial_number", F.date_trunc("hour", "ts").alias("hour"))
                              .agg(F.max("ts").alias("ts"), F.max(is_alarm("value", threshold)).alias("alarm")))
        self.clock.write_batch(touched.agg(F.max("ts").alias("ts")).where("ts is not null").select(F.lit(0).alias("clock"), "ts"), batch_id)

        # Episodes that begin or end within the gap limit of a changed hour may change; others can't.
        near = materialize(touched.select("serial_number", "alarm", _hours(F.col("hour") - _gap(), F.col("hour") + F.expr("INTERVAL 1 HOUR") + _gap()))
                           .groupBy("serial_number", "hour").agg(F.max("alarm").alias("alarm")))
        before = self.episodes.read(spark, EPISODE_SCHEMA, before=batch_id).where("readings > 0")
        old = materialize(self._near(before, near))
        # Every alarm is a new one or part of a stored episode, so no other hours need to be read.
        wanted = materialize(near.where("alarm").select("serial_number", "hour").unionByName(
            old.select("serial_number", _hours(F.col("start_ts") - _gap(), F.col("end_ts") + _gap()))).distinct())

        first, last, hours = wanted.agg(F.min(F.to_date("hour")), F.max(F.to_date("hour")), F.count("*")).first()
        if not hours:
            self.episodes.write_batch(old, batch_id)
            return
        stored = (self.readings.history(spark).where(F.col("day").between(F.lit(first), F.lit(last)))
                  .withColumn("hour", F.date_trunc("hour", "ts"))
                  .join(F.broadcast(wanted) if hours <= MOST_BROADCAST else wanted, ["serial_number", "hour"], "left_semi"))
        around = latest_per_key(stored, DETAIL_KEY, self.readings.order_by, self.readings.columns)
        new = materialize(self._near(alarm_episodes(around, ALARM_GAP, threshold, with_ended=True), near))
        gone = (old.join(new, ["serial_number", "start_ts"], "left_anti").withColumn("readings", F.lit(0).cast("long")))
        self.episodes.write_batch(new.unionByName(gone.select(*new.columns)), batch_id)

    @staticmethod
    def _near(episodes: DataFrame, near: DataFrame) -> DataFrame:
        """Episodes that touch one of the hours in `near`."""
        found = episodes.select("*", _hours(F.col("start_ts"), F.col("end_ts"))).join(near, ["serial_number", "hour"], "left_semi")
        return found.drop("hour").dropDuplicates(["serial_number", "start_ts"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Current episodes, with `ended_by`: normal, gap, or NULL while an episode may still go on."""
        now = self.clock.read(spark).select(F.max("ts")).scalar()
        ended_by = F.when(F.col("ended"), "normal").when(F.col("end_ts") + _gap() <= now, "gap")
        return self.episodes.read(spark).where("readings > 0").withColumn("ended_by", ended_by).drop("ended")


class Notifications:
    """Newly raised alarms, sent once each, and the alarm readings seen so far.

    Time is divided into slots as long as the gap limit. Of earlier batches, a
    slot's first and last alarm time tell whether one lies within the limit of a
    new alarm: any alarm in the same slot does, and in the slots beside it the nearest.
    """

    def __init__(self, root: str, topic: str, meta: DataFrame, transport: str = "parquet"):
        self.sent = KeyedTable(f"{root}/alarm_notifications", DETAIL_KEY, (), NOTIFICATION_COLUMNS)
        self.seen = KeyedTable(f"{root}/seen_alarms", ["serial_number", "slot"], (), ["serial_number", "slot", "first_ts", "last_ts"], "day")
        self.topic, self.meta, self.transport = topic, meta, transport

    def all(self) -> list[KeyedTable]:
        return [self.sent, self.seen]

    @staticmethod
    def _slot(ts: str) -> Column:
        return F.floor(F.unix_micros(ts) / _slot_length()).cast("long")

    def new_alarms(self, found: DataFrame, seen: DataFrame) -> DataFrame:
        """Alarm readings without any earlier-arrived one of their sensor within the gap limit."""
        arrival = F.struct(*ARRIVAL_ORDER)
        first = (found.withColumn("arrival", arrival).groupBy("serial_number", "slot")
                 .agg(F.min_by(F.struct("edge_id", "ts", "depth", "value", "arrival"), "arrival").alias("first"))
                 .select("serial_number", "slot", "first.*"))
        long_ago = F.struct(F.timestamp_seconds(F.lit(0)).alias("timestamp"), F.lit(-1).alias("partition"), F.lit(-1).cast("long").alias("offset"))
        earlier = (found.select("serial_number", "slot", F.col("ts").alias("other"), arrival.alias("came"))
                   .unionByName(seen.select("serial_number", "slot", F.explode(F.array("first_ts", "last_ts")).alias("other"), long_ago.alias("came")))
                   .select("serial_number", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot"), "other", "came"))
        first, earlier = first.alias("new"), earlier.alias("old")
        near = (F.col("old.other") > F.col("new.ts") - _gap()) & (F.col("old.other") < F.col("new.ts") + _gap())
        return first.join(earlier, (F.col("new.serial_number") == F.col("old.serial_number")) & (F.col("new.slot") == F.col("old.slot"))
                          & near & (F.col("old.came") < F.col("new.arrival")), "left_anti")

    def update(self, readings: DataFrame, batch_id: int, threshold: float = ALARM_THRESHOLD) -> None:
        """Announce the new alarms among a micro-batch of keyed readings."""
        spark = readings.sparkSession
        found = materialize(alarms(readings, threshold).withColumn("slot", self._slot("ts")))
        first, last = _days(found)
        near = F.lit(False) if first is None else F.col("day").between(F.date_sub(F.lit(first), 1), F.date_add(F.lit(last), 1))
        seen = materialize(self.seen.read(spark, SEEN_SCHEMA, where=near, before=batch_id))
        rows = self.new_alarms(found, seen).join(self.meta, "serial_number", "left").select(*NOTIFICATION_COLUMNS)
        self.sent.write_batch(rows, batch_id)
        sent = self.sent.read_batch(spark, self.sent.writer_batch(batch_id))
        publish_rows(sent, f"{self.topic}/batch={self.sent.writer_batch(batch_id)}" if self.transport == "parquet" else self.topic,
                     "alerts", "json", self.transport, mode="overwrite")

        now = found.groupBy("serial_number", "slot").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        known = seen.select("serial_number", "slot", F.col("first_ts").alias("f"), F.col("last_ts").alias("l"))
        self.seen.write_batch(now.join(known, ["serial_number", "slot"], "left").select(
            "serial_number", "slot", F.least("first_ts", "f").alias("first_ts"), F.greatest("last_ts", "l").alias("last_ts"),
            F.to_date(F.timestamp_micros(F.col("slot") * _slot_length())).alias("day")), batch_id)


def start_alarm_stream(spark: SparkSession, config: IngestConfig, name: str, tables: EpisodeTables | Notifications) -> StreamingQuery:
    """Keep `tables` up to date from the topic, with a checkpoint of its own called `name`.

    Notifications need their batches in the order of arrival, as a topic delivers them.
    """
    use_utc(spark)
    IngestTables(config.root, checkpoints=config.checkpoints).join_in(spark, name, tables.all())
    messages = stream_messages(spark, config.source, config.topic, config.fmt, config.starting,
                               config.max_files_per_trigger, config.source_options)
    readings = keyed_readings(accepted(parse_messages(decode_messages(messages))))
    writer = (readings.writeStream.foreachBatch(lambda batch, batch_id: tables.update(batch, batch_id, config.threshold))
              .option("checkpointLocation", f"{config.checkpoints or config.root + '/_checkpoints'}/{name}"))
    return trigger(writer, config.every, config.available_now).start()
