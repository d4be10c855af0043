"""Streams that add to existing tables, compaction beside a writer, and alarms kept up to date."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from support import data_dir
from telemetra.operators.episodes import alarm_episodes
from telemetra.operators.readings import accepted, keyed_readings, parse_messages, sensor_detail
from telemetra.operators.summary import window_summary
from telemetra.plans.common import sensor_meta
from telemetra.plans.streams import fill_topic, replay_config
from telemetra.schemas import MESSAGE_SCHEMA
from telemetra.sources.messages import decode_messages, read_table
from telemetra.sources.tables import KeyedTable
from telemetra.streaming.alarms import EpisodeTables, Notifications
from telemetra.streaming.ingest import IngestTables, output_rows, run_ingest
from test_streaming import _assert_tables_equal

SCHEMA = "k string, v int"


def rows_of(table, spark):
    return sorted((r.k, r.v) for r in table.read(spark).collect())


def test_writers_with_new_numbers_add_to_a_table(spark, scratch_dir):
    first = KeyedTable(f"{scratch_dir}/t", ["k"])
    first.pin(spark, first.next_writer(spark))
    first.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), 0)
    second = KeyedTable(f"{scratch_dir}/t", ["k"])
    second.pin(spark, second.next_writer(spark))
    second.write_batch(spark.createDataFrame([("b", 2), ("c", 2)], SCHEMA), 0)
    assert rows_of(second, spark) == [("a", 1), ("b", 2), ("c", 2)]
    second.append(spark, spark.createDataFrame([("c", 3)], SCHEMA))
    assert rows_of(second, spark) == [("a", 1), ("b", 2), ("c", 3)]


def test_reading_some_columns_opens_no_others(spark, scratch_dir):
    tables = IngestTables(scratch_dir)
    readings = accepted(parse_messages(decode_messages(spark.createDataFrame(made_up_messages(4), MESSAGE_SCHEMA))))
    history = output_rows("detail", readings, tables)
    assert "Exchange" not in history._jdf.queryExecution().toString()
    tables.detail.write_batch(history, 0)
    found = tables.read(spark, "detail", ["serial_number"])
    assert found.columns == ["serial_number"] and found.count() == sensor_detail(readings).count() < readings.count()
    assert "edge_id" not in found._jdf.queryExecution().executedPlan().toString()


def test_compaction_beside_a_writer(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/t", ["k"], part_by="part")
    table.pin(spark)

    def write(batch, *rows):
        table.write_batch(spark.createDataFrame(list(rows), SCHEMA).withColumn("part", F.ascii("k")), batch)

    assert not table.compact(spark)
    write(0, ("a", 0), ("b", 0))
    write(1, ("b", 1))
    # A compaction that stops half-way leaves rows without the marker that ends a write.
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        table.compact(spark, keep=F.col("k") == "a")
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert rows_of(table, spark) == [("a", 0), ("b", 1)]
    assert table.compact(spark) and not table.compact(spark)
    assert rows_of(table, spark) == [("a", 0), ("b", 1)] and table.history(spark).count() == 2
    write(1, ("b", 1))
    write(2, ("a", 2))
    assert rows_of(table, spark) == [("a", 2), ("b", 1)] and table.history(spark).count() == 3
    assert [r.k for r in table.read(spark, where=F.col("part") == ord("b")).collect()] == ["b"]
    assert {r.v for r in table.read(spark, before=2).collect()} == {0, 1}


def test_spans_behind_a_snapshot_are_not_listed(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr("telemetra.sources.tables.SPAN", 2)
    table = KeyedTable(f"{scratch_dir}/t", ["k"])
    table.pin(spark)
    for batch in range(5):
        table.write_batch(spark.createDataFrame([("a", batch)], SCHEMA), batch)
    table.compact(spark)
    table.write_batch(spark.createDataFrame([("b", 5)], SCHEMA), 5)
    listed = []
    monkeypatch.setattr("telemetra.sources.tables.matching",
                        lambda s, pattern, found=__import__("telemetra.sources.files", fromlist=["x"]).matching:
                        listed.append(pattern) or found(s, pattern))
    assert rows_of(table, spark) == [("a", 4), ("b", 5)]
    assert [p for p in listed if "span=" in p] == [f"{table.path}/gen=0/span={{2}}/batch_id=*/_SUCCESS"]


def test_new_checkpoints_and_a_new_output_lose_nothing(spark, scratch_dir):
    messages = read_table(spark, data_dir("sf0.001"), "sensor_messages")
    root, cut, since = f"{scratch_dir}/tables", "2026-05-08 10:00:30", "2026-05-07 00:00:00"
    fill_topic(spark, messages, f"{scratch_dir}/a", slices=2, until=cut)
    outputs = ["archive", "detail", "last", "alarm", "rejects"]
    run_ingest(spark, replay_config(spark, f"{scratch_dir}/a", root, outputs=outputs))
    # The checkpoints are lost, the topic no longer holds the first days, and the summary is new.
    fill_topic(spark, messages, f"{scratch_dir}/b", slices=2, since=since)
    tables = run_ingest(spark, replay_config(spark, f"{scratch_dir}/b", root, checkpoints=f"{scratch_dir}/new", compact_every=1))
    _assert_tables_equal(spark, tables, messages)


# Made-up readings of two sensors over two hours: alarms, normal values, late ones and corrections.
def made_up_messages(seed: int) -> list[tuple]:
    rng, start = random.Random(seed), datetime(2026, 5, 4, 23, 0)
    rows = []
    for i in range(400):
        ts = start + timedelta(seconds=rng.randrange(0, 7200, 40))
        value = rng.choice(["150", "120.5", "130", "20", "NaN", ""])
        rows.append((None, f"e;s{rng.randrange(2)};0;{ts};1;{value}".encode(), "stream_ts", i % 3, i, start + timedelta(days=1, seconds=i // 2)))
    return rows


def batches(spark, seed, cuts):
    rows = made_up_messages(seed)
    for first, last in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        ordered = sorted(rows, key=lambda r: (r[5], r[3], r[4]))[first:last]
        yield keyed_readings(accepted(parse_messages(decode_messages(spark.createDataFrame(ordered, MESSAGE_SCHEMA)))))


@pytest.mark.parametrize("seed,cuts", [(1, [150, 300]), (2, [390])])
def test_streamed_episodes_equal_batch_episodes(spark, scratch_dir, seed, cuts):
    tables = EpisodeTables(scratch_dir)
    for table in tables.all():
        table.pin(spark)
    for i, batch in enumerate(batches(spark, seed, cuts)):
        tables.update(batch, i)
        if i == 1:
            tables.update(batch, i)  # processed again after a restart
            tables.episodes.compact(spark)
            tables.readings.compact(spark)
    messages = spark.createDataFrame(made_up_messages(seed), MESSAGE_SCHEMA)
    expected = alarm_episodes(sensor_detail(accepted(parse_messages(decode_messages(messages)))))
    found = tables.read(spark)
    assert_same_rows(spark_rows(found.drop("ended_by")), spark_rows(expected), label="episodes")
    assert {r.ended_by for r in found.collect()} >= {"normal"}


def test_episodes_are_sought_only_near_alarms(spark, scratch_dir, monkeypatch):
    searched = []

    def search(readings, *args, **kwargs):
        searched.append(sorted((r.serial_number, r.ts.hour, r.value) for r in readings.collect()))
        return alarm_episodes(readings, *args, **kwargs)

    monkeypatch.setattr("telemetra.streaming.alarms.alarm_episodes", search)
    tables = EpisodeTables(scratch_dir)
    for table in tables.all():
        table.pin(spark)
    # Made-up readings; the second batch corrects the only alarm.
    for i, rows in enumerate([[("a", 3, 200.0), ("a", 9, 1.0), ("b", 3, 1.0)], [("a", 3, 1.0), ("b", 4, 1.0)], [("b", 5, 1.0)]]):
        batch = [(serial, datetime(2026, 5, 4, hour, 30), value, datetime(2026, 5, 5, i), 0, n) for n, (serial, hour, value) in enumerate(rows)]
        tables.update(spark.createDataFrame(batch, "serial_number string, ts timestamp, value double, timestamp timestamp, partition int, offset long"), i)
        assert tables.read(spark).count() == (i == 0)
    assert searched == [[("a", 3, 200.0)], [("a", 3, 1.0)]]


def test_rows_of_one_part_are_written_where_they_are(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/t", ["k"], part_by="part")
    rows = spark.createDataFrame([(k, 1) for k in "abcdefgh"], SCHEMA).repartition(4, "k").withColumn("part", F.lit(0))
    filled = rows.select(F.spark_partition_id()).distinct().count()
    table.write_batch(rows, 0)
    assert len(table.history(spark).inputFiles()) == filled > 1


def test_each_alarm_is_announced_once(spark, scratch_dir):
    rows = [r for r in made_up_messages(3) if not r[1].endswith((b";20", b";"))]
    arrived = sorted(rows, key=lambda r: (r[5], r[3], r[4]))
    known, expected = {}, set()
    for r in arrived:
        _, serial, _, ts, _, _ = r[1].decode().split(";")
        ts = datetime.fromisoformat(ts)
        if all(abs(ts - other) >= timedelta(minutes=5) for other in known.get(serial, [])):
            expected.add((serial, ts))
        known.setdefault(serial, []).append(ts)
    tables = Notifications(scratch_dir, f"{scratch_dir}/alerts", sensor_meta(spark, data_dir("sf0.001")))
    for table in tables.all():
        table.pin(spark)
    for i, batch in enumerate(batches(spark, 3, [30, 31, 200])):
        tables.update(batch, i)
        tables.update(batch, i)  # a restart repeats each batch
    found = [(r.serial_number, r.ts) for r in tables.sent.read(spark).collect()]
    assert set(found) == expected and len(found) == len(expected) > 10
    assert spark.read.parquet(f"{scratch_dir}/alerts").count() == len(expected)


def test_summary_continued_within_minutes(spark):
    # Made-up readings: null, NaN, infinite and equal measures on both sides of the cut.
    values = [None, 5.0, 5.0, float("nan"), 1e9, 1e9 + 1, float("inf"), -3.0]
    rows = [(f"s{i % 7}", datetime(2026, 5, 4, 0, i % 3, i % 60), values[(i * i) % 8], values[(i // 3) % 8]) for i in range(300)]
    readings = spark.createDataFrame(rows, "serial_number string, ts timestamp, depth double, value double")
    from telemetra.operators.summary import continued_summary, summary_parts
    early = F.second("ts") < 20
    found = continued_summary(readings.where(~early), summary_parts(readings.where(early)))
    assert_same_rows(spark_rows(found), spark_rows(window_summary(readings)), rel=1e-9, label="summary")
