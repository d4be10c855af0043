"""The streaming ingest: equal to batch, restartable, and loud on failure."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, spark_rows
from support import data_dir
from test_golden import MESSAGES, message_rows
from telemetra.operators.readings import PARSED_COLUMNS, accepted, parse_messages, rejects
from telemetra.operators.summary import window_summary
from telemetra.plans import streams
from telemetra.plans.streams import LEAST_SLICES, fill_topic, slice_starts
from telemetra.operators.readings import latest_alarm, latest_reading, sensor_detail
from telemetra.schemas import KEYED_READING_COLUMNS, MESSAGE_SCHEMA
from telemetra.sources.messages import decode_messages, read_table
from telemetra.sources.topics import write_topic
from telemetra.streaming.ingest import IngestConfig, run_ingest, start_ingest, await_queries


def _config(topic, root, **kw):
    return IngestConfig(source=topic, root=root, available_now=True, max_files_per_trigger=1,
                        source_options={"recursiveFileLookup": "true"}, **kw)


def _batch_outputs(messages):
    parsed = parse_messages(decode_messages(messages))
    readings = accepted(parsed)
    return {
        "archive": parsed.select(*PARSED_COLUMNS),
        "detail": sensor_detail(readings).select(*KEYED_READING_COLUMNS),
        "last": latest_reading(readings),
        "alarm": latest_alarm(readings),
        "summary": window_summary(readings, "1 minute"),
        "rejects": rejects(parsed),
    }


def _assert_tables_equal(spark, tables, messages):
    for name, expected in _batch_outputs(messages).items():
        actual = tables.read(spark, name).select(*expected.columns)
        assert_same_rows(spark_rows(actual), spark_rows(expected), rel=1e-9, label=name)


def test_golden_stream_in_three_batches_equals_batch(spark, scratch_dir):
    # Arrival order differs from file order: the repeat of offset 0 arrives in the last file.
    messages = spark.createDataFrame(message_rows(MESSAGES), MESSAGE_SCHEMA)
    write_topic(messages, f"{scratch_dir}/topic", ["2024-01-01 01:00:03", "2024-01-01 01:00:06"])
    tables = run_ingest(spark, _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables"))
    _assert_tables_equal(spark, tables, messages)
    counts = {r["output"]: r["rows"] for r in tables.row_counts(spark).collect()}
    assert counts == {"archive": 9, "detail": 6, "last": 3, "alarm": 2, "summary": 4, "rejects": 2}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch_on_message_table(spark, scratch_dir, folder):
    messages = read_table(spark, data_dir(folder), "sensor_messages")
    fill_topic(spark, messages, f"{scratch_dir}/topic", slices=3)
    tables = run_ingest(spark, _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables"))
    _assert_tables_equal(spark, tables, messages)


def test_restart_resumes_without_loss_or_repeats(spark, scratch_dir):
    messages = read_table(spark, data_dir("sf0.001"), "sensor_messages")
    stop = "2026-05-09 00:00:00"
    config = _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables")
    fill_topic(spark, messages, config.source, slices=2, until=stop)
    first = run_ingest(spark, config)
    partial = first.read(spark, "archive").count()
    fill_topic(spark, messages, config.source, slices=2, since=stop)
    tables = run_ingest(spark, config)
    assert 0 < partial < messages.count()
    _assert_tables_equal(spark, tables, messages)
    # Running again with nothing new changes nothing.
    again = run_ingest(spark, config)
    assert again.read(spark, "archive").count() == messages.count()


def test_restart_job_stops_and_resumes_every_output(spark, monkeypatch):
    runs = []

    def run(session, config):
        runs.append(run_ingest(session, config))
        return runs[-1]

    monkeypatch.setattr(streams, "run_ingest", run)
    streams.restart_ingest_stream_job(spark, data_dir("sf0.001"))
    assert len(runs) == 2
    _assert_tables_equal(spark, runs[-1], read_table(spark, data_dir("sf0.001"), "sensor_messages"))


def test_a_failing_output_stops_every_query(spark, scratch_dir):
    messages = spark.createDataFrame(message_rows(MESSAGES), MESSAGE_SCHEMA)
    write_topic(messages, f"{scratch_dir}/topic")
    broken_meta = spark.createDataFrame([("s1",)], "serial_number string")
    config = _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables", meta=broken_meta)
    config.available_now = False
    config.every = "1 second"
    _, queries = start_ingest(spark, config)
    with pytest.raises(Exception):
        await_queries(spark, queries)
    assert not any(q.isActive for q in queries)


def test_enrichment_counts_and_expiry_follow_the_stream(spark, scratch_dir):
    from telemetra.operators.enrich import enrich_summary
    from telemetra.operators.summary import reading_counts
    from telemetra.plans.common import sensor_meta
    messages = read_table(spark, data_dir("sf0.001"), "sensor_messages")
    meta = sensor_meta(spark, data_dir("sf0.001"))
    fill_topic(spark, messages, f"{scratch_dir}/topic", slices=3)
    tables = run_ingest(spark, _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables",
                                       meta=meta, reading_counts=True))
    readings = accepted(parse_messages(decode_messages(messages)))
    expected_full = enrich_summary(window_summary(readings, "1 minute"), meta)
    assert_same_rows(spark_rows(tables.read(spark, "full_summary")), spark_rows(expected_full),
                     rel=1e-9, label="full_summary")
    assert_same_rows(spark_rows(tables.read(spark, "count")),
                     spark_rows(reading_counts(readings, "1 minute", 5)), rel=1e-9, label="count")
    # History rows expire seven days after they were written.
    live = tables.detail_with_write_time(spark)
    assert live.count() == tables.read(spark, "detail").count() > 0
    later = F.current_timestamp() + F.expr("INTERVAL 8 DAYS")
    assert tables.detail_with_write_time(spark, as_of=later).count() == 0


def test_latest_reading_by_event_time_in_the_stream(spark, scratch_dir):
    # Made-up messages: the late one (offset 2) arrives last but is older.
    texts = ["e;s1;0;2024-01-01 00:00:10;1;10", "e;s1;0;2024-01-01 00:00:30;2;20",
             "e;s1;0;2024-01-01 00:00:05;3;30", "e;s2;0;2024-01-01 00:00:01;4;40"]
    messages = spark.createDataFrame(message_rows(texts), MESSAGE_SCHEMA)
    write_topic(messages, f"{scratch_dir}/topic", ["2024-01-01 01:00:02"])
    tables = run_ingest(spark, _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables",
                                       last_by="event_time"))
    got = {r["serial_number"]: r["value"] for r in tables.read(spark, "last").collect()}
    assert got == {"s1": 20.0, "s2": 40.0}
    readings = accepted(parse_messages(decode_messages(messages)))
    assert_same_rows(spark_rows(tables.read(spark, "last")),
                     spark_rows(latest_reading(readings, by="event_time")), label="last")


def test_debug_views_show_every_row(spark, scratch_dir):
    # Made-up messages: more rows in one batch than a console view would show.
    texts = [f"e;s{i};0;2024-01-01 00:00:10;1;10" for i in range(50)]
    write_topic(spark.createDataFrame(message_rows(texts), MESSAGE_SCHEMA), f"{scratch_dir}/topic")
    tables = run_ingest(spark, _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables",
                                       outputs=["summary"], debug=True))
    serials = {f"s{i}" for i in range(50)}
    for path in (tables.debug_readings, tables.debug_minutes):
        lines = [json.loads(r["value"]) for r in spark.read.text(path).collect()]
        assert len(lines) == 50 and {line["serial_number"] for line in lines} == serials


def test_only_the_chosen_outputs_run(spark, scratch_dir):
    messages = spark.createDataFrame(message_rows(MESSAGES), MESSAGE_SCHEMA)
    write_topic(messages, f"{scratch_dir}/topic")
    tables, queries = start_ingest(spark, _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables",
                                                  outputs=["alarm"]))
    await_queries(spark, queries)
    assert len(queries) == 1
    assert {p.name for p in Path(tables.root).iterdir()} == {"_checkpoints", "sensor_alarm"}
    assert tables.read(spark, "alarm").count() == 2
    with pytest.raises(ValueError):
        start_ingest(spark, _config(f"{scratch_dir}/topic", f"{scratch_dir}/tables", outputs=["alarms"]))


def test_large_replays_have_more_slices(spark, monkeypatch):
    messages = read_table(spark, data_dir("sf0.001"), "sensor_messages")
    assert len(slice_starts(messages)) == LEAST_SLICES - 1
    monkeypatch.setattr("telemetra.plans.streams.MESSAGES_PER_CORE", 10)
    assert len(slice_starts(messages)) >= messages.count() // (10 * spark.sparkContext.defaultParallelism) - 1 > LEAST_SLICES
