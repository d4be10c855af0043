"""Keyed tables, upserts and copies; message encoding round trips; plan shapes."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from support import data_dir
from telemetra.functions.text import to_millis
from telemetra.operators.encode import encode_readings, render_json, render_rows
from telemetra.operators.keyed import latest_per_key, upsert
from telemetra.operators.readings import parse_messages
from telemetra.operators.summary import window_summary
from telemetra.plans.common import accepted_readings
from telemetra.schemas import MESSAGE_SCHEMA
from telemetra.sources.messages import decode_messages
from telemetra.sources.tables import KeyedTable, copy_table, write_snapshot


def test_latest_per_key_keeps_whole_newest_row(spark):
    df = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 3, None), ("a", 2, 30.0), ("b", 1, 5.0), ("b", 1, 5.0)],
        "k string, t int, v double")
    got = sorted(latest_per_key(df, ["k"], ["t"]).collect())
    assert [tuple(r) for r in got] == [("a", 3, None), ("b", 1, 5.0)]


def test_upsert_replaces_adds_keeps_and_is_idempotent(spark):
    current = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    changes = spark.createDataFrame([("b", 20.0), ("c", 30.0)], "k string, v double")
    once = upsert(current, changes, ["k"])
    twice = upsert(once, changes, ["k"])
    expected = [("a", 1.0), ("b", 20.0), ("c", 30.0)]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def test_keyed_table_replay_and_generations(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/t", ["k"], columns=["k", "v"])
    first = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    table.append(spark, first)
    later = spark.createDataFrame([("b", 3.0)], "k string, v double")
    batch = table.append(spark, later)
    table.write_batch(later, batch)          # a replayed batch changes nothing
    assert sorted(tuple(r) for r in table.read(spark).collect()) == [("a", 1.0), ("b", 3.0)]
    table.replace(spark, spark.createDataFrame([("z", 9.0)], "k string, v double"))
    assert [tuple(r) for r in table.read(spark).collect()] == [("z", 9.0)]


def test_copy_requires_confirmation_and_distinct_tables(spark, scratch_dir):
    src = KeyedTable(f"{scratch_dir}/src", ["k"], columns=["k", "v"])
    dst = KeyedTable(f"{scratch_dir}/dst", ["k"], columns=["k", "v"])
    src.append(spark, spark.createDataFrame([("a", 1.0)], "k string, v double"))
    dst.append(spark, spark.createDataFrame([("old", 0.0)], "k string, v double"))
    with pytest.raises(ValueError):
        copy_table(spark, src, src, confirm_truncate=True)
    assert copy_table(spark, src, dst) is None
    assert [tuple(r) for r in dst.read(spark).collect()] == [("old", 0.0)]
    copied = copy_table(spark, src, dst, confirm_truncate=True)
    assert [tuple(r) for r in copied.collect()] == [("a", 1.0)]


def test_snapshot_refuses_its_own_input(spark, scratch_dir):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        write_snapshot(df, f"{scratch_dir}/in/snap", source_paths=[f"{scratch_dir}/in"])


reading = st.tuples(
    st.sampled_from(["gw-east-03", " gw-east-03", "GW-06", "Passerelle Ü5", ""]),
    st.text(alphabet="abcdef0123456789-ABC", min_size=1, max_size=12),
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 1, 1)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64)),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading, min_size=1, max_size=40))
def test_parsing_inverts_encoding(spark, rows):
    df = spark.createDataFrame(
        [(e, s, t, d, v, i) for i, (e, s, t, d, v) in enumerate(rows)],
        "edge_id string, serial_number string, ts timestamp, depth double, value double, offset long",
    ).withColumn("partition", F.lit(0))
    for dialect in ("epoch_hour", "repeat_value"):
        encoded = encode_readings(df, dialect).select(
            "key", "value", "topic", "partition", "offset", "timestamp")
        parsed = parse_messages(decode_messages(encoded))
        back = {r["offset"]: r for r in parsed.collect()}
        for i, (e, s, t, d, v) in enumerate(rows):
            r = back[i]
            want_ts = t.replace(microsecond=t.microsecond // 1000 * 1000) if dialect == "epoch_hour" else t
            assert (r["edge_id"], r["serial_number"], r["ts"]) == (e, s, want_ts)
            for got, want in ((r["depth"], d), (r["value"], v)):
                assert (got is None and want is None) or got == want or (got != got and want != want)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(max_size=60), min_size=1, max_size=30))
def test_parsing_never_raises(spark, texts):
    # Arbitrary made-up message texts, including control characters.
    rows = [(None, t.encode("utf-8", "surrogatepass"), "stream_ts", 0, i, dt.datetime(2026, 1, 1))
            for i, t in enumerate(texts)]
    parsed = parse_messages(decode_messages(spark.createDataFrame(rows, MESSAGE_SCHEMA)))
    assert parsed.count() == len(texts)


def test_rendered_rows_and_json_read_back(spark):
    df = spark.createDataFrame(
        [("s1", 1.5e-4, None, True, dt.datetime(2026, 5, 4, 1, 2, 3, 456789), 7)],
        "s string, d double, n double, b boolean, t timestamp, i int")
    text = df.select(render_rows(df).alias("v")).first()["v"]
    assert text == "[s1,1.5E-4,null,true,2026-05-04 01:02:03.456789,7]"
    obj = json.loads(df.select(render_json(df).alias("v")).first()["v"])
    assert obj == {"s": "s1", "d": 1.5e-4, "n": None, "b": True,
                   "t": "2026-05-04 01:02:03.456789", "i": 7}


def test_plans_stay_in_the_jvm_and_shuffle_once(spark):
    readings = accepted_readings(spark, data_dir("sf0.001"))
    summary = window_summary(readings, "1 minute")
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    scan = readings.select("serial_number")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<value:binary>" in scan


def test_keyed_readings_keep_milliseconds(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 1, 1, 0, 0, 0, 123456),)], "ts timestamp")
    assert df.select(to_millis("ts")).first()[0] == dt.datetime(2026, 1, 1, 0, 0, 0, 123000)


def test_ten_minute_slice_by_newest_minute_or_given_time(spark):
    from telemetra.plans.tables import ten_minute_slice
    from telemetra.schemas import SUMMARY_SCHEMA
    labels = ["202605041149", "202605041150", "202605041157", "202605041203", "202605041159"]
    rows = [("s", b) + (1.0,) * 12 + (1,) for b in labels]
    summary = spark.createDataFrame(rows, SUMMARY_SCHEMA)
    newest = sorted(r["time_bucket"] for r in ten_minute_slice(summary).collect())
    assert newest == ["202605041203"]
    given = sorted(r["time_bucket"] for r in ten_minute_slice(summary, "2026-05-04 11:55:00").collect())
    assert given == ["202605041150", "202605041157", "202605041159"]


def test_metadata_file_reads_like_its_lines(spark, scratch_dir):
    from telemetra.sources.meta import load_sensor_meta, read_meta_csv
    from telemetra.sources.messages import read_table
    lines = read_table(spark, data_dir("sf0.001"), "meta_lines").orderBy("line_no")
    path = f"{scratch_dir}/sensors.csv"
    # Written with a byte-order mark and Windows line ends, as some editors save.
    with open(path, "w", encoding="utf-8-sig", newline="\r\n") as f:
        f.write("\n".join(r["line"] for r in lines.collect()) + "\n")
    from_file = sorted(tuple(r) for r in load_sensor_meta(read_meta_csv(spark, path)).collect())
    from_lines = sorted(tuple(r) for r in load_sensor_meta(lines).collect())
    assert from_file == from_lines and len(from_file) > 0
    from telemetra.sources.meta import meta_line_rejects
    rejected_file = sorted(r["line"] for r in meta_line_rejects(read_meta_csv(spark, path)).collect())
    rejected_lines = sorted(r["line"] for r in meta_line_rejects(lines).collect())
    assert rejected_file == rejected_lines


def test_enrichment_rerun_replaces_keys_and_keeps_other_rows(spark, scratch_dir):
    from telemetra.plans.tables import enrich_summary_job
    from telemetra.schemas import FULL_SUMMARY_COLUMNS
    target = f"{scratch_dir}/full"
    table = KeyedTable(target, ["serial_number", "time_bucket"], columns=FULL_SUMMARY_COLUMNS)
    first = enrich_summary_job(spark, data_dir("sf0.001"), target)
    # A made-up row of a key the job never produces; it must survive reruns.
    extra = first.limit(1).withColumn("time_bucket", F.lit("199901010000"))
    table.append(spark, extra)
    again = enrich_summary_job(spark, data_dir("sf0.001"), target)
    rows = sorted(tuple(r) for r in again.collect())
    assert len(rows) == first.count() + 1
    assert sorted(tuple(r) for r in again.where("time_bucket <> '199901010000'").collect()) == \
        sorted(tuple(r) for r in first.collect())


def test_backfill_rerun_replaces_its_outputs(spark, scratch_dir):
    from telemetra.plans.streams import backfill_ingest_batch_job
    root = f"{scratch_dir}/backfill"
    once = {r["output"]: r["rows"] for r in backfill_ingest_batch_job(spark, data_dir("sf0.001"), root).collect()}
    twice = {r["output"]: r["rows"] for r in backfill_ingest_batch_job(spark, data_dir("sf0.001"), root).collect()}
    assert once == twice and once["archive"] > 0


def test_jobs_write_under_the_configured_checkpoint_folder(spark):
    from telemetra.session import run_folder, workspace
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured and workspace(spark) == configured.rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second and first.startswith(configured.rstrip("/") + "/job-")


keyed_rows = st.lists(st.tuples(
    st.sampled_from(["a", "b", "c", "A", ""]),
    st.integers(min_value=0, max_value=5),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=64)),
), min_size=0, max_size=30)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(keyed_rows, keyed_rows)
def test_last_write_wins_and_upsert_are_idempotent(spark, rows, changes):
    schema = "k string, t int, v double"
    df = spark.createDataFrame(rows, schema)
    once = latest_per_key(df, ["k"], ["t", "v"])
    twice = latest_per_key(once, ["k"], ["t", "v"])
    norm = lambda d: sorted((r["k"], r["t"], "NaN" if r["v"] != r["v"] else r["v"]) for r in d.collect())
    assert norm(once) == norm(twice)
    assert len(norm(once)) == len({r[0] for r in rows})
    new = latest_per_key(spark.createDataFrame(changes, schema), ["k"], ["t", "v"])
    merged = upsert(once, new, ["k"])
    assert norm(upsert(merged, new, ["k"])) == norm(merged)
    keys = {r[0] for r in rows} | {r[0] for r in changes}
    assert {r["k"] for r in merged.collect()} == keys


def test_compaction_keeps_current_rows_and_later_writes_win(spark, scratch_dir):
    table = KeyedTable(f"{scratch_dir}/t", ["k"], ["t"], columns=["k", "t", "v"])
    schema = "k string, t int, v double"
    table.append(spark, spark.createDataFrame([("a", 1, 1.0), ("b", 1, 2.0)], schema))
    table.append(spark, spark.createDataFrame([("a", 2, 3.0), ("c", 1, None)], schema))
    before = sorted(tuple(r) for r in table.read(spark).collect())
    table.compact(spark)
    assert sorted(tuple(r) for r in table.read(spark).collect()) == before
    assert table.history(spark).count() == 3
    table.pin(spark)
    table.write_batch(spark.createDataFrame([("b", 5, 9.0)], schema), 7)
    assert ("b", 5, 9.0) in [tuple(r) for r in table.read(spark).collect()]
    table.compact(spark, keep=F.col("k") != "c")
    assert sorted(r["k"] for r in table.read(spark).collect()) == ["a", "b"]


def test_backfill_outputs_read_like_stream_outputs(spark, scratch_dir):
    from telemetra.plans.streams import backfill_ingest_batch_job
    from telemetra.streaming.ingest import IngestTables
    root = f"{scratch_dir}/backfill"
    counts = {r["output"]: r["rows"] for r in backfill_ingest_batch_job(spark, data_dir("sf0.001"), root).collect()}
    backfill_ingest_batch_job(spark, data_dir("sf0.001"), root)
    tables = IngestTables(root)
    for name in ("archive", "rejects", "detail", "last", "alarm", "summary"):
        assert tables.read(spark, name).count() == counts[name], name


def keyed(spark, rows):
    return spark.createDataFrame(rows, "k string, v int")


def test_replacing_with_no_rows_empties_a_table(spark, scratch_dir):
    from telemetra.sources.tables import KeyedTable
    table = KeyedTable(f"{scratch_dir}/t", ["k"])
    table.replace(spark, keyed(spark, [("a", 1)]))
    table.replace(spark, keyed(spark, []))
    assert table.read(spark).count() == 0


def test_unfinished_generation_is_ignored(spark, scratch_dir):
    from telemetra.sources.tables import KeyedTable
    table = KeyedTable(f"{scratch_dir}/t", ["k"])
    table.replace(spark, keyed(spark, [("a", 1)]))
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        table.replace(spark, keyed(spark, [("b", 2)]))
    finally:
        spark.conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert [r.k for r in table.read(spark).collect()] == ["a"]


def test_stream_batches_add_to_a_loaded_table(spark, scratch_dir):
    from telemetra.sources.tables import KeyedTable
    table = KeyedTable(f"{scratch_dir}/t", ["k"])
    table.replace(spark, keyed(spark, [("a", 1), ("b", 1)]))
    table.write_batch(keyed(spark, [("b", 2)]), 0)
    assert {(r.k, r.v) for r in table.read(spark).collect()} == {("a", 1), ("b", 2)}


def test_infinite_measures_survive_their_text(spark):
    from telemetra.functions.text import measure_text
    values = spark.createDataFrame([(float("inf"),), (float("-inf"),), (0.1,)], "v double")
    assert values.where(measure_text("v").cast("double") != values.v).count() == 0
