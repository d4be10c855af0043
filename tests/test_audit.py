"""Checks of stored data find what was planted, and nothing in right data."""

from __future__ import annotations

from pyspark.sql import functions as F

from support import data_dir
from telemetra.operators.audit import lost_messages, summary_differences
from telemetra.operators.reports import peer_comparison
from telemetra.plans.readings import minute_summary_job
from telemetra.plans.tables import enrich_slice, summary_by_day
from telemetra.plans.common import sensor_meta
from telemetra.schemas import FULL_SUMMARY_COLUMNS, SUMMARY_KEY
from telemetra.sources.tables import KeyedTable


def test_lost_offsets_with_repeats_and_gaps(spark):
    # Made-up offsets: repeats, a gap of 40,000, one message alone.
    offsets = [*range(100, 200), 150, 150, 201, 40_202]
    rows = [("t", 0, o) for o in offsets] + [("t", 1, 7), ("u", 0, 0), ("u", 0, 1)]
    found = {(r.topic, r.partition): r[2:] for r in
             lost_messages(spark.createDataFrame(rows, "topic string, partition int, offset long")).collect()}
    assert found == {("t", 0): (100, 40_202, 102, 40_001), ("t", 1): (7, 7, 1, 0), ("u", 0): (0, 1, 2, 0)}


def test_audit_finds_planted_faults_and_nothing_after_a_rebuild(spark):
    fresh = minute_summary_job(spark, data_dir("sf0.001")).orderBy(*SUMMARY_KEY).limit(400).persist()
    assert summary_differences(fresh, fresh).count() == 0
    bounds = fresh.agg(F.min("time_bucket"), F.max("time_bucket")).first()
    inner = [r for r in fresh.collect() if bounds[0] < r.time_bucket < bounds[1] and r.sum_value and r.sum_value == r.sum_value]
    lost, changed, rounded = ((r.serial_number, r.time_bucket) for r in inner[:3])

    def at(key):
        return (F.col("serial_number") == key[0]) & (F.col("time_bucket") == key[1])

    stored = (fresh.where(~at(lost)).withColumn("sum_value", F.when(at(changed), F.col("sum_value") * 1.00001)
                                                .when(at(rounded), F.col("sum_value") * (1 + 1e-12)).otherwise(F.col("sum_value")))
              .unionByName(fresh.where(at(lost)).withColumn("serial_number", F.lit("never sent"))))
    found = {(r.serial_number, r.time_bucket): r.finding for r in summary_differences(stored, fresh).collect()}
    assert found == {lost: "missing", changed: "different", ("never sent", lost[1]): "unfounded"}


def test_peers_by_brute_force(spark):
    # Made-up daily averages: null type, lone sensor, a value that is not a number.
    rows = [("a", "d1", "t", "w", 1.0), ("b", "d1", "t", "w", 5.0), ("c", "d1", "t", "w", 9.0), ("d", "d1", "t", "w", float("nan")),
            ("e", "d1", None, "w", 2.0), ("f", "d1", None, "w", 3.0), ("a", "d2", "t", "w", 4.0), ("g", "d2", "u", "w", None)]
    daily = spark.createDataFrame(rows, "serial_number string, time_bucket string, sensor_type string, wing string, avg_value double")
    found = {(r.serial_number, r.time_bucket): (r.peers, r.peer_avg_value) for r in peer_comparison(daily).collect()}
    assert found == {("a", "d1"): (2, 7.0), ("b", "d1"): (2, 5.0), ("c", "d1"): (2, 3.0),
                     ("e", "d1"): (0, None), ("f", "d1"): (0, None), ("a", "d2"): (0, None)}


def test_enriching_a_slice_opens_one_day_and_keeps_other_rows(spark, scratch_dir):
    summary = summary_by_day(spark, data_dir("sf0.01"), f"{scratch_dir}/summary")
    full = KeyedTable(f"{scratch_dir}/full", SUMMARY_KEY, columns=FULL_SUMMARY_COLUMNS)
    meta = sensor_meta(spark, data_dir("sf0.01"))
    rows = enrich_slice(spark, summary, full, meta)
    full.append(spark, rows.withColumn("time_bucket", F.concat(F.lit("1999"), F.substring("time_bucket", 5, 8))))
    before = full.read(spark).count()
    assert before == 2 * rows.count() > 0
    enrich_slice(spark, summary, full, meta)
    assert full.read(spark).count() == before
    plan = summary.read(spark, where=F.col("day") == 20260504)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_publishing_again_sends_the_same_rows(spark, scratch_dir):
    from telemetra.plans.streams import publish_stored
    from telemetra.streaming.ingest import IngestTables
    tables = IngestTables(scratch_dir)
    summary = summary_by_day(spark, data_dir("sf0.01"), f"{scratch_dir}/summary")
    enrich_slice(spark, summary, tables.full_summary, sensor_meta(spark, data_dir("sf0.01")))
    first = publish_stored(spark, tables, f"{scratch_dir}/topic-1").collect()
    tables.summary.replace(spark, summary.read(spark).limit(0))
    assert sorted(map(str, publish_stored(spark, tables, f"{scratch_dir}/topic-2").collect())) == sorted(map(str, first))
