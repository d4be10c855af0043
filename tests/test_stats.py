"""Statistical operators against brute-force Python on small built rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from support import data_dir
from telemetra.operators import stats
from telemetra.operators.episodes import alarm_episodes
from telemetra.operators.stats import (
    approx_active_sensors, approx_value_percentiles, robust_baseline, zscore_outliers,
)
from telemetra.operators.summary import trailing_mean
from telemetra.plans.common import accepted_readings

T0 = dt.datetime(2026, 5, 4, 23, 50, 0)


def brute_baseline(values, limit=3.0):
    vals, rounds = list(values), 0
    while len(vals) >= 3:
        m, s = statistics.fmean(vals), statistics.stdev(vals)
        if s == 0:
            break
        kept = [v for v in vals if abs(v - m) <= limit * s]
        if len(kept) == len(vals):
            break
        vals, rounds = kept, rounds + 1
    sd = statistics.stdev(vals) if len(vals) > 1 else None
    return statistics.fmean(vals), sd, len(vals), rounds


def test_robust_baseline_matches_brute_force(spark):
    rng = random.Random(3)
    groups = {
        "a": [10.0] * 5 + [10.5, 9.5, 100.0, 11.0, 9.0] + [rng.gauss(10, 1) for _ in range(40)] + [400.0],
        "b": [5.0, 5.0, 5.0],                      # zero deviation: stops at once
        "c": [1.0, 2.0],                           # fewer than three values
        "d": [7.0],                                # one value: deviation NULL
        "e": [rng.gauss(0, 1) for _ in range(60)] + [30.0, -25.0, 12.0],
    }
    rows = [(k, T0, v) for k, vs in groups.items() for v in vs]
    rows += [("a", T0, float("nan")), ("a", T0, None)]   # never counted
    df = spark.createDataFrame(rows, "serial_number string, ts timestamp, value double")
    got = {r["serial_number"]: r for r in robust_baseline(spark, df).collect()}
    assert set(got) == set(groups)
    for k, vs in groups.items():
        m, s, n, rounds = brute_baseline(vs)
        r = got[k]
        assert r["baseline_mean"] == pytest.approx(m, rel=1e-9)
        if s is None:
            assert r["baseline_sd"] is None
        else:
            assert r["baseline_sd"] == pytest.approx(s, rel=1e-9)
        assert (r["kept"], r["rounds"]) == (n, rounds)


def test_baseline_packs_values_and_divides_only_busy_sensors(spark, monkeypatch):
    monkeypatch.setattr(stats, "PIECE", 10)
    values = {"busy": [float(i % 9) for i in range(95)] + [500.0], "quiet": [1.0, 2.0, 1.5], "other": [7.0]}
    rows = [(serial, v) for serial, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "serial_number string, value double").repartition(3)
    pieces = stats.value_pieces(df).collect()
    assert sorted((r.serial_number, r.piece) for r in pieces) == [("busy", i) for i in range(10)] + [("other", 0), ("quiet", 0)]
    assert sorted((r.serial_number, v) for r in pieces for v in r["values"]) == sorted(rows)
    found = {r.serial_number: r for r in robust_baseline(spark, df).collect()}
    for serial, vs in values.items():
        mean, _, kept, rounds = brute_baseline(vs)
        assert (found[serial].kept, found[serial].rounds) == (kept, rounds)
        assert math.isclose(found[serial].baseline_mean, mean)


def test_a_busy_sensors_readings_meet_their_statistics_in_many_tasks(spark):
    rng = random.Random(5)
    rows = [(0, i, "busy", T0, 500.0 + i if i % 20 == 0 else rng.gauss(10, 1)) for i in range(4000)]
    df = spark.createDataFrame(rows, "partition int, offset long, serial_number string, ts timestamp, value double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = zscore_outliers(df, limit=1.0).select("offset", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    values = [r[4] for r in rows]
    mean, sd = statistics.fmean(values), statistics.stdev(values)
    assert sorted(r["offset"] for r in found) == [i for i, v in enumerate(values) if abs(v - mean) > sd]
    assert len({r["task"] for r in found}) >= 8


def brute_episodes(rows, gap=dt.timedelta(minutes=5)):
    out = []
    by_sensor = {}
    for s, t, v in rows:
        if v is not None:
            by_sensor.setdefault(s, []).append((t, v))
    for s, rs in by_sensor.items():
        rs.sort()
        cur, prev = None, None
        for t, v in rs:
            alarm = math.isnan(v) or v > 101
            if alarm and cur is not None and prev is not None and prev[1] and t - prev[0] < gap:
                cur["end"], cur["n"] = t, cur["n"] + 1
                if not math.isnan(cur["max"]):
                    cur["max"] = v if math.isnan(v) else max(cur["max"], v)
            elif alarm:
                cur = {"s": s, "start": t, "end": t, "n": 1, "max": v}
                out.append(cur)
            else:
                cur = None
            prev = (t, alarm)
    return sorted((e["s"], e["start"], e["end"], e["n"], "NaN" if math.isnan(e["max"]) else e["max"])
                  for e in out)


@pytest.mark.parametrize("bucket", ["hour", "day"])
def test_alarm_episodes_match_brute_force_across_days(spark, bucket):
    rng = random.Random(11)
    # An episode running through midnight, and a normal reading just after one.
    rows = [("m", dt.datetime(2026, 5, 4, 23, 58), 150.0), ("m", dt.datetime(2026, 5, 5, 0, 1), 160.0),
            ("m", dt.datetime(2026, 5, 5, 0, 4), 170.0), ("n", dt.datetime(2026, 5, 4, 23, 59), 50.0),
            ("n", dt.datetime(2026, 5, 5, 0, 2), 150.0)]
    for sensor in ("x", "y", "z"):
        t = T0
        for _ in range(300):
            t += dt.timedelta(seconds=rng.choice([20, 60, 200, 280, 299, 300, 301, 900]))
            v = rng.choice([50.0, 150.0, 150.0, 120.0, float("nan"), None, 101.0, 180.0])
            rows.append((sensor, t, v))
    df = spark.createDataFrame(rows, "serial_number string, ts timestamp, value double")
    got = sorted((r["serial_number"], r["start_ts"], r["end_ts"], r["readings"],
                  "NaN" if math.isnan(r["max_value"]) else r["max_value"])
                 for r in alarm_episodes(df, bucket=bucket).collect())
    expected = brute_episodes(rows)
    assert got == expected
    assert len({e[1].date() for e in expected}) > 1
    assert ("m", dt.datetime(2026, 5, 4, 23, 58), dt.datetime(2026, 5, 5, 0, 4), 3, 170.0) in got


def test_trailing_mean_matches_brute_force_over_sparse_days(spark):
    times = [T0 + dt.timedelta(minutes=m) for m in (0, 1, 5, 9, 10, 11, 3000, 3001, 9000, 9001, 9002,
                                                    9003, 9004, 9005, 20000)]
    rows = [(t, i * 7 % 11 + 1) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "ts timestamp, count long")
    got = {r["ts"]: r["count_ma"] for r in trailing_mean(df, "ts", "count", 5, "count_ma").collect()}
    counts = [c for _, c in rows]
    for i, (t, _) in enumerate(rows):
        window = counts[max(0, i - 4): i + 1]
        assert got[t] == pytest.approx(sum(window) / len(window))


def test_approximations_stay_within_their_bounds(spark):
    readings = accepted_readings(spark, data_dir("sf0.01"))
    exact = {r["minute"]: r["n"] for r in readings.groupBy(
        F.date_trunc("minute", "ts").alias("minute")).agg(
        F.countDistinct("serial_number").alias("n")).collect()}
    approx = {r["minute"]: r["approx_sensors"] for r in approx_active_sensors(readings).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.1 * exact[m] for m in exact)

    finite = readings.where(F.col("value").isNotNull() & ~F.isnan("value"))
    groups = {}
    for r in finite.select("serial_number", F.to_date("ts").alias("d"), "value").collect():
        groups.setdefault((r["serial_number"], r["d"]), []).append(r["value"])
    for r in approx_value_percentiles(readings).collect():
        vals = sorted(groups[(r["serial_number"], r["reading_date"])])
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            exact_q = next(v for i, v in enumerate(vals) if i + 1 >= q * len(vals))
            assert abs(r[col] - exact_q) <= 0.05 * abs(exact_q)


def test_reporting_gaps_cross_midnight(spark):
    from telemetra.operators.episodes import reporting_gaps
    rows = [("a", dt.datetime(2026, 5, 4, 23, 40)), ("a", dt.datetime(2026, 5, 5, 0, 20)),
            ("a", dt.datetime(2026, 5, 5, 0, 40)), ("a", dt.datetime(2026, 5, 5, 0, 40)),
            ("a", dt.datetime(2026, 5, 7, 0, 0)), ("b", dt.datetime(2026, 5, 5, 1, 0))]
    df = spark.createDataFrame(rows, "serial_number string, ts timestamp")
    got = sorted((r["gap_start"], r["gap_end"], r["gap_minutes"]) for r in reporting_gaps(df, 30).collect())
    assert got == [(dt.datetime(2026, 5, 4, 23, 40), dt.datetime(2026, 5, 5, 0, 20), 40.0),
                   (dt.datetime(2026, 5, 5, 0, 40), dt.datetime(2026, 5, 7, 0, 0), 2840.0)]
