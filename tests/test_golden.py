"""Nine hand-written messages through every ingest rule.

The messages and metadata are made up for this test. They cover both text
dialects, microsecond times, the exact threshold, a NULL measure, a late
repeat of a key, a sensor without metadata, a bad time and a short message.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telemetra.operators.enrich import enrich_summary
from telemetra.operators.readings import (
    accepted, latest_alarm, latest_reading, parse_messages, rejects, sensor_detail,
)
from telemetra.operators.summary import window_summary
from telemetra.schemas import MESSAGE_SCHEMA
from telemetra.sources.messages import decode_messages
from telemetra.sources.meta import load_sensor_meta

MESSAGES = [
    "Edge 1;s1;473352;2024-01-01 00:00:10.0;1.0;10.0",
    "Edge 1;s1;20.0;2024-01-01 00:00:20.000123;3.0;20.0\n",
    "Edge 1;s1;473352;2024-01-01 00:01:00.0;5.0;101.0",
    "Edge 1;s2;473352;2024-01-01 00:00:30.0;2.0;150.0",
    "Edge 1;s2;473352;2024-01-01 00:00:40.0;4.0;oops",
    "Edge 1;s1;473352;2024-01-01 00:00:10.0;2.0;30.0",
    "Edge 1;s3;473352;2024-01-01 00:00:50.0;7.0;120.0",
    "Edge 1;s1;473352;not-a-time;1.0;1.0",
    "garbage",
]

META_LINES = [
    "serial_number,deploy_date,floor,hive_num,latitude,longitude,main_date,manuf_date,retired,"
    "sensor_type,vendor,wing,lat_long",
    's1,2023-03-01 08:00:00+0000,2,1,10.50,-20.25,2023-09-01 08:00:00+0000,2022-01-01 00:00:00+0000,'
    'FALSE,Humidity,Vendor A,North,"10.50,-20.25"',
    's2,2023-04-01 08:00:00+0000,7,1,-3.10,40.00,2023-10-01 08:00:00+0000,2022-02-01 00:00:00+0000,'
    'TRUE,Motion/Humidity,Vendor B,South,"-3.10,40.00"',
    's4,2023-05-01 08:00:00+0000,9,2,0.00,0.00,2023-11-01 08:00:00+0000,2022-03-01 00:00:00+0000,'
    'FALSE,Humidity,Vendor A,East,"0.00,0.00"',
]

T0 = dt.datetime(2024, 1, 1, 1, 0, 0)


def message_rows(texts, start_offset=0, partition=0):
    return [(None, t.encode(), "stream_ts", partition, start_offset + i,
             T0 + dt.timedelta(seconds=start_offset + i)) for i, t in enumerate(texts)]


@pytest.fixture()
def parsed(spark):
    messages = spark.createDataFrame(message_rows(MESSAGES), MESSAGE_SCHEMA)
    return parse_messages(decode_messages(messages))


@pytest.fixture()
def meta(spark):
    lines = spark.createDataFrame(list(enumerate(META_LINES)), "line_no long, line string")
    return load_sensor_meta(lines)


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_parse_and_rejects(parsed):
    assert parsed.count() == 9
    rej = {r["offset"]: r["reason"] for r in rejects(parsed).collect()}
    assert rej == {7: "bad_ts", 8: "no_serial"}
    row1 = parsed.where("offset = 1").first()
    assert row1["ts"] == ts("2024-01-01 00:00:20.000123")
    assert row1["value"] == 20.0
    assert parsed.where("offset = 4").first()["value"] is None
    assert parsed.where("offset = 8").first()["edge_id"] == "garbage"


def test_detail_last_and_alarm(parsed):
    readings = accepted(parsed)
    detail = {(r["serial_number"], r["ts"]): r["value"] for r in sensor_detail(readings).collect()}
    assert detail == {
        ("s1", ts("2024-01-01 00:00:10")): 30.0,
        ("s1", ts("2024-01-01 00:00:20")): 20.0,
        ("s1", ts("2024-01-01 00:01:00")): 101.0,
        ("s2", ts("2024-01-01 00:00:30")): 150.0,
        ("s2", ts("2024-01-01 00:00:40")): None,
        ("s3", ts("2024-01-01 00:00:50")): 120.0,
    }
    last = {r["serial_number"]: (r["ts"], r["value"]) for r in latest_reading(readings).collect()}
    assert last == {"s1": (ts("2024-01-01 00:00:10"), 30.0),
                    "s2": (ts("2024-01-01 00:00:40"), None),
                    "s3": (ts("2024-01-01 00:00:50"), 120.0)}
    newest = {r["serial_number"]: r["ts"] for r in latest_reading(readings, by="event_time").collect()}
    assert newest == {"s1": ts("2024-01-01 00:01:00"), "s2": ts("2024-01-01 00:00:40"),
                      "s3": ts("2024-01-01 00:00:50")}
    alarm = {r["serial_number"]: r["value"] for r in latest_alarm(readings).collect()}
    assert alarm == {"s2": 150.0, "s3": 120.0}


def test_minute_summary(parsed):
    rows = {(r["serial_number"], r["time_bucket"]): r
            for r in window_summary(accepted(parsed), "1 minute").collect()}
    assert set(rows) == {("s1", "202401010000"), ("s1", "202401010001"),
                         ("s2", "202401010000"), ("s3", "202401010000")}
    s1 = rows[("s1", "202401010000")]
    assert s1["row_count"] == 3
    assert (s1["min_depth"], s1["max_depth"], s1["sum_depth"], s1["avg_depth"]) == (1, 3, 6, 2)
    assert s1["stddev_depth"] == pytest.approx(1.0)
    assert (s1["min_value"], s1["max_value"], s1["sum_value"], s1["mean_value"]) == (10, 30, 60, 20)
    assert s1["stddev_value"] == pytest.approx(10.0)
    edge = rows[("s1", "202401010001")]
    assert edge["row_count"] == 1 and edge["stddev_depth"] is None and edge["max_value"] == 101.0
    s2 = rows[("s2", "202401010000")]
    assert s2["row_count"] == 2
    assert s2["stddev_depth"] == pytest.approx(1.414214, rel=1e-6)
    assert s2["sum_value"] == 150.0 and s2["stddev_value"] is None


def test_enrichment_keeps_retired_and_drops_unknown(parsed, meta):
    assert {r["serial_number"] for r in meta.collect()} == {"s1", "s2", "s4"}
    full = enrich_summary(window_summary(accepted(parsed), "1 minute"), meta)
    got = sorted((r["serial_number"], r["time_bucket"], r["retired"]) for r in full.collect())
    assert got == [("s1", "202401010000", False), ("s1", "202401010001", False),
                   ("s2", "202401010000", True)]
    assert len(full.columns) == 27
    assert full.where("serial_number = 's1'").first()["lat_long"] == "10.50,-20.25"


def test_nan_is_an_alarm_and_the_maximum(spark):
    messages = spark.createDataFrame(message_rows([
        "e;s9;0;2024-01-01 00:00:01;1;NaN",
        "e;s9;0;2024-01-01 00:00:02;1;150",
        "e;s9;0;2024-01-01 00:00:03;1;",
    ]), MESSAGE_SCHEMA)
    readings = accepted(parse_messages(decode_messages(messages)))
    row = window_summary(readings, "1 minute").first()
    assert row["row_count"] == 3
    assert row["max_value"] != row["max_value"]
    assert row["min_value"] == 150.0
    assert latest_alarm(readings).where(F.isnan("value")).count() == 0
    assert latest_alarm(readings).first()["value"] == 150.0
