"""Published messages read back to the rows they were made from."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from pyspark.sql import functions as F
from support import data_dir
from telemetra.plans.tables import (
    enrich_summary_job, enriched_summary, publish_full_summary_job, publish_full_summary_json_job,
)
from telemetra.schemas import FULL_SUMMARY_COLUMNS
from telemetra.sources.tables import KeyedTable
from telemetra.sources.topics import publish


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    return v


def test_json_messages_parse_back_to_their_rows(spark):
    folder = data_dir("sf0.001")
    rows = {(r["serial_number"], r["time_bucket"]): r for r in enriched_summary(spark, folder).collect()}
    sent = publish_full_summary_json_job(spark, folder).collect()
    assert len(sent) == len(rows) > 0
    for m in sent:
        obj = json.loads(m["value"])
        assert set(obj) == set(FULL_SUMMARY_COLUMNS)
        row = rows[(m["serial_number"], m["time_bucket"])]
        for c in FULL_SUMMARY_COLUMNS:
            want = _plain(row[c])
            got = obj[c]
            if isinstance(want, float):
                assert got == want or (got is None and want is None)
            else:
                assert got == want, c


def _text(v):
    if v is None:
        return "null"
    return str(v).lower() if isinstance(v, bool) else str(_plain(v))


def _fields(text):
    """The comma-separated parts, numbers as numbers: one value has several decimal forms."""
    found = []
    for part in text.split(","):
        try:
            found.append(float(part))
        except ValueError:
            found.append(part)
    return found


def test_row_text_messages_hold_their_rows_values_in_order(spark):
    folder = data_dir("sf0.001")
    rows = enriched_summary(spark, folder).select(*FULL_SUMMARY_COLUMNS).collect()
    sent = publish_full_summary_job(spark, folder).collect()
    assert all(m["topic"] == "full_summary" and m["value"][0] + m["value"][-1] == "[]" for m in sent)
    expected = [_fields(",".join(map(_text, row))) for row in rows]
    assert sorted((_fields(m["value"][1:-1]) for m in sent), key=str) == sorted(expected, key=str)


def test_a_stored_table_is_published_as_it_is(spark, scratch_dir):
    folder = data_dir("sf0.001")
    labels = [r["time_bucket"] for r in enriched_summary(spark, folder).select("time_bucket").collect()]
    label = min(labels)
    as_of = dt.datetime.strptime(label, "%Y%m%d%H%M").strftime("%Y-%m-%d %H:%M:%S")
    stored = enrich_summary_job(spark, folder, f"{scratch_dir}/full", as_of=as_of)
    got = [r["time_bucket"] for r in stored.select("time_bucket").collect()]
    assert sorted(got) == sorted(t for t in labels if t[:11] == label[:11])
    sent = publish_full_summary_json_job(spark, folder, f"{scratch_dir}/full")
    assert sent.count() == stored.count() > 0


def test_stored_rows_and_messages_take_little_more_room_than_their_digits_need(spark, scratch_dir):
    rows = spark.range(20_000).select("id", F.rand(1).cast("string").alias("value"))
    KeyedTable(f"{scratch_dir}/table", ["id"]).replace(spark, rows)
    publish(rows, f"{scratch_dir}/topic")
    for folder in ("table", "topic"):
        size = sum(path.stat().st_size for path in Path(scratch_dir, folder).rglob("*.parquet"))
        assert size < 20_000 * 14, folder  # about 18 digits each, 8 bytes at best
