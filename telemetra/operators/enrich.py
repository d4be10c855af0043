"""Joining statistics to sensor metadata, and merging keyed results.

The metadata side has one row per sensor. No broadcast is forced: adaptive
execution measures the metadata side at runtime and broadcasts it only when
it is under `spark.sql.adaptive.autoBroadcastJoinThreshold`; otherwise the
join stays a sort-merge join, whose hot sensors adaptive skew handling splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from telemetra.schemas import FULL_SUMMARY_COLUMNS, META_COLUMNS, SUMMARY_COLUMNS


def enrich_summary(summary: DataFrame, meta: DataFrame) -> DataFrame:
    """Inner join of summaries to metadata on serial_number (exact text).

    Summaries of sensors without metadata drop out, sensors without summaries
    give nothing, retired sensors stay. 27 columns: the summary's 15, then
    the 12 other metadata columns.
    """
    joined = summary.select(*SUMMARY_COLUMNS).join(meta.select(*META_COLUMNS), "serial_number", "inner")
    return joined.select(*FULL_SUMMARY_COLUMNS)
