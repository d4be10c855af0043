"""Checks of stored data against the messages it came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.schemas import MEASURES, SUMMARY_KEY
from telemetra.session import materialize

EXACT = ["row_count", *(f"{stat}_{m}" for stat in ("max", "min") for m in MEASURES)]
SUMS = [f"sum_{m}" for m in MEASURES]
TOLERANCE = 1e-6
# Sums that agree in this many digits are closer than TOLERANCE.
DIGITS = 9


def lost_messages(messages: DataFrame) -> DataFrame:
    """Per topic and partition: its range of offsets, how many are present and how many are missing between.

    Offsets become bitmaps of 32,768 each, which Spark merges before the shuffle,
    so a busy partition sends a few kilobytes for each task instead of its
    offsets. Repeated messages count once.
    """
    offset = F.col("offset")
    present = (messages.groupBy("topic", "partition", F.bitmap_bucket_number(offset).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(offset)).alias("bits"),
                    F.min(offset).alias("first"), F.max(offset).alias("last")))
    return (present.groupBy("topic", "partition")
            .agg(F.min("first").alias("first_offset"), F.max("last").alias("last_offset"),
                 F.sum(F.bitmap_count("bits")).alias("messages"))
            .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")))


def _rounded(value: Column) -> Column:
    """A number cut to DIGITS digits, as text; what isn't a number stays as it is."""
    digits = F.lit(DIGITS - 1) - F.floor(F.log10(F.abs(value)))
    small = value.isNull() | F.isnan(value) | (value == 0) | (F.abs(value) == float("inf"))
    return F.when(small, value.cast("string")).otherwise(
        F.concat_ws("e", F.round(value * F.pow(F.lit(10.0), digits)).cast("string"), (-digits).cast("string")))


def _digests(summary: DataFrame, name: str) -> DataFrame:
    """One digest for each sensor and day; blocks that agree hold the same minutes with equal statistics."""
    texts = [F.coalesce(c, F.lit("-")) for c in (*(F.col(e).cast("string") for e in EXACT), *(_rounded(F.col(s)) for s in SUMS))]
    row = F.xxhash64("time_bucket", *texts)
    return (summary.groupBy("serial_number", F.substring("time_bucket", 1, 8).alias("day"))
            .agg(F.bit_xor(row).alias(f"{name}_digest"), F.count("*").alias(f"{name}_minutes")))


def _differs(a: Column, b: Column) -> Column:
    """More than TOLERANCE of the larger magnitude apart; NULL equals only NULL, NaN only NaN."""
    apart = F.abs(a - b) > TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return ~a.eqNullSafe(b) & F.coalesce(apart | F.isnan(a) | F.isnan(b) | (F.abs(a) == float("inf")) | (F.abs(b) == float("inf")), F.lit(True))


def summary_differences(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Minutes on which two summary tables disagree, within the time that both cover.

    `finding` is missing (only in `fresh`), unfounded (only in `stored`) or different. The tables are
    compared by one digest for each sensor and day first. Only days whose digests differ
    are joined minute by minute, so a table that is right costs no join of its rows.
    """
    columns = [*SUMMARY_KEY, *EXACT, *SUMS]
    stored, fresh = materialize(stored.select(*columns)), materialize(fresh.select(*columns))
    first, last = fresh.agg(F.min("time_bucket")).first()[0], stored.agg(F.max("time_bucket")).first()[0]
    stored, fresh = (t.where(F.col("time_bucket").between(F.lit(first), F.lit(last))) for t in (stored, fresh))
    blocks = (_digests(stored, "stored").join(_digests(fresh, "fresh"), ["serial_number", "day"], "full")
              .where(~F.col("stored_digest").eqNullSafe(F.col("fresh_digest")) | ~F.col("stored_minutes").eqNullSafe(F.col("fresh_minutes"))))
    blocks = materialize(blocks.select("serial_number", "day"))

    def suspect(table: DataFrame, name: str) -> DataFrame:
        rows = table.withColumn("day", F.substring("time_bucket", 1, 8)).join(blocks, ["serial_number", "day"], "left_semi")
        return rows.select(*SUMMARY_KEY, F.struct(*EXACT, *SUMS).alias(name))

    both = suspect(stored, "stored").join(suspect(fresh, "fresh"), SUMMARY_KEY, "full")
    different = F.lit(False)
    for c in EXACT:
        different |= ~F.col(f"stored.{c}").eqNullSafe(F.col(f"fresh.{c}"))
    for c in SUMS:
        different |= _differs(F.col(f"stored.{c}"), F.col(f"fresh.{c}"))
    finding = (F.when(F.col("stored").isNull(), "missing").when(F.col("fresh").isNull(), "unfounded").when(different, "different"))
    return (both.select(*SUMMARY_KEY, finding.alias("finding"), F.col("stored.row_count").alias("stored_rows"),
                        F.col("fresh.row_count").alias("fresh_rows")).where("finding is not null"))
