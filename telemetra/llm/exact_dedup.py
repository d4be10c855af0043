"""Exact duplicate removal with two passes over a hashed filter.

The first pass counts how many rows fall on each slot of two hashed filters
and keeps the slots hit more than once as compact bitmaps. The second pass
tests every row against them: a row missing from either bitmap has a text
that no other row has, and goes straight to the output. Only the others,
the possibly repeated ones, are shuffled and grouped by their full hash.

Two texts are equal when they are identical after each run of white space
(space, tab to carriage return) is replaced by one space. A null text counts
as empty, so null and empty texts equal each other. Of equal texts the row
with the smallest id stays; null ids come last, and of rows repeated with the
same id exactly one stays. An empty table gives an empty result.

The bitmaps are broadcast. They take at most `2 * MOST_SLOTS / 8` bytes (64
MB); with far more rows than slots more unique rows are grouped needlessly,
but the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.session import materialize

MOST_SLOTS = 1 << 28
SLOTS_PER_ROW = 16


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text with its white space normalised."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(spaced.cast("binary"), 256)


def _slot(key: str, which: int, slots: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key), F.lit(which)), F.lit(slots))


def repeated_slots(keys: DataFrame, key: str, slots: int) -> list[DataFrame]:
    """Per filter, bitmaps of the slots that two or more rows fall on: (bucket, bits)."""
    filters = []
    for which in (0, 1):
        hit = (keys.groupBy(_slot(key, which, slots).alias("slot")).agg(F.count("*").alias("hits"))
               .where("hits > 1"))
        filters.append(hit.groupBy(F.bitmap_bucket_number("slot").alias(f"bucket{which}"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias(f"bits{which}")))
    return filters


def _has_bit(bits: str, position: str) -> Column:
    """Whether a bitmap (null: no bits) has the bit at a position."""
    byte = f"cast(conv(hex(substring({bits}, cast({position} div 8 as int) + 1, 1)), 16, 10) as bigint)"
    return F.coalesce(F.expr(f"getbit({byte}, cast({position} % 8 as int)) = 1"), F.lit(False))


def mark_possible_repeats(rows: DataFrame, key: str, filters: list[DataFrame], slots: int) -> DataFrame:
    """`rows` with `possible`: false only where no other row has the same key."""
    out = rows
    for which, bitmaps in enumerate(filters):
        slot = _slot(key, which, slots)
        out = (out.withColumn(f"bucket{which}", F.bitmap_bucket_number(slot))
               .withColumn(f"at{which}", F.bitmap_bit_position(slot))
               .join(F.broadcast(bitmaps), f"bucket{which}", "left"))
    possible = _has_bit("bits0", "at0") & _has_bit("bits1", "at1")
    return out.withColumn("possible", possible).drop(
        *(f"{n}{w}" for n in ("bucket", "at", "bits") for w in (0, 1)))


def filter_slots(rows: int) -> int:
    """Slots for a filter over so many rows: a power of two, at most MOST_SLOTS."""
    return min(MOST_SLOTS, 1 << max(15, (rows * SLOTS_PER_ROW).bit_length()))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: which row of its group of equal texts stays.

    Returns the id, `keep_id` (id of the row that stays), `group_size`,
    `kept` and `text_sha256`.
    """
    rows = materialize(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
                       .withColumn("row", F.monotonically_increasing_id()))
    slots = filter_slots(rows.count())
    marked = materialize(mark_possible_repeats(rows, "digest", repeated_slots(rows, "digest", slots), slots))
    possible = marked.where("possible")
    groups = materialize(possible.groupBy("digest").agg(
        F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row")).alias("first"),
        F.count("*").alias("group_size")))
    repeated = possible.join(groups, "digest").select(
        "id", F.col("first.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "digest")
    single = marked.where("not possible").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    return single.unionByName(repeated).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that stay, with all their columns.

    Rows with a text of their own never leave their partition. The others
    are reduced to one row per text, already within each input partition.
    """
    keys = materialize(docs.select(text_digest(F.col(text_col)).alias("digest")))
    slots = filter_slots(keys.count())
    filters = [materialize(f) for f in repeated_slots(keys, "digest", slots)]
    rows = docs.select(F.struct("*").alias("doc"), text_digest(F.col(text_col)).alias("digest"))
    marked = mark_possible_repeats(rows, "digest", filters, slots)
    doc_id = F.col("doc").getField(id_col)
    order = F.struct(doc_id.isNull(), doc_id, F.xxhash64("doc"))
    first = (marked.where("possible").groupBy("digest").agg(F.min_by("doc", order).alias("doc")))
    return marked.where("not possible").select("doc").unionByName(first.select("doc")).select("doc.*")
