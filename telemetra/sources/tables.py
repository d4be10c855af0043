"""Keyed tables on plain Parquet.

A keyed table is a log of write batches, `gen=<g>/span=<s>/batch_id=<b>`. A
reader takes the newest generation and keeps, per key, the row of the latest
write ("last write wins"). A batch holds one row per key, or several if the
table's order tells which of them is the latest.

* A replayed batch id overwrites only its own folder, so a retried
  micro-batch is harmless.
* Every stream that starts afresh gets a writer number of its own, from which its batch ids
  count, so it adds to what earlier streams have written.
* Compaction writes a snapshot of the current rows, which names the batches it
  covers, while writers go on: readers take the snapshot and all batches that it
  doesn't cover. Until its last file is in place, a snapshot does not count.
* Emptying a table starts a new generation instead of deleting files, so
  nothing a reader may still be using disappears under it.

Batches lie in spans of SPAN ids, and spans that a snapshot covers are never
listed, so finding a table's files takes no longer as it ages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from telemetra.operators.keyed import latest_per_key
from telemetra.sources.files import COMPRESSION, make_folder, matching, numbers

# The batch that loads a generation. All other batches are newer.
LOADED = -1
# A writer's batches count from its number times this; in the upper half lie
# single appended batches, which no stream numbers.
WRITER = 1 << 32
LANE = WRITER // 2
SPAN = 1024


@dataclass(frozen=True)
class Contents:
    """What a generation consists of: a snapshot, and the complete batches that it does not cover.

    `covered` holds the last batch covered in each lane. Batches of a lane are
    written one after another, so all earlier ones are covered too.
    """
    generation: int
    snapshot: int | None
    covered: dict[int, int]
    batches: list[int]

    @property
    def last(self) -> dict[int, int]:
        """The last batch of each lane."""
        return self.covered | {batch // LANE: batch for batch in self.batches}


class KeyedTable:
    """A Parquet folder holding a keyed table as a log of batches.

    `order_by` names the columns that decide which write of a key is newest;
    `batch_id` is always appended as the last tie-breaker. With `part_by`, a column
    that follows from the key, files are laid out by it, and reads with a
    condition on it open only the files they need.
    """

    def __init__(self, path: str, keys: Sequence[str],
                 order_by: Sequence[str] = (), columns: Sequence[str] | None = None, part_by: str | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.order_by = [*order_by, "batch_id"]
        self.columns = list(columns) if columns else None
        self.part_by = part_by
        self.pinned: int | None = None
        self.writer = 0

    def _write(self, df: DataFrame, path: str) -> None:
        """Write from where the rows are: gathering those of one part would put a whole day in one task."""
        df.write.mode("overwrite").partitionBy(*([self.part_by] if self.part_by else [])).parquet(path, compression=COMPRESSION)

    def pin(self, spark: SparkSession, writer: int = 0) -> int:
        """Fix the generation and writer number that `write_batch` writes with (for long-running writers)."""
        self.pinned, self.writer = max(self.generation(spark), 0), writer
        return self.pinned

    def next_writer(self, spark: SparkSession) -> int:
        """A writer number whose batches are newer than all stored ones."""
        found = self._contents(spark)
        return max(found.last.values()) // WRITER + 1 if found else 0

    def _generation(self, spark: SparkSession, generation: int) -> Contents:
        folder = f"{self.path}/gen={generation}"
        snapshot = next((n for n in reversed(numbers(spark, folder, "snapshot"))
                         if matching(spark, f"{folder}/snapshot={n}/rows/_SUCCESS")), None)
        covered = {}
        if snapshot is not None:
            covered = {batch // LANE: batch for batch in numbers(spark, f"{folder}/snapshot={snapshot}", "upto")}
        # Markers of complete batches, from the spans that the snapshot leaves.
        spans = [s for s in numbers(spark, folder, "span")
                 if (s + 1) * SPAN - 1 > covered.get(s * SPAN // LANE, (s - 1) * SPAN)]
        marked = matching(spark, f"{folder}/span={{{','.join(map(str, spans))}}}/batch_id=*/_SUCCESS") if spans else []
        batches = sorted(int(path.split("/batch_id=")[1].removesuffix("/_SUCCESS")) for path in marked)
        return Contents(generation, snapshot, covered,
                        [b for b in batches if b // LANE not in covered or b > covered[b // LANE]])

    def _contents(self, spark: SparkSession) -> Contents | None:
        """The newest generation with anything complete in it, be it without rows; None for a table never written."""
        for generation in reversed(numbers(spark, self.path, "gen")):
            found = self._generation(spark, generation)
            if found.last:
                return found
        return None

    def generation(self, spark: SparkSession) -> int:
        """The newest generation with a complete batch, be it empty; -1 for a table never written."""
        found = self._contents(spark)
        return found.generation if found else -1

    def _folder(self, generation: int, batch: int) -> str:
        return f"{self.path}/gen={generation}/span={batch // SPAN}/batch_id={batch}"

    def writer_batch(self, batch_id: int) -> int:
        """The stored id of this writer's batch `batch_id`."""
        return self.writer * WRITER + batch_id

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Write `df` as this writer's batch `batch_id`, replacing any earlier attempt.

        It goes to the pinned generation, or else to the current one.
        """
        generation = self.pinned if self.pinned is not None else max(self.generation(df.sparkSession), 0)
        self._write(df, self._folder(generation, self.writer_batch(batch_id)))

    def read_batch(self, spark: SparkSession, batch_id: int, schema: StructType | str | None = None) -> DataFrame:
        """The rows of one appended batch, as written. With `part_by`, a batch without rows needs its `schema`."""
        generation = self.pinned if self.pinned is not None else max(self.generation(spark), 0)
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(self._folder(generation, batch_id))

    def append(self, spark: SparkSession, df: DataFrame) -> int:
        """Write `df` as the newest batch of the current generation; returns its id."""
        found = self._contents(spark)
        last = found.last if found else {}
        lane = max(0, max(last, default=0)) // 2 * 2 + 1
        batch = last.get(lane, lane * LANE - 1) + 1
        self._write(df, self._folder(found.generation if found else 0, batch))
        return batch

    def replace(self, spark: SparkSession, df: DataFrame) -> int:
        """Empty the table and load `df`: it becomes the first batch of a new generation."""
        generation = self.generation(spark) + 1
        self._write(df, self._folder(generation, LOADED))
        return generation

    def compact(self, spark: SparkSession, keep: Column | None = None) -> bool:
        """Write the current rows as a snapshot in place of the batches written so far.

        Writers may go on meanwhile: their batches aren't covered and outrank the
        snapshot by the table's order. Readers find the same rows before and
        after. `keep` drops rows that fail it, for example expired history rows. Returns
        False when there was nothing to do. The covered files stay, for readers
        that still use them.
        """
        found = self._contents(spark)
        if found is None or (keep is None and not found.batches):
            return False
        rows = latest_per_key(self._rows(spark, found), self.keys, self.order_by)
        if keep is not None:
            rows = rows.where(keep)
        folder = f"{self.path}/gen={found.generation}"
        target = f"{folder}/snapshot={max(numbers(spark, folder, 'snapshot'), default=-1) + 1}"
        for batch in found.last.values():
            make_folder(spark, f"{target}/upto={batch}")
        self._write(rows, f"{target}/rows")
        return True

    def _rows(self, spark: SparkSession, found: Contents) -> DataFrame:
        folder, parts = f"{self.path}/gen={found.generation}", []
        if found.snapshot is not None:
            parts.append(spark.read.parquet(f"{folder}/snapshot={found.snapshot}/rows"))
        if found.batches:
            written = spark.read.option("basePath", folder).parquet(*(self._folder(found.generation, b) for b in found.batches))
            parts.append(written.withColumn("batch_id", F.col("batch_id").cast("long")).drop("span"))
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def history(self, spark: SparkSession, schema: StructType | str | None = None) -> DataFrame:
        """Every stored write since the last snapshot, and the snapshot's rows, with `batch_id`.

        Only completely written batches are read. A table never written is empty when
        `schema` is given, and an error otherwise.
        """
        found = self._contents(spark)
        if found is not None:
            return self._rows(spark, found)
        if schema is None:
            raise FileNotFoundError(f"table {self.path} has no data")
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("long"))

    def read(self, spark: SparkSession, schema: StructType | str | None = None, where: Column | None = None,
             before: int | None = None, columns: Sequence[str] | None = None) -> DataFrame:
        """Current rows: per key, the newest write.

        `where` picks keys; it may only use key columns and `part_by`. With `before`, a batch id of this
        writer, the table is read as it was before that batch, also when the batch is written again.
        `columns` reads only these.
        """
        writes = self.history(spark, schema)
        if where is not None:
            writes = writes.where(where)
        if before is not None:
            writes = writes.where(F.col("batch_id") < self.writer_batch(before))
        return latest_per_key(writes, self.keys, self.order_by, columns or self.columns or [c for c in writes.columns if c != "batch_id"])


def write_snapshot(df: DataFrame, path: str, source_paths: Sequence[str] = ()) -> str:
    """Write `df` as a compact Parquet snapshot at a new location.

    Refuses to write where any of its own inputs live: overwriting a folder
    while reading it loses the rows.
    """
    target = path.rstrip("/")
    for src in source_paths:
        src = src.rstrip("/")
        if target == src or target.startswith(src + "/") or src.startswith(target + "/"):
            raise ValueError(f"snapshot target {target} overlaps its input {src}")
    df.write.mode("errorifexists").parquet(target)
    return target


def copy_table(spark: SparkSession, source: KeyedTable, target: KeyedTable,
               confirm_truncate: bool = False, columns: Sequence[str] | None = None) -> DataFrame | None:
    """Empty `target`, then copy every current row of `source` into it.

    Does nothing unless `confirm_truncate` is set, and refuses when source
    and target are the same table. `columns` copies only those columns.
    Returns the target's current rows, or None when nothing was done.
    """
    if source.path == target.path:
        raise ValueError("source and target are the same table")
    if not confirm_truncate:
        return None
    rows = source.read(spark)
    if columns:
        rows = rows.select(*columns)
    target.replace(spark, rows)
    return target.read(spark)
