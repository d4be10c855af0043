"""Spark session helpers shared by every job.

All jobs work in UTC: minute labels, day boundaries and timestamp parsing
depend on the session time zone, so each job pins it before building plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle
# partition counts from runtime sizes, and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "telemetra",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the defaults above (plus `conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Interpret and render every timestamp in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def workspace(spark: SparkSession) -> str:
    """Shared folder where jobs keep their tables, checkpoints and snapshots.

    This is the cluster's `spark.checkpoint.dir`. When it is unset and the
    session runs in local mode, a fresh folder is created and registered as
    the checkpoint directory; on a cluster an unset value is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        folder = tempfile.mkdtemp(prefix="telemetra-")
        spark.sparkContext.setCheckpointDir(folder)
        folder = spark.sparkContext.getCheckpointDir() or folder
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the workspace for one run of a job."""
    return f"{workspace(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` once to the checkpoint folder and continue from the written copy.

    For inputs that a plan reads in several branches: each branch then scans
    the copy instead of recomputing its lineage, and a lost executor
    recomputes from the copy, not from the source.
    """
    workspace(df.sparkSession)
    return df.checkpoint(eager=True)
