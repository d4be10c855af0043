"""Stored input tables, and intermediate ones in the cluster's shared folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from telemetra.session import run_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in a new shared folder and continue from the files.

    Unlike a checkpoint, the copy has a known size, so Spark broadcasts it in
    joins exactly when it is small enough, and reads only the columns needed.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table `name`, in a session whose Python workers can import this package.

    Workers look where Spark's driver found the package, which is right in
    local mode and on clusters with shared or equal installations; elsewhere
    ship it with `--py-files`. Texts go to them in batches of BATCH_BYTES unless the
    session sets another size: by Spark's own limits, a batch of long texts
    takes several times 64 MB on both sides.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    root = str(Path(__file__).parents[2])
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
