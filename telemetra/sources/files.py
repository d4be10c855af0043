"""Folders of any file system that Spark can reach, looked at from Spark's driver."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Of stored tables and topics: messages and published rows are mostly digits, which Spark's default hardly shrinks.
COMPRESSION = "zstd"


def _store(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, none if its folder doesn't exist."""
    store, path = _store(spark, pattern)
    return [status.getPath().toString() for status in store.globStatus(path) or []]


def numbers(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers n of the folders `name`=n within `folder`, ascending."""
    return sorted(int(path.rsplit("=", 1)[1]) for path in matching(spark, f"{folder}/{name}=*"))


def make_folder(spark: SparkSession, path: str) -> None:
    store, path = _store(spark, path)
    store.mkdirs(path)
