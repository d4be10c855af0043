"""Input folders and DuckDB views shared by the tests."""

from __future__ import annotations

import os

import duckdb

TABLES = ["sensor_messages", "meta_lines", "summary_writes", "alarm_writes"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd-rows copy), from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of `folder` as views, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
