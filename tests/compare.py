"""Comparing a Spark result with an expected result, as sets of rows."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bool,)):
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def rows_of(df_or_rows, columns=None):
    if isinstance(df_or_rows, pd.DataFrame):
        cols = columns or list(df_or_rows.columns)
        out = []
        for rec in df_or_rows[cols].itertuples(index=False, name=None):
            out.append(tuple(_norm(None if (not isinstance(v, (list, dict)) and pd.isna(v)
                                            and not (isinstance(v, float) and math.isnan(v)))
                                   else v) for v in rec))
        return out
    return [tuple(_norm(v) for v in r) for r in df_or_rows]


def _close(a, b, rel):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(actual, expected, rel=1e-9, label=""):
    """Same multiset of rows (doubles compared with a relative tolerance)."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"{label}: row widths differ"
        for j, (x, y) in enumerate(zip(ra, re_)):
            assert _close(x, y, rel), f"{label}: row {i} col {j}: {x!r} != {y!r}\n{ra}\n{re_}"


def spark_rows(df):
    """Collected rows of a Spark DataFrame, normalized for comparison."""
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall()]
