"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("trip_records", "zone_lookup", "trip_updates")


class DuckResult:
    """Column names and native Python rows of a DuckDB statement."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns, self.rows = columns, rows


def duckdb_frame(folder: str, sql: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return DuckResult(columns, cur.fetchall())


def _canon(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float | np.floating):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_canon(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _rows(records) -> list[tuple]:
    return [tuple(_canon(v) for v in rec) for rec in records]


def _key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, int | float) and not isinstance(v, bool):
            return (1, f"{float(v):.1f}")
        return (2, str(v))
    return tuple(one(v) for v in row)


def _same(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol + 1e-9 * max(abs(float(a)), abs(float(b)))
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def assert_same_rows(spark_df, duck: DuckResult, tol: float = 1e-6) -> None:
    """Equal multisets of rows (column names in order; doubles within ``tol``)."""
    assert spark_df.columns == duck.columns, (spark_df.columns, duck.columns)
    a = sorted(_rows(spark_df.collect()), key=_key)
    b = sorted(_rows(duck.rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not all(_same(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[0]}"
