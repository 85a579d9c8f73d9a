"""Helpers for comparing DataFrames with DuckDB results and literal rows."""

from __future__ import annotations

import json
import math
import os
from datetime import date, datetime, timezone

import duckdb
import pandas as pd


def ts(text: str) -> datetime:
    """A UTC instant from ISO text."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _num(text: str):
    f = float(text)
    return int(f) if f.is_integer() and abs(f) < 2**53 else f


def norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, (pd.Timestamp, datetime, date)):
        t = pd.Timestamp(v)
        t = t.tz_localize("UTC") if t.tzinfo is None else t.tz_convert("UTC")
        return t.isoformat()
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, str) and v[:1] in "{[":
        try:
            return json.dumps(json.loads(v, parse_float=_num, parse_int=_num), sort_keys=True)
        except ValueError:
            return v
    return v


def rows(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(norm(x) for x in r) for r in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, con: duckdb.DuckDBPyConnection) -> int:
    """The Spark result equals the SQL result as a multiset of rows (floats to 1e-6)."""
    got = spark_df.toPandas()
    exp = con.execute(sql).df()
    assert list(exp.columns) == list(got.columns), (list(exp.columns), list(got.columns))
    a, b = rows(got), rows(exp)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert abs(float(u) - float(v)) <= 1e-6 * max(1.0, abs(float(v))), (x, y)
            else:
                assert u == v, (x, y)
    return len(a)


def naive(text: str) -> datetime:
    """A UTC instant as the naive datetime collected rows carry (process time zone UTC)."""
    return datetime.fromisoformat(text)
