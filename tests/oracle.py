"""Run a plain-SQL statement of a report in DuckDB over the same Parquet tables and compare it
with the Spark result, row by row on the report's key."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd

def duckdb_frame(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path).removesuffix('.parquet')} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]")
    if isinstance(v, dt.date):
        return np.datetime64(v, "us")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_by_key(df: pd.DataFrame, key, columns):
    out = {}
    for rec in df[columns].to_dict("records"):
        rec = {k: _norm(v) for k, v in rec.items()}
        k = tuple(rec[c] for c in key)
        assert k not in out, f"duplicate key {k}"
        out[k] = rec
    return out


def compare(spark_df, base: str, sql: str, key, rel: float = 1e-9, abs_: float = 1e-9,
            columns=None, max_report: int = 5):
    """Assert that the Spark result equals the SQL result on every key and column."""
    got = spark_df.toPandas()
    want = duckdb_frame(base, sql)
    columns = list(columns or got.columns)
    missing = [c for c in columns if c not in want.columns]
    assert not missing, f"SQL lacks columns {missing}"
    g = rows_by_key(got, key, columns)
    w = rows_by_key(want, key, columns)
    assert set(g) == set(w), (f"keys differ: {len(set(g) - set(w))} extra, {len(set(w) - set(g))} missing; "
                              f"e.g. extra {list(set(g) - set(w))[:3]} missing {list(set(w) - set(g))[:3]}")
    bad = []
    for k, rec in g.items():
        for c in columns:
            if not _close(rec[c], w[k][c], rel, abs_):
                bad.append((k, c, rec[c], w[k][c]))
    assert not bad, f"{len(bad)} values differ, e.g. {bad[:max_report]}"
    return len(g)
