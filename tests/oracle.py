"""DuckDB over the landed tables, and frame comparison helpers."""

from __future__ import annotations

import datetime
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["bars_raw", "agg_trades", "mark_klines", "funding_rates", "open_interest", "market_messages",
          "model_signals", "risk_policies", "run_markers", "backfill_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duck(root)
    df = con.execute(sql).df()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
    return df


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.tz_convert("UTC").tz_localize(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols):
    return [tuple(_norm(x) for x in r) for r in df[cols].itertuples(index=False, name=None)]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol + tol * abs(b)
    if isinstance(a, datetime.date) and isinstance(b, datetime.date) and type(a) is not type(b):
        return str(a)[:10] == str(b)[:10]
    return a == b


def _key(r):
    return tuple((0, "") if x is None else (1, str(x)) for x in r)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, keys=None, tol: float = 1e-9):
    """Order-insensitive comparison with a relative and absolute float tolerance."""
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (sorted(actual.columns), sorted(cols))
    assert len(actual) == len(expected), (len(actual), len(expected))
    sort_cols = list(keys) if keys else cols
    order = [cols.index(c) for c in sort_cols]
    a = sorted(_rows(actual, cols), key=lambda r: _key([r[i] for i in order]))
    e = sorted(_rows(expected, cols), key=lambda r: _key([r[i] for i in order]))
    bad = [(x, y) for x, y in zip(a, e) if not _close(x, y, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
