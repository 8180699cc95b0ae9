"""Helpers that compare a Spark result with a DuckDB reference query."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if str(out[c].dtype).startswith("datetime64"):
            out[c] = out[c].astype("datetime64[us]")
    out = out.astype(object).where(out.notna(), None)
    return out


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float) and math.isnan(v):
        return (1, "nan")
    return (2, str(v))


def _sorted_rows(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(r) for r in _normalise(frame).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple(_key(v) for v in r))


def _same(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def frames_match(spark_df, expected: pd.DataFrame, tol: float = 1e-9,
                 ordered: bool = False) -> tuple[bool, str]:
    """Compare a Spark DataFrame with an expected pandas frame as multisets of rows."""
    got = spark_df.toPandas()
    if list(got.columns) != list(expected.columns):
        return False, f"columns differ: {list(got.columns)} vs {list(expected.columns)}"
    if len(got) != len(expected):
        return False, f"row counts differ: {len(got)} vs {len(expected)}"
    if ordered:
        g = [tuple(r) for r in _normalise(got).itertuples(index=False, name=None)]
        e = [tuple(r) for r in _normalise(expected).itertuples(index=False, name=None)]
    else:
        g, e = _sorted_rows(got), _sorted_rows(expected)
    for i, (rg, re_) in enumerate(zip(g, e)):
        if not all(_same(a, b, tol) for a, b in zip(rg, re_)):
            return False, f"row {i} differs:\n  got      {rg}\n  expected {re_}"
    return True, "ok"
