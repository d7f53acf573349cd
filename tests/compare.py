"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _normal(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return pd.Timestamp(v)
    return v


def _sort(frame: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    return frame.sort_values(keys, na_position="first", kind="mergesort").reset_index(drop=True)


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None, rel: float = 1e-9) -> None:
    """Assert equal rows: same columns, same multiset of rows, floats within ``rel``."""
    got = _normal(spark_df.toPandas())
    exp = _normal(expected)
    assert list(got.columns) == list(exp.columns), (list(got.columns), list(exp.columns))
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    sort_keys = keys or list(got.columns)
    got, exp = _sort(got, sort_keys), _sort(exp, sort_keys)
    for c in got.columns:
        g, e = got[c], exp[c]
        if pd.api.types.is_float_dtype(g) or pd.api.types.is_float_dtype(e):
            gv, ev = g.astype(float), e.astype(float)
            both_nan = gv.isna() & ev.isna()
            close = (gv - ev).abs() <= rel * ev.abs().clip(lower=1.0)
            bad = ~(both_nan | close)
        else:
            gv, ev = g.astype(object), e.astype(object)
            bad = ~((gv.isna() & ev.isna()) | (gv == ev).fillna(False).astype(bool))
        if bad.any():
            i = bad.idxmax()
            raise AssertionError(f"column {c} differs at sorted row {i}: {got.iloc[i].to_dict()} vs {exp.iloc[i].to_dict()}")
