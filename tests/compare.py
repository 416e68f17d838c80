"""Comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["candle_csv", "ohlcv_pages", "tick_messages", "ticker_polls", "subscriptions", "consumer_commits"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        elif s.dtype == object:
            out[c] = s.map(_plain)
    return out


def _plain(v):
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo is None else pd.Timestamp(v).tz_convert("UTC").tz_localize(None)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    return v


def _is_null(v) -> bool:
    if v is None or v is pd.NaT or v is pd.NA:
        return True
    return isinstance(v, float) and math.isnan(v)


def _key(v):
    if _is_null(v):
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    return (1, str(v))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = _normalise(actual)
    e = _normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    cols = list(a.columns)
    ra = sorted(a.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    re_ = sorted(e.itertuples(index=False, name=None), key=lambda r: [_key(v) for v in r])
    for x, y in zip(ra, re_):
        for c, u, v in zip(cols, x, y):
            un = _is_null(u)
            vn = _is_null(v)
            assert un == vn, f"{c}: {u!r} vs {v!r} in {x} / {y}"
            if un:
                continue
            if isinstance(u, float) or isinstance(v, float):
                assert math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_tol), f"{c}: {u!r} vs {v!r} in {x} / {y}"
            else:
                assert u == v or str(u) == str(v), f"{c}: {u!r} vs {v!r} in {x} / {y}"


def check_against_sql(spark_df, data_dir: str, sql: str, **tol):
    expected = duck(data_dir).sql(sql).df()
    actual = spark_df.toPandas()
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
    assert_same_rows(actual, expected, **tol)
