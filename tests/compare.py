"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = ["auth_events", "csv_lines", "value_samples", "labeled_points", "saved_detectors"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = Path(tables_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con.execute(sql).df()


def _plain(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    if isinstance(v, np.generic):
        return v.item()
    return v


def _norm(series: pd.Series) -> pd.Series:
    if series.dtype == object and len(series.dropna()) and isinstance(
            series.dropna().iloc[0], (list, tuple, np.ndarray, dict)):
        return series.map(_plain)
    if pd.api.types.is_datetime64_any_dtype(series):
        s = pd.to_datetime(series)
        if s.dt.tz is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    if series.dtype == object and len(series.dropna()) and hasattr(series.dropna().iloc[0], "year") \
            and not isinstance(series.dropna().iloc[0], str):
        return pd.to_datetime(series).astype("datetime64[us]")
    return series


def assert_same(got: pd.DataFrame, ref: pd.DataFrame, key: list[str] | None, rel: float = 1e-9):
    assert list(got.columns) == list(ref.columns), (list(got.columns), list(ref.columns))
    assert len(got) == len(ref), (len(got), len(ref))
    if key:
        got = got.sort_values(key, kind="mergesort").reset_index(drop=True)
        ref = ref.sort_values(key, kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = _norm(got[c]), _norm(ref[c])
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a = pd.to_numeric(a, errors="coerce").astype(float)
            b = pd.to_numeric(b, errors="coerce").astype(float)
            bad = ~np.isclose(a, b, rtol=rel, atol=1e-9, equal_nan=True)
        else:
            bad = ~((a.astype(object) == b.astype(object)) | (a.isna() & b.isna()))
        if bad.any():
            sample = pd.DataFrame({"got": a[bad], "ref": b[bad]}).head(5)
            raise AssertionError(f"column {c}: {int(bad.sum())} differ\n{sample}")


def same_as_sql(df, tables_dir: str, sql: str, key: list[str] | None, rel: float = 1e-9):
    got = df.toPandas()
    ref = duck(tables_dir, sql)
    assert_same(got, ref, key, rel)
    return got


def is_close(a, b, tol=1e-9):
    return (a is None and b is None) or math.isclose(a, b, rel_tol=tol, abs_tol=tol)
