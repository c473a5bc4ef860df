"""Helpers for tests: data folders, DuckDB runs and frame comparison."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("regions", "stations", "locations", "measurement_pages", "readings", "sensor_feed")


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the test tables, under $TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_col(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        return s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
    if pd.api.types.is_datetime64_any_dtype(s):
        return s.astype("datetime64[us]")
    if s.dtype == object:
        non_null = s.dropna()
        if len(non_null) and all(hasattr(v, "year") and not isinstance(v, str) for v in non_null[:5]):
            return pd.to_datetime(s).astype("datetime64[us]")
    return s


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        df[c] = _norm_col(df[c])
    return df


def spark_frame(sdf) -> pd.DataFrame:
    return sdf.toPandas()


def _missing(x) -> bool:
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9,
                        abs_tol: float = 1e-9, keys: list[str] | None = None) -> None:
    """Same columns and the same multiset of rows, numbers within tolerance."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    got, want = normalise(got), normalise(want)
    cols = keys or list(got.columns)
    g = got.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    w = want.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in got.columns:
        a, b = g[c].to_numpy(), w[c].to_numpy()
        if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(w[c]):
            a = pd.to_numeric(g[c], errors="coerce").to_numpy(dtype=float)
            b = pd.to_numeric(w[c], errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(a) & np.isnan(b)
            close = np.isclose(a, b, rtol=rel, atol=abs_tol) | both_nan | (a == b)
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, e.g. {a[bad[:3]]} vs {b[bad[:3]]}"
        else:
            for i, (x, y) in enumerate(zip(a, b)):
                xn = _missing(x)
                yn = _missing(y)
                if xn and yn:
                    continue
                assert x == y, f"column {c} row {i}: {x!r} != {y!r}"
