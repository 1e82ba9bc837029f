"""Compare a Spark result with a DuckDB statement over the same parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = [
    "trades",
    "pump_events",
    "feature_history",
    "scored_buckets",
    "annotations",
    "view_cursors",
    "replay_lines",
    "live_polls",
    "repeat_episodes",
]


def data_root(scale: str) -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        import pytest

        pytest.skip("TEST_DATA_DIR is not set")
    return f"{base.rstrip('/')}/{scale}"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def _to_micros(s: pd.Series) -> pd.Series:
    if isinstance(s.dtype, pd.DatetimeTZDtype):
        s = s.dt.tz_convert("UTC").dt.tz_localize(None)
    s = pd.to_datetime(s)
    out = s.astype("datetime64[us]").astype("int64").astype("float64")
    out[s.isna()] = np.nan
    return out


def _canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Dates and timestamps to epoch microseconds, numbers to float, everything else to text."""
    out = {}
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s) or isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = _to_micros(s)
        elif s.dtype == object and s.dropna().map(lambda v: hasattr(v, "year") and hasattr(v, "month")).all() and s.notna().any():
            out[c] = _to_micros(pd.to_datetime(s))
        elif pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(lambda v: isinstance(v, (bool, np.bool_))).all() and s.notna().any()):
            out[c] = s.map(lambda v: None if v is None or v is pd.NA else float(bool(v))).astype("float64")
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = pd.to_numeric(s, errors="coerce").astype("float64")
        elif s.dtype == object and s.dropna().map(lambda v: isinstance(v, (list, tuple, np.ndarray))).all() and s.notna().any():
            out[c] = s.map(lambda v: None if v is None else tuple(float(x) if x is not None else np.nan for x in v))
        else:
            out[c] = s.map(lambda v: None if v is None or v is pd.NA else str(v))
    return pd.DataFrame(out)


def _sort(df: pd.DataFrame, key: list[str] | None) -> pd.DataFrame:
    cols = key or list(df.columns)
    tmp = pd.DataFrame(
        {
            c: (df[c].round(6) if df[c].dtype == "float64" else df[c].map(lambda v: "" if v is None else str(v)))
            for c in cols
        }
    )
    order = tmp.sort_values(cols, na_position="first", kind="mergesort").index
    return df.loc[order].reset_index(drop=True)


def _close(a: pd.Series, b: pd.Series, rtol: float, atol: float) -> np.ndarray:
    if a.dtype == "float64" and b.dtype == "float64":
        x, y = a.to_numpy(), b.to_numpy()
        both_nan = np.isnan(x) & np.isnan(y)
        inf = np.isinf(x) | np.isinf(y)
        with np.errstate(invalid="ignore"):
            near = np.isclose(x, y, rtol=rtol, atol=atol)
        return both_nan | np.where(inf, x == y, near)
    if a.dtype == object and a.map(lambda v: isinstance(v, tuple)).any():
        return np.array(
            [
                (u is None and v is None)
                or (
                    u is not None
                    and v is not None
                    and len(u) == len(v)
                    and bool(np.all(np.isclose(np.array(u), np.array(v), rtol=rtol, atol=atol, equal_nan=True)))
                )
                for u, v in zip(a, b)
            ]
        )
    return np.array([(u == v) or (u is None and v is None) for u, v in zip(a, b)])


def assert_same(spark_df, sql: str, root: str, key: list[str] | None = None, rtol=1e-6, atol=1e-9):
    """The Spark result and the DuckDB statement give the same rows (any order)."""
    got = _canonical(spark_df.toPandas())
    want = _canonical(duck_frame(root, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    got, want = _sort(got, key), _sort(want, key)
    for c in got.columns:
        ok = _close(got[c], want[c], rtol, atol)
        if not ok.all():
            i = int(np.argmin(ok))
            raise AssertionError(
                f"column {c}: {int((~ok).sum())} rows differ, e.g. spark={got.iloc[i].to_dict()} duckdb={want.iloc[i].to_dict()}"
            )
    return len(got)
