"""Helpers to compare a Spark result with a DuckDB reference statement over the same tables."""

import datetime as dt

import numpy as np
import pandas as pd

TABLES = ("kline_pages", "klines_hourly", "markets", "session_marks", "api_requests", "daily_sessions")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=df.index)
    for c in df.columns:
        s = df[c]
        if s.dtype == object and len(s) and all(isinstance(v, dt.date) and not isinstance(v, dt.datetime) for v in s.dropna()):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[ns]").astype("int64").where(s.notna(), None).astype("object")
        elif s.dtype == object and len(s) and any(isinstance(v, (list, tuple, np.ndarray)) for v in s.dropna()):
            out[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, tuple, np.ndarray)) else None)
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype("float64")
        elif pd.api.types.is_bool_dtype(s) or pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("object").where(s.notna(), None)
        else:
            out[c] = s.astype("object").where(s.notna(), None)
    return out


def _missing(v) -> bool:
    return v is None or (isinstance(v, float) and np.isnan(v)) or v is pd.NaT


def mismatches(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> list[str]:
    """Differences between two results as readable lines; empty when they agree.

    Rows are matched after sorting by every non-float column; floats compare with tolerance.
    """
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} vs {len(expected)}")
        return problems
    if len(actual) == 0:
        return problems
    a, e = _normalise(actual), _normalise(expected)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])] or list(a.columns)

    def order(df):
        return df.assign(_k=df[keys].astype(str).agg("|".join, axis=1)).sort_values("_k").drop(columns="_k").reset_index(drop=True)

    a, e = order(a), order(e)
    for c in a.columns:
        if pd.api.types.is_float_dtype(a[c]) or pd.api.types.is_float_dtype(e[c]):
            x = pd.to_numeric(a[c], errors="coerce").to_numpy(dtype="float64")
            y = pd.to_numeric(e[c], errors="coerce").to_numpy(dtype="float64")
            same = np.isclose(x, y, rtol=rtol, atol=atol, equal_nan=True)
            if not same.all():
                i = int(np.argmin(same))
                problems.append(f"{c}: {int((~same).sum())} values differ, e.g. {x[i]!r} vs {y[i]!r}")
        else:
            diff = [(x, y) for x, y in zip(a[c], e[c]) if not (x == y or (_missing(x) and _missing(y)))]
            if diff:
                problems.append(f"{c}: {len(diff)} values differ, e.g. {diff[0]!r}")
    return problems
