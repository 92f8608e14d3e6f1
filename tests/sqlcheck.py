"""Compare a job's result with its reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ["clinical_records", "input_messages", "prediction_messages", "forest_nodes", "record_fields"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
    return df


def assert_matches(result: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns, same row multiset; doubles equal within ``rel``, NaN equal to NaN."""
    assert list(result.columns) == list(expected.columns)
    assert len(result) == len(expected)
    cols = list(result.columns)
    a = _norm(result).sort_values(cols).reset_index(drop=True)
    b = _norm(expected)[cols].sort_values(cols).reset_index(drop=True)
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            same = (np.isnan(xv) & np.isnan(yv)) | (np.abs(xv - yv) <= rel * np.maximum(1.0, np.abs(yv)))
            assert same.all(), f"column {c}: {xv[~same][:5]} vs {yv[~same][:5]}"
        else:
            same = (x == y) | (x.isna() & y.isna())
            assert same.all(), f"column {c}: {list(x[~same][:5])} vs {list(y[~same][:5])}"


def check_job(spark, job, sql: str, tables_dir: str) -> None:
    assert_matches(job(spark, tables_dir).toPandas(), duck(tables_dir).execute(sql).df())
