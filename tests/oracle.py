"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "play_history",
    "artist_catalog",
    "artist_updates",
    "listener_clocks",
    "labeled_rows",
    "pixel_rows",
    "image_files",
    "model_weights",
    "class_names",
]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (float, np.floating)):
        r = round(float(v), places)
        return 0.0 if r == 0 else r
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S.%f")
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str], places: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    def coarse(x):
        if isinstance(x, float):
            return (1, f"{x:.3f}")
        if isinstance(x, tuple):
            return (2, str(tuple(coarse(y) for y in x)))
        return (x is None, str(x))

    return tuple(coarse(x) for x in row)


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-7) -> None:
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows(got, cols), rows(want, cols)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    bad = [(a, b) for a, b in zip(g, w) if not _close(a, b, tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_matches(spark_df, tables_dir: str, sql: str, tol: float = 1e-7) -> None:
    assert_frames_match(spark_df.toPandas(), duck(tables_dir, sql), tol)
