"""Helpers comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["monitoring_stations", "series_info", "daily_values", "lake_samples", "grid_values",
          "flow_links", "catchment_shapes", "catalog_pages"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _when(v):
    ts = pd.Timestamp(v)
    if ts.tzinfo is not None:
        ts = ts.tz_convert(None)
    if ts == ts.normalize():
        return ts.date()
    return ts.to_pydatetime()


def _norm(v):
    import datetime as dt
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return _when(v)
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return None if math.isnan(v) else round(float(v), 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def mismatches(spark_df, sql: str, data_dir: str, tol: float = 1e-6) -> list[str]:
    """Differences between a Spark DataFrame and the SQL result (as text)."""
    got = spark_df.toPandas()
    want = duck(data_dir).execute(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        return problems
    g, w = rows_of(got), rows_of(want)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                if abs(x - y) > tol * max(1.0, abs(y)):
                    problems.append(f"{a} != {b}")
                    break
            elif x != y:
                problems.append(f"{a} != {b}")
                break
        if len(problems) > 5:
            break
    return problems
