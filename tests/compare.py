"""Comparison of a Spark result with a DuckDB result, row for row."""

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["posts", "feed_lines", "metric_log", "model_specs", "documents", "embeddings"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v):
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).to_datetime64()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        t = pd.Timestamp(v)
        return (t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t).to_datetime64()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, cols):
    out = [tuple(_norm(r[c]) for c in cols) for _, r in df[cols].iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) if not isinstance(x, tuple) else (False, "t", str(x)) for x in t))


def assert_same(spark_df, duck_df: pd.DataFrame, tol: float = 1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert sorted(cols) == sorted(duck_df.columns), (cols, list(duck_df.columns))
    a, b = rows(got, cols), rows(duck_df, cols)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and abs(u - v) <= tol * max(1.0, abs(v)), (c, x, y)
            else:
                assert u == v, (c, x, y)
