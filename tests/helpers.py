"""Shared helpers: DuckDB over the feed tables, and order-free frame comparison."""

import math
import os

import duckdb
import pandas as pd

FEED_TABLES = ["match_feed", "feed_files", "feed_lines", "league_register"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in FEED_TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)) or hasattr(v, "as_tuple"):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return str(v.date()) if v == v.normalize() else str(v)
    if hasattr(v, "isoformat"):
        return str(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    return v


def normalized(df: pd.DataFrame, columns=None) -> list:
    columns = columns or list(df.columns)
    rows = [tuple(_cell(v) for v in r) for r in df[columns].astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df: pd.DataFrame, expected: pd.DataFrame):
    assert list(spark_df.columns) == list(expected.columns)
    got, want = normalized(spark_df), normalized(expected)
    assert len(got) == len(want)
    assert got == want
