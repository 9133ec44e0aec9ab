"""Compare a Spark DataFrame with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["raw_orders", "delivery_feed", "order_events"]


def duckdb_rows(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).tz_localize(None).isoformat() if getattr(v, "tzinfo", None) else pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        return tuple(_norm(x, digits) for x in list(v))
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalised(df: pd.DataFrame, digits: int = 6) -> list[tuple]:
    rows = []
    for rec in df.astype(object).where(pd.notna(df), None).itertuples(index=False):
        rows.append(tuple(_norm(v, digits) for v in rec))
    return rows


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict(recursive=True) for r in rows], columns=df.columns)


def assert_same_rows(spark_df, sql: str, data_dir: str, ordered: bool = False, digits: int = 6) -> None:
    got = spark_rows(spark_df)
    want = duckdb_rows(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = normalised(got, digits), normalised(want, digits)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    if not ordered:
        g, w = sorted(g, key=repr), sorted(w, key=repr)
    diffs = [(a, b) for a, b in zip(g, w) if a != b]
    assert not diffs, f"{len(diffs)} differing rows, first: {diffs[:3]}"
