"""Helpers for tests: data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

RAW_TABLES = ("categories", "sellers", "customers", "geolocation", "products", "purchases", "order_items", "payments", "reviews")


def data_dir(name: str) -> str:
    """A folder of test tables (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(src_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads=1")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{src_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def _key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def compare(spark_df, con, sql: str, ordered: bool = False) -> tuple[bool, str]:
    """Compare a Spark result with a DuckDB statement; returns (equal, message)."""
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(con.execute(sql).fetchall())
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    if got == want:
        return True, f"{len(got)} rows equal"
    extra = [r for r in got if r not in want][:5]
    missing = [r for r in want if r not in got][:5]
    return False, f"spark {len(got)} rows, duckdb {len(want)} rows; spark-only {extra}; duckdb-only {missing}"
