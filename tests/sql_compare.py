"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["daily_sales", "weekly_sales", "sales_feed"]


def _norm(v):
    if isinstance(v, dt.datetime):
        return round(v.timestamp(), 6)
    return v


def duckdb_rows(table_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet')"
                    if os.path.isdir(path) else f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return Counter(tuple(_norm(v) for v in row) for row in con.sql(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same_rows(df, table_dir: str, sql: str) -> None:
    got, want = spark_rows(df), duckdb_rows(table_dir, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
