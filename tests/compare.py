"""Helpers for the tests: run reference SQL in DuckDB and compare result multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = [
    "yellow_lines", "green_lines", "uber_lines", "bike_lines", "entrance_lines", "site_lines",
    "orders", "customer", "nation",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return norm(tuple(value), digits)
    return value


def spark_rows(df, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 9) -> Counter:
    return Counter(tuple(norm(v, digits) for v in r) for r in con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
