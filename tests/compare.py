"""Helpers comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("care_export", "performance_export", "measure_catalog", "reporting_periods", "payment_tiers")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of_spark(df, columns) -> list[tuple]:
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def same_multiset(a: list[tuple], b: list[tuple], places: int = 6) -> tuple[bool, list, list]:
    ca = Counter(_norm(r, places) for r in a)
    cb = Counter(_norm(r, places) for r in b)
    return ca == cb, list((ca - cb).elements())[:5], list((cb - ca).elements())[:5]
