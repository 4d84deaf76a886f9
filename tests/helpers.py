"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["price_listings", "price_observations", "insights", "feed_payloads", "brand_aliases", "matched_prices"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", repr(v))
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    if v is None:
        return ("null",)
    return ("v", v)


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str):
    got = rows_of_spark(df)
    want = rows_of_sql(con, sql)
    assert len(got) == len(want), f"{len(got)} rows against {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n spark {g}\n sql   {w}"
