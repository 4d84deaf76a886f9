"""Rounding expressions against Python's own rounding, on many doubles."""

from __future__ import annotations

import random
import struct

import duckdb

from shelfprice.functions.rounding import py_round
from shelfprice.sqltext import py_round_sql


def doubles(n=20000, seed=11):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        kind = rng.random()
        if kind < 0.4:
            out.append(rng.randint(-100000, 100000) / 1000)      # values near ties in decimal
        elif kind < 0.7:
            out.append(rng.randint(-10**6, 10**6) / 8)           # exact binary ties
        elif kind < 0.9:
            out.append(rng.uniform(-1e6, 1e6))
        else:
            out.append(struct.unpack("d", struct.pack("d", rng.uniform(-100, 100)))[0])
    return out + [2.675, 3.125, 0.125, 0.5, 1.5, 2.5, -2.5, 1.005, 0.0]


def test_py_round_equals_python(spark):
    values = doubles()
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for places in (0, 1, 2):
        got = [r[0] for r in df.select(py_round(df.x, places)).collect()]
        want = [round(v, places) for v in values]
        bad = [(v, g, w) for v, g, w in zip(values, got, want) if g != w]
        assert not bad, bad[:5]


def test_sql_rounding_equals_python():
    values = doubles(5000, seed=5)
    con = duckdb.connect()
    con.execute("CREATE TABLE t (x DOUBLE)")
    con.executemany("INSERT INTO t VALUES (?)", [(v,) for v in values])
    for places in (0, 1, 2):
        got = [r[0] for r in con.execute(f"SELECT {py_round_sql('x', places)} FROM t").fetchall()]
        want = [round(v, places) for v in values]
        assert got == want
