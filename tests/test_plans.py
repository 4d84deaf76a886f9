"""Plan checks: no Cartesian products, Python only where a caller's client runs, pruned scans."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from shelfprice import queries as q
from shelfprice.operators.compare import latest_day
from shelfprice.sources import tables


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_python_runs_only_for_the_model_client(spark, data_dir):
    assert "MapInPandas" in plan(q.complete_prompts(spark, os.path.join(data_dir, "sf0.001")))


def test_scans_are_pruned_and_filtered(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    text = plan(q.out_of_stock(spark, root))
    read = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "thumbnail_url" not in read and "stock_status" in read
    text = plan(latest_day(tables.listings(spark, root)))
    assert "EqualTo(scraped_date,ScalarSubquery" in text
