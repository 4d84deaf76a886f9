"""Observation streams end with the batch merge's history, however their rows are batched or interrupted."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql.types import StructType
from shelfprice.schemas import LISTING_COLUMNS
from shelfprice.sources import store
from shelfprice.streaming import jobs


def history(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*LISTING_COLUMNS).collect())


def test_payloads_seen_in_earlier_batches_are_ignored(spark, scratch):
    # Made-up responses; H2 arrives again with another price, within a batch and after a restart.
    def response(sku, price):
        return json.dumps({"data": {"products": [{"sku": sku, "name": f"Water {sku}", "price": price, "finalPrice": price}]}})

    def land(name, rows):
        at = dt.datetime(2026, 4, 20, 8)
        full = [(i, "home", at, at + dt.timedelta(minutes=m) if m else None, 200, response(sku, price))
                for i, m, sku, price in rows]
        spark.createDataFrame(full, schema).coalesce(1).write.parquet(os.path.join(scratch, "landing", name))

    def run():
        jobs.stream_feed_ingest(spark, os.path.join(scratch, "landing", "*"), work, base, schema)
        log = spark.read.parquet(os.path.join(work, "payload_log"))
        return sorted((r.payload_id or "", r.body) for r in log.collect())

    schema = StructType.fromDDL(
        "payload_id string, source string, captured_at timestamp_ntz, landed_at timestamp_ntz, http_status int, body string")
    base, work = spark.createDataFrame([], store.LISTING_SCHEMA), os.path.join(scratch, "store")
    land("a b%", [("p1", 5, "H1", 10), ("p2", 9, "H2", 99), ("p2", 3, "H2", 20), (None, 1, "H3", 30)])
    first = [("", response("H3", 30)), ("p1", response("H1", 10)), ("p2", response("H2", 20))]
    assert run() == first
    land("b", [("p2", 1, "H2", 77), ("p4", 0, "H4", 40), (None, 1, "H3", 31)])
    assert run() == first + [("p4", response("H4", 40))]
    assert store.read_listings(spark, work).count() == 4


@pytest.fixture
def few_listings(spark):
    """Made-up listings of both retailers on two days."""
    rows = [{"id": i, "source": ("home", "rival")[i % 2], "sku": f"s{i}", "name": f"made-up tea {i}", "scraped_date": dt.date(2026, 4, 1 + i % 4 // 2)}
            for i in range(1, 13)]
    return spark.createDataFrame(rows, store.LISTING_SCHEMA)


def _whole_rows(spark, work):
    """How many whole rows, not only keys, each folder of a store holds."""
    held = {name: spark.read.schema("name string").option("recursiveFileLookup", "true").parquet(os.path.join(work, name))
            .where("name IS NOT NULL").count() for name in os.listdir(work)}
    return {name: n for name, n in held.items() if n}
