"""Inflation and matcher scores against plain Python over the same rows."""

from __future__ import annotations

import json
import math
import os

import pytest

from shelfprice import queries
from shelfprice.sources import tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inflation_equals_carrying_prices_forward(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = tables.listings(spark, root).select("source", "scraped_date", "sku", "final_price", "scraped_at", "id").collect()
    found = {(r.source, r.scraped_date): r for r in queries.retailer_inflation(spark, root).collect()}
    assert len(found) == len({(r.source, r.scraped_date) for r in rows})
    for source in {r.source for r in rows}:
        prices, index = {}, 100.0
        for day in sorted({r.scraped_date for r in rows if r.source == source}):
            before = dict(prices)
            listed = [r for r in rows if r.source == source and r.scraped_date == day and r.final_price]
            prices.update((r.sku, float(r.final_price)) for r in sorted(listed, key=lambda r: (r.scraped_at, r.id)))
            ratio = math.exp(sum(math.log(prices[s] / p) for s, p in before.items()) / len(before)) if before else None
            index *= ratio or 1
            r = found[source, day]
            assert r.products == len(before) and r.price_index == pytest.approx(index) and r.day_ratio == (ratio and pytest.approx(ratio))
