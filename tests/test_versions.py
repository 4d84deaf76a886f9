"""Versions of stored results: each change of the data gives one more, and a rerun gives none."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shelfprice import queries
from shelfprice.plans import daily
from shelfprice.sources import store, tables


def plain_versions(rows):
    """Each day's versions by replaying its runs one after the other."""
    found = []
    for day in sorted({r[1] for r in rows}):
        last, number = None, 0
        for run in sorted({r[6] for r in rows if r[1] == day}):
            newest = {}
            for r in sorted((r for r in rows if r[1] == day and r[6] <= run), key=lambda r: (r[6], r[0])):
                newest[r[2:4]] = r[4:6]
            now = {k: v for k, v in newest.items() if None not in v}
            if now and now != last:
                number, old = number + 1, last or {}
                gaps = [h - r for h, r in now.values()]
                found.append((day, number, run, sum(old.get(k) != now.get(k) for k in old | now), len(now), sum(g > 2 for g in gaps),
                              sum(g < -2 for g in gaps), sum(abs(g) <= 2 for g in gaps)))
                last = now
    return found


def test_versions_equal_a_replay_of_all_runs(spark, scratch):
    rng, rows = random.Random(2), []
    for i in rng.sample(range(1000), 400):
        price = lambda: rng.choice([None, Decimal("0.00"), Decimal("10.00"), Decimal("12.00"), Decimal("12.01")])
        rows.append((i, dt.date(2026, 4, rng.randint(1, 9)), f"h{rng.randint(1, 2)}", f"r{rng.randint(1, 2)}", price(), price(),
                     dt.datetime(2026, 4, 10, rng.randint(0, 12))))
    log = spark.createDataFrame(rows, "id long, scraped_date date, home_sku string, rival_sku string, home_price decimal(10,2), "
                                      "rival_price decimal(10,2), recorded_at timestamp_ntz")
    found = daily.report_versions(spark, log, scratch).orderBy("scraped_date", "version").collect()
    assert [(*r[:3], *r[4:]) for r in found] == plain_versions(rows)
    assert all(a.valid_to == (b.valid_from if a.scraped_date == b.scraped_date else None) for a, b in zip(found, [*found[1:], found[0]]))
    stored = store.read_insights(spark, scratch).collect()
    assert {(r.content.split("\n")[0], r.created_at) for r in stored} == {
        (f"Prices on {r.scraped_date}, version {r.version}", r.valid_from) for r in found} and len(stored) == len(found)
    daily.report_versions(spark, log, scratch)
    assert store.read_insights(spark, scratch).count() == len(stored)
    assert daily.report_versions(spark, log.where("false"), scratch).count() == 0


def test_late_prices_add_one_report_and_a_rerun_none(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    aliases = tables.brand_aliases(spark, root)
    listings = tables.listings(spark, root).where("scraped_date <= '2026-04-03'")
    dearer = (F.col("source") == "home") & (F.col("scraped_date") == "2026-04-02")
    late = listings.withColumn("final_price", F.when(dearer, F.col("final_price") + 50).otherwise(F.col("final_price")).cast("decimal(10,2)"))
    daily.daily_match_compare_report(spark, listings, aliases, scratch)
    first = {r.id: r for r in store.read_insights(spark, scratch).collect()}
    for _ in range(2):
        daily.daily_match_compare_report(spark, late, aliases, scratch)
        now = {r.id: r for r in store.read_insights(spark, scratch).collect()}
        added = [r for i, r in now.items() if i not in first]
        assert first.items() <= now.items() and [r.insight_type for r in added] == ["pricing_analysis"]
        assert added[0].created_at == dt.datetime(2026, 4, 2, 19, 1, 1) and "home dearer" in added[0].content
    # Back to the first prices: the newest report is the right one again.
    daily.daily_match_compare_report(spark, listings, aliases, scratch)
    assert store.read_insights(spark, scratch).count() == len(first) + 2
