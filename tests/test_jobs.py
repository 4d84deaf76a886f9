"""Jobs against a store: ingest, daily analysis, match-and-report, model matching."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from shelfprice.operators import insights
from shelfprice.operators.insights import parse_matches
from shelfprice.plans import daily
from shelfprice.sources import store, tables


def rows(df, cols):
    return sorted(tuple(str(v) for v in r) for r in df.select(*cols).collect())


def test_analysis_appends_one_report_per_ready_day_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    work = os.path.join(scratch, "store")
    store.ensure_tables(spark, work)
    tables.insights(spark, root).write.mode("append").parquet(os.path.join(work, "insights"))
    before = store.read_insights(spark, work).count()
    listings, aliases = tables.listings(spark, root), tables.brand_aliases(spark, root)
    ranked = daily.analyze_pricing_run(spark, listings, work, aliases)
    ready_days = {r.scraped_date for r in ranked.select("scraped_date").distinct().collect()}
    after = store.read_insights(spark, work)
    reports = after.where(F.col("insight_type") == "pricing_analysis").count()
    assert after.count() == before + len(ready_days)
    assert reports >= len(ready_days)
    daily.analyze_pricing_run(spark, listings, work, aliases)
    assert store.read_insights(spark, work).count() == before + len(ready_days)
    skipped = spark.read.parquet(os.path.join(work, "skipped", "analyze_pricing"))
    assert skipped.where(F.col("status") == "ready").count() == 0


def test_model_match_run_stores_classified_replies(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    work = os.path.join(scratch, "store")
    stored = daily.model_match_run(spark, tables.listings(spark, root), work).collect()
    assert stored and all(r.insight_type in ("product_matches", "product_matches_raw") for r in stored)
    assert store.read_insights(spark, work).count() == len(stored)
    assert daily.model_match_run(spark, tables.listings(spark, root), work).count() == 0


def test_run_daily_stores_listings_matches_and_reports(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    work = os.path.join(scratch, "store")
    out = daily.run_daily(spark, tables.payloads(spark, root), work, tables.brand_aliases(spark, root))
    listings = store.read_listings(spark, work)
    assert listings.count() > 0
    days = {r.scraped_date for r in listings.select("scraped_date").distinct().collect()}
    assert {r.scraped_date for r in out.select("scraped_date").distinct().collect()} <= days
    kinds = {r.insight_type for r in store.read_insights(spark, work).collect()}
    assert kinds <= {"product_matches", "pricing_analysis"}


def test_sql_over_registered_tables(spark, data_dir):
    from shelfprice.sources.tables import register_tables, run_sql
    root = os.path.join(data_dir, "sf0.001")
    assert "price_listings" in register_tables(spark, root)
    n = run_sql(spark, "SELECT count(*) AS n FROM price_listings WHERE source = :s", {"s": "home"}).first().n
    assert n == tables.listings(spark, root).where(F.col("source") == "home").count()
