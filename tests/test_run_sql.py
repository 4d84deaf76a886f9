"""The listings behind stored reports, over made-up rows."""

from __future__ import annotations

import datetime as dt

from shelfprice import queries


def test_each_report_counts_its_day_without_joining_every_listing(spark, scratch):
    day = dt.date(2026, 4, 1)
    listings = [(day, "home")] * 30 + [(day, "rival")] * 20 + [(None, "home")]
    spark.createDataFrame(listings, "scraped_date date, source string").write.parquet(f"{scratch}/price_listings.parquet")
    at, later = dt.datetime(2026, 4, 1, 19), dt.datetime(2026, 4, 2, 19)
    insights = [(i, "pricing_analysis", at) for i in range(40)] + [(40, "pricing_analysis", later), (41, "product_matches", at)]
    spark.createDataFrame(insights, "id long, insight_type string, created_at timestamp_ntz").write.parquet(f"{scratch}/insights.parquet")
    result = queries.run_sql(spark, scratch)
    assert {tuple(r) for r in result.collect()} == {(i, at, 30, 20) for i in range(40)} | {(40, later, 0, 0)}
    # The join sees one row a day: listings are grouped below it.
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [scraped_date" in plan[plan.index("Join"):]
