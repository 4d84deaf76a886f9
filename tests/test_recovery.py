"""Jobs that are repeated, cut short or meet unusual input keep their results right."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from shelfprice.functions.variants import parse_single_json
from shelfprice.operators import prompts
from shelfprice.operators.attributes import brand_of_names
from shelfprice.operators.ranking import rank_within
from shelfprice.plans import daily
from shelfprice.sources import store, tables


def test_brand_lookup_takes_a_dictionary_of_any_size(spark):
    aliases = spark.range(120_000).select(F.concat(F.lit("Maker"), "id").alias("alias"), F.col("id").cast("string").alias("brand")) \
        .unionByName(spark.createDataFrame([("ซาชัย", "sachai"), ("Ka", "ka")], "alias string, brand string"))
    names = spark.createDataFrame([("น้ำดื่มตราซาชัย 600 มล.",), ("MAKER119999 water",), ("kappa",), ("nothing",), ("",)], "name string")
    found = {r.name: r.brand for r in brand_of_names(names, aliases).collect()}
    assert found == {"น้ำดื่มตราซาชัย 600 มล.": "sachai", "MAKER119999 water": "119999", "kappa": "ka"}


def test_only_one_complete_json_value_counts(spark):
    # Deliberately broken texts.
    texts = {'{"a":1}': True, ' [1, 2]\n': True, '{"a":1},2] junk': False, '{"a":1} x': False, '{"a":1},"end"] x': False, "": False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_single_json(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_years_of_partitions_fit_one_condition(spark):
    days = [dt.date(2018, 1, 1) + dt.timedelta(i) for i in range(3000)]
    wanted = store.partition_filter([(d, s) for d in days for s in ("home", "rival")])
    rows = spark.createDataFrame([(days[5], "home"), (days[5], "other"), (dt.date(2000, 1, 1), "home")], "scraped_date date, source string")
    assert rows.where(wanted).count() == 1


def test_values_with_braces_stay_as_they_are(spark):
    text = prompts.fill_template("{{{a}}} {b} {c}", {"a": F.lit("{b}"), "b": F.lit("x")})
    assert spark.range(1).select(text).first()[0] == "{{b}} x {c}"


def test_ranking_keeps_nothing_in_executor_memory(spark):
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    rank_within(spark.range(100).withColumn("g", F.col("id") % 3), ["g"], [F.col("id")]).count()
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == before


@pytest.fixture
def two_days(spark, data_dir):
    """One day with matches, and one on which the retailers share no product."""
    rows = tables.listings(spark, os.path.join(data_dir, "sf0.001"))
    day = rows.groupBy("scraped_date").agg(F.count_distinct("source").alias("n")).where("n = 2").agg(F.min("scraped_date")).first()[0]
    one = rows.where(F.col("scraped_date") == F.lit(day))
    lonely = one.withColumns({"scraped_date": F.lit(dt.date(2030, 1, 1)), "name": F.concat("source", F.lit(" only"))})
    return one.unionByName(lonely).checkpoint()


def test_jobs_on_one_store_each_keep_their_insights(spark, data_dir, scratch, two_days):
    aliases = tables.brand_aliases(spark, os.path.join(data_dir, "sf0.001"))
    work = os.path.join(scratch, "store")

    def refused(prompt):
        raise ConnectionError("no answer")

    daily.daily_match_compare_report(spark, two_days, aliases, work)
    stored = {(r.created_at.date(), r.insight_type): r.content for r in store.read_insights(spark, work).collect()}
    assert len(stored) == 4 and stored[dt.date(2030, 1, 1), "product_matches"] == "[]"
    assert "No matched products" in stored[dt.date(2030, 1, 1), "pricing_analysis"]
    assert daily.model_match_run(spark, two_days, work, refused).count() == 0
    assert daily.model_match_run(spark, two_days, work).count() == 2
    daily.analyze_pricing_run(spark, two_days, work, aliases)
    daily.daily_match_compare_report(spark, two_days, aliases, work)
    assert store.read_insights(spark, work).count() >= 6
    ids = [r.id for r in store.read_insights(spark, work).collect()]
    assert len(ids) == len(set(ids))
