"""Named queries over a folder of tables: each takes (spark, root) and returns a DataFrame.

``root`` holds one Parquet table per name (``price_listings``, ``price_observations``,
``insights``, ``feed_payloads``, ``brand_aliases``). These functions only read the tables
and call the operators; the logic lives in :mod:`shelfprice.operators`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfprice.operators import approx as approx_ops
from shelfprice.operators import attributes as attributes_ops
from shelfprice.operators import clusters as cluster_ops
from shelfprice.operators import compare as compare_ops
from shelfprice.operators import fields as field_ops
from shelfprice.operators import forecast as forecast_ops
from shelfprice.operators import inflation as inflation_ops
from shelfprice.operators import insights as insight_ops
from shelfprice.operators import listings as listing_ops
from shelfprice.operators import prompts as prompt_ops
from shelfprice.operators import quality as quality_ops
from shelfprice.operators import report as report_ops
from shelfprice.plans import daily as daily_jobs
from shelfprice.session import fresh_dir
from shelfprice.sources import store
from shelfprice.sources import tables


def _l(spark, root):
    return tables.listings(spark, root)


# Listing views and dashboard tables.
def source_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.source_snapshot(_l(spark, root))


def price_lookup(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.price_lookup(_l(spark, root))


def browse_listings(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.browse_listings(_l(spark, root))


def on_sale(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.on_sale(_l(spark, root))


def out_of_stock(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.out_of_stock(_l(spark, root))


def available_dates(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.available_dates(_l(spark, root))


def source_kpis(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.source_kpis(_l(spark, root))


def selection_kpis(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.selection_kpis(_l(spark, root))


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.price_trend(_l(spark, root))


def count_trend(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.count_trend(_l(spark, root))


def trend_coverage(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.trend_coverage(_l(spark, root))


def top_priced(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.top_priced(_l(spark, root))


def top_discounts(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.top_discounts(_l(spark, root))


def savings_table(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.savings_table(_l(spark, root))


def prefix_compare(spark: SparkSession, root: str) -> DataFrame:
    return listing_ops.prefix_compare(_l(spark, root))


# Matching and comparison.
def product_attributes(spark: SparkSession, root: str) -> DataFrame:
    return attributes_ops.product_attributes(_l(spark, root), tables.brand_aliases(spark, root))


def home_dearer_latest_day(spark: SparkSession, root: str) -> DataFrame:
    return compare_ops.home_dearer_latest_day(_l(spark, root), tables.brand_aliases(spark, root))


# Insights.
def _matches(spark, root):
    return insight_ops.latest_match_set(tables.insights(spark, root), _l(spark, root))


def classify_match_replies(spark: SparkSession, root: str) -> DataFrame:
    return insight_ops.classify_match_replies(tables.insights(spark, root))


def parse_matches(spark: SparkSession, root: str) -> DataFrame:
    return insight_ops.parse_matches(tables.insights(spark, root))


def latest_match_set(spark: SparkSession, root: str) -> DataFrame:
    return _matches(spark, root)


def recent_insights(spark: SparkSession, root: str) -> DataFrame:
    return insight_ops.recent_insights(tables.insights(spark, root))


def latest_insights(spark: SparkSession, root: str) -> DataFrame:
    return insight_ops.latest_insights(tables.insights(spark, root))


def validate_matches(spark: SparkSession, root: str) -> DataFrame:
    return insight_ops.validate_matches(_matches(spark, root), _l(spark, root))


def snapshot_readiness(spark: SparkSession, root: str) -> DataFrame:
    return insight_ops.snapshot_readiness(_l(spark, root), _matches(spark, root))


def compare_matched(spark: SparkSession, root: str) -> DataFrame:
    return compare_ops.compare_matched(_matches(spark, root), _l(spark, root))


def rank_by_gap(spark: SparkSession, root: str) -> DataFrame:
    return compare_ops.rank_by_gap(compare_matched(spark, root))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    return approx_ops.approx_distinct_products(tables.observations(spark, root))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_ops.approx_price_quantiles(tables.observations(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_ops.feed_quality_report(tables.payloads(spark, root))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast_ops.price_forecast(_l(spark, root))


def product_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    return cluster_ops.product_identity_clusters(tables.insights(spark, root), _l(spark, root))


# Report tables over the day's comparison.
def position_overview(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.position_overview(compare_matched(spark, root))


def vulnerabilities(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.vulnerabilities(compare_matched(spark, root))


def strengths(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.strengths(compare_matched(spark, root))


def promotion_comparison(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.promotion_comparison(compare_matched(spark, root))


def comparability_flags(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.comparability_flags(compare_matched(spark, root), _l(spark, root),
                                          tables.brand_aliases(spark, root))


def action_items(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.action_items(compare_matched(spark, root), _l(spark, root), tables.brand_aliases(spark, root))


def brand_price_index(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.brand_price_index(compare_matched(spark, root), _l(spark, root),
                                        tables.brand_aliases(spark, root))


def pricing_report(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.pricing_report(compare_matched(spark, root), _l(spark, root), tables.brand_aliases(spark, root))


def comparison_digest(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.comparison_digest(compare_matched(spark, root))


# Prompts for an external matcher or report writer.
def candidate_sample(spark: SparkSession, root: str) -> DataFrame:
    return prompt_ops.candidate_sample(_l(spark, root))


def candidate_digest(spark: SparkSession, root: str) -> DataFrame:
    return prompt_ops.candidate_digest(_l(spark, root))


def assemble_prompts(spark: SparkSession, root: str) -> DataFrame:
    return prompt_ops.assemble_prompts(prompt_ops.candidate_digest(_l(spark, root)),
                                       report_ops.comparison_digest(compare_matched(spark, root)))


def complete_prompts(spark: SparkSession, root: str) -> DataFrame:
    """Answers of the built-in matcher, which understands match prompts only."""
    asks = prompt_ops.match_prompts(prompt_ops.candidate_digest(_l(spark, root)))
    return prompt_ops.complete_prompts(asks, daily_jobs.offline_matcher)


def _seeded_store(spark, root, name, with_insights=False):
    work = fresh_dir(spark, name)
    store.seed_listings(spark, work, _l(spark, root))
    if with_insights:
        tables.insights(spark, root).write.mode("append").parquet(store.path(work, "insights"))
    return work


def analyze_pricing_run(spark: SparkSession, root: str) -> DataFrame:
    work = _seeded_store(spark, root, "analyze_pricing_run", with_insights=True)
    return daily_jobs.analyze_pricing_run(spark, _l(spark, root), work, tables.brand_aliases(spark, root))


def daily_match_compare_report(spark: SparkSession, root: str) -> DataFrame:
    return daily_jobs.daily_match_compare_report(spark, _l(spark, root), tables.brand_aliases(spark, root),
                                                 fresh_dir(spark, "daily_match_compare_report"))


def model_match_run(spark: SparkSession, root: str) -> DataFrame:
    return daily_jobs.model_match_run(spark, _l(spark, root), fresh_dir(spark, "model_match_run"))


def member_price_gap(spark: SparkSession, root: str) -> DataFrame:
    return report_ops.member_price_gap(compare_matched(spark, root), _l(spark, root))


def price_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return forecast_ops.forecast_backtest(_l(spark, root))


def run_daily(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds into a seeded history, then matches, prices and reports of the days they touched."""
    return daily_jobs.run_daily(spark, tables.payloads(spark, root), _seeded_store(spark, root, "run_daily"),
                                tables.brand_aliases(spark, root))


# How many listings of each retailer stood behind each stored insight of one type.
# Listings are counted once a day, however many insights the day has.
REPORT_BACKING_SQL = """
WITH days AS (SELECT scraped_date, count_if(source = 'home') AS home, count_if(source = 'rival') AS rival
              FROM price_listings GROUP BY scraped_date)
SELECT i.id AS insight_id, i.created_at, coalesce(sum(d.home), 0) AS home_products,
       coalesce(sum(d.rival), 0) AS rival_products
FROM insights i LEFT JOIN days d ON d.scraped_date = CAST(i.created_at AS DATE)
WHERE i.insight_type = :insight_type GROUP BY i.id, i.created_at
"""


def run_sql(spark: SparkSession, root: str) -> DataFrame:
    """A parameterised SELECT over the stored tables: the listings behind each pricing analysis."""
    tables.register_tables(spark, root, ["price_listings", "insights"])
    return tables.run_sql(spark, REPORT_BACKING_SQL, {"insight_type": "pricing_analysis"})


def report_versions(spark: SparkSession, root: str) -> DataFrame:
    return daily_jobs.report_versions(spark, tables.read_table(spark, root, "matched_prices"), fresh_dir(spark, "report_versions"))


def retailer_inflation(spark: SparkSession, root: str) -> DataFrame:
    return inflation_ops.retailer_inflation(_l(spark, root))


def feed_schema_changes(spark: SparkSession, root: str) -> DataFrame:
    return field_ops.feed_schema_changes(tables.payloads(spark, root))
