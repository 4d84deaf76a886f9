"""Daily jobs: match, compare, report, and store the results as insights.

Jobs never read the clock: each stored insight is stamped at a fixed time of its own
day (19:00 for match sets, 19:01 for reports). A rerun over the same data appends nothing.
After late pages changed a day, its match set or report gets a new version, stamped a
second later than the one before, which readers of the newest insight then see.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators import compare as cmp
from shelfprice.operators import insights as ins
from shelfprice.operators import matching, prompts, report, versions
from shelfprice.operators.attributes import product_attributes
from shelfprice.operators.ranking import rank_within
from shelfprice.schemas import INSIGHT_ANALYSIS, INSIGHT_MATCHES
from shelfprice.sources import store
from shelfprice.sources.replies import stored_replies

MATCH_TIME = "19:00:00"
REPORT_TIME = "19:01:00"
RESTATED_TIME = "19:02:00"


def stamp(day_col, time_of_day: str):
    return F.to_timestamp_ntz(F.concat(day_col.cast("string"), F.lit(" " + time_of_day)))


def _report_of_each(days: DataFrame, reports: DataFrame) -> DataFrame:
    """scraped_date and report of every given day; a day without matched products has a report saying so."""
    nothing = F.format_string("Prices on %s\n\nNo matched products.", F.col("scraped_date").cast("string"))
    return days.join(reports, "scraped_date", "left").select("scraped_date", F.coalesce("content", nothing).alias("content"))


def analyze_pricing_run(spark: SparkSession, listings: DataFrame, root: str, aliases: DataFrame,
                        home: str = "home", rival: str = "rival", run_id: str | None = None) -> DataFrame:
    """Rank each ready day's matched pairs by gap and store one report per ready day.

    The match set in force per day comes from the store's insights. Days that are not
    ready are recorded with their readiness status and give no rows.
    """
    run_id = run_id or uuid.uuid4().hex
    store.ensure_tables(spark, root)
    insights = store.read_insights(spark, root)
    pairs = ins.latest_match_set(insights, listings)
    readiness = ins.snapshot_readiness(listings, pairs, home, rival).checkpoint()
    store.record_skipped(readiness.where(F.col("status") != "ready").select("scraped_date", "status"),
                         root, "analyze_pricing", run_id)
    ready = readiness.where(F.col("status") == "ready").select("scraped_date")
    comparison = cmp.compare_matched(pairs.join(ready, "scraped_date", "left_semi"), listings, home, rival).checkpoint()
    reports = report.pricing_report(comparison, listings, aliases, home=home, rival=rival)
    store.append_versions(spark, root, "analyze_pricing", reports.select(
        "scraped_date", "insight_type", "content", stamp(F.col("scraped_date"), REPORT_TIME).alias("created_at")))
    return cmp.rank_by_gap(comparison)


def daily_match_compare_report(spark: SparkSession, listings: DataFrame, aliases: DataFrame, root: str,
                               home: str = "home", rival: str = "rival", run_id: str | None = None) -> DataFrame:
    """Match both retailers' products without a model, compare each pair, store set and report.

    Days without listings on both sides are recorded and skipped. Each processed day
    appends one ``product_matches`` insight (its pairs as JSON) and one
    ``pricing_analysis`` insight, and again one whose content has changed since.
    """
    run_id = run_id or uuid.uuid4().hex
    store.ensure_tables(spark, root)
    sides = listings.groupBy("scraped_date").agg(
        F.count_if(F.col("source") == home).alias("h"), F.count_if(F.col("source") == rival).alias("r"))
    reason = F.when(F.col("h") == 0, F.lit("no_home")).when(F.col("r") == 0, F.lit("no_rival"))
    store.record_skipped(sides.select("scraped_date", reason.alias("status")).where(F.col("status").isNotNull()),
                         root, "daily_match_compare", run_id)
    # Name attributes serve both the matcher and the comparability flags of the report.
    attrs = product_attributes(listings, aliases).checkpoint()
    pairs = matching.matched_pairs(attrs, home, rival).drop("distance")
    ordered = rank_within(pairs, ["scraped_date"], [F.col("home_sku"), F.col("rival_sku")], "_n")
    pairs = ordered.withColumn("pos", (F.col("_n") - 1).cast("long")).withColumn("product_name", F.lit(None)
                                                                                 .cast("string"))
    comparison = cmp.compare_matched(pairs, listings, home, rival).checkpoint()
    # Every day with both sides listed gets its match set and report, also if nothing matched.
    days = sides.where(reason.isNull()).select("scraped_date").checkpoint()
    sets = comparison.groupBy("scraped_date").agg(F.array_sort(F.collect_list(F.struct(
        "pos", "home_sku", "rival_sku", "product"))).alias("_s"))
    content = F.to_json(F.transform("_s", lambda x: F.struct(
        x["home_sku"].alias("home_id"), x["rival_sku"].alias("rival_id"), x["product"].alias("product_name"))))
    store.append_versions(spark, root, "daily_match_compare", days.join(sets, "scraped_date", "left").select(
        "scraped_date", F.lit(INSIGHT_MATCHES).alias("insight_type"), F.coalesce(content, F.lit("[]")).alias("content"),
        stamp(F.col("scraped_date"), MATCH_TIME).alias("created_at")))
    reports = report.pricing_report(comparison, listings, aliases, home=home, rival=rival, attrs=attrs)
    store.append_versions(spark, root, "daily_match_compare", _report_of_each(days, reports).select(
        "scraped_date", F.lit(INSIGHT_ANALYSIS).alias("insight_type"), "content",
        stamp(F.col("scraped_date"), REPORT_TIME).alias("created_at")))
    return comparison.select(*cmp.DAILY_COLUMNS)


def restate_comparisons(spark: SparkSession, before: DataFrame, touched: DataFrame, root: str, aliases: DataFrame,
                        home: str = "home", rival: str = "rival") -> DataFrame:
    """Matched pairs whose comparison changed since the history looked like ``before``.

    ``touched`` names the days (scraped_date) that late rows reached; days that ``before``
    lacks are new and not restated. Both comparisons use the match sets in force before.
    Returns one row for each pair that only one comparison has or whose selling prices
    differ. Every day with such a pair gets one corrected report. Its id depends on the
    report's text, so a rerun adds none, and a later correction adds another.
    """
    store.ensure_tables(spark, root)
    days = before.select("scraped_date").distinct().join(touched, "scraped_date", "left_semi").checkpoint()
    now = store.read_listings(spark, root).join(days, "scraped_date", "left_semi")
    pairs = ins.latest_match_set(store.read_insights(spark, root), before).join(days, "scraped_date", "left_semi").checkpoint()
    corrected = cmp.compare_matched(pairs, now, home, rival).checkpoint()
    earlier = cmp.compare_matched(pairs, before.join(days, "scraped_date", "left_semi"), home, rival)
    key = ["scraped_date", "pos", "home_sku", "rival_sku"]

    def prices(comparison: DataFrame, when: str) -> DataFrame:
        return comparison.select(*key, F.col("home_final").alias(f"{when}_home"), F.col("rival_final").alias(f"{when}_rival"),
                                 F.col("price_diff").alias(f"{when}_diff"), F.col("position").alias(f"{when}_position"))

    same = F.col("old_home").eqNullSafe(F.col("new_home")) & F.col("old_rival").eqNullSafe(F.col("new_rival"))
    one_sided = F.col("old_position").isNull() | F.col("new_position").isNull()
    changed = prices(earlier, "old").join(prices(corrected, "new"), key, "full").where(~same | one_sided).select(
        *key, *[f"{when}_{what}" for what in ("home", "rival", "diff", "position") for when in ("old", "new")]).checkpoint()

    restated = changed.select("scraped_date").distinct()
    reports = report.pricing_report(corrected.join(restated, "scraped_date", "left_semi"), now, aliases, home=home, rival=rival)
    store.append_insights(spark, root, _report_of_each(restated, reports).select(
        store.insight_id("restate_comparisons", F.lit(INSIGHT_ANALYSIS), F.col("scraped_date"), F.col("content")).alias("id"),
        F.lit(INSIGHT_ANALYSIS).alias("insight_type"), "content",
        stamp(F.col("scraped_date"), RESTATED_TIME).alias("created_at")))
    return changed


def report_versions(spark: SparkSession, prices: DataFrame, root: str) -> DataFrame:
    """Every version of each day's comparison in a log of matched prices, each stored with its report.

    A report is stamped with the time its version became valid. Its id depends on day, time
    and text, so a rerun over the same log stores nothing and earlier reports stay.
    """
    changes = versions.comparison_changes(prices).checkpoint()
    each = versions.report_versions(changes).checkpoint()
    reports = versions.version_reports(each, changes)
    store.append_insights(spark, root, reports.select(
        store.insight_id("report_versions", F.lit(INSIGHT_ANALYSIS), F.col("scraped_date"), F.col("valid_from"), F.col("content")).alias("id"),
        F.lit(INSIGHT_ANALYSIS).alias("insight_type"), "content", F.col("valid_from").alias("created_at")))
    return each


_LINE = re.compile(r"^- SKU:(?P<sku>.*?) \| (?P<name>.*) \| ฿")
_VOLUME = re.compile(r"(?i)(\d+(?:\.\d+)?)\s*(มล|ml|ลิตร|l(?![a-z]))")
_PACK = re.compile(r"(?i)(?:แพ็ค|pack|x)\s*(\d+)")


def offline_matcher(prompt: str) -> str:
    """A stand-in matcher client for runs without a hosted model.

    It reads the two SKU lists of a match prompt and pairs lines with the same
    volume, piece count and first word, each SKU at most once, answering in the reply
    format a model is asked for (a JSON array of home_id, rival_id, product_name).
    """
    sections, current = {}, None
    for line in prompt.splitlines():
        if line.endswith("products:"):
            current = line[: -len(" products:")]
            sections[current] = []
        elif current and (m := _LINE.match(line)):
            sections[current].append((m["sku"], m["name"]))
    if len(sections) < 2:
        return "[]"
    (_, left), (_, right) = list(sections.items())[:2]

    def key(name):
        v = _VOLUME.search(name)
        ml = None if not v else round(float(v[1]) * (1000 if v[2].lower() in ("ลิตร", "l") else 1))
        p = _PACK.search(name)
        first = name.split()[0].lower() if name.split() else ""
        return (ml, int(p[1]) if p else 1, first)

    free = {}
    for sku, name in right:
        free.setdefault(key(name), []).append(sku)
    out = []
    for sku, name in left:
        k = key(name)
        if k[0] is not None and free.get(k):
            out.append({"home_id": sku, "rival_id": free[k].pop(0), "product_name": name})
    return json.dumps(out, ensure_ascii=False)


def model_match_run(spark: SparkSession, listings: DataFrame, root: str,
                    client: Callable[[str], str] = offline_matcher, home: str = "home", rival: str = "rival",
                    template: str = prompts.DEFAULT_MATCH_TEMPLATE, sample: int = 30) -> DataFrame:
    """Sample both retailers per day, prompt the client, classify each reply and store it.

    Returns the stored insight rows of this run (id, insight_type, content, created_at).
    Replies are kept in the store, so a rerun asks only what has none yet.
    """
    store.ensure_tables(spark, root)
    digests = prompts.candidate_digest(listings, sample)
    asks = prompts.match_prompts(digests, template, home, rival)
    replies = stored_replies(spark, root, asks, client).checkpoint()
    # A failed call is recorded as a skipped day, so that a later run can still store its reply.
    store.record_skipped(replies.where(F.col("reply").isNull()).select("scraped_date", F.col("error").alias("status")),
                         root, "model_match", uuid.uuid4().hex)
    stored = replies.where(F.col("reply").isNotNull()).select(
        store.insight_id("model_match", F.lit(INSIGHT_MATCHES), F.col("scraped_date")).alias("id"),
        F.lit(INSIGHT_MATCHES).alias("insight_type"),
        F.col("reply").alias("content"),
        stamp(F.col("scraped_date"), MATCH_TIME).alias("created_at"))
    classified = ins.classify_match_replies(stored).join(stored.select("id", "created_at"), "id")
    return store.append_insights(spark, root, classified)


def run_daily(spark: SparkSession, payloads: DataFrame, root: str, aliases: DataFrame, home: str = "home",
              rival: str = "rival") -> DataFrame:
    """The whole daily flow over landed payloads: ingest both feeds into the store, then match,
    compare and store a match set and a report for every day the payloads touched.

    Returns the day's comparison rows. Days without listings on both sides are recorded
    and skipped by the match-and-report step.
    """
    from shelfprice.plans import ingest
    home_rows = ingest.ingest_home_feed(spark, payloads, root, home, rival)
    rival_rows = ingest.ingest_rival_pages(spark, payloads, root, home, rival)
    days = home_rows.select("scraped_date").unionByName(rival_rows.select("scraped_date")).distinct()
    listings = store.read_listings(spark, root).join(days, "scraped_date", "left_semi").checkpoint()
    return daily_match_compare_report(spark, listings, aliases, root, home, rival)
