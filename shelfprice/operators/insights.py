"""Stored model replies: classification, match-set parsing and the sets in force per day.

Insights are an append-only log of typed text rows. A match set is a JSON array of
``{home_id, rival_id, product_name}`` objects; raw replies are kept verbatim and never
count as a set. The tables here are small (a few rows per day), but every operator is
still a DataFrame plan so that one job serves any number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.functions.variants import field, parse_single_json
from shelfprice.operators.asof import as_of
from shelfprice.schemas import INSIGHT_ANALYSIS, INSIGHT_MATCHES, INSIGHT_MATCHES_RAW

JSON_SPACE = "^[ \t\n\r]+|[ \t\n\r]+$"


def classify_match_replies(replies: DataFrame, content: str = "content") -> DataFrame:
    """Valid JSON replies become ``product_matches`` with compact, key-sorted JSON; others stay raw.

    A reply is valid when, after trimming surrounding white space, it is exactly one JSON
    value with nothing after it (no NaN or Infinity, no repeated key). Fenced JSON is raw.
    """
    rows = replies.where(F.col("insight_type").isin(INSIGHT_MATCHES, INSIGHT_MATCHES_RAW)) \
        if "insight_type" in replies.columns else replies
    doc = parse_single_json(F.regexp_replace(F.col(content), JSON_SPACE, ""))
    return rows.select(
        "id",
        F.when(doc.isNotNull(), F.lit(INSIGHT_MATCHES)).otherwise(F.lit(INSIGHT_MATCHES_RAW)).alias("insight_type"),
        F.when(doc.isNotNull(), F.to_json(doc)).otherwise(F.col(content)).alias("content"),
    )


def parse_matches(insights: DataFrame, home_key: str = "home_id", rival_key: str = "rival_id") -> DataFrame:
    """One row per proposed pair of every ``product_matches`` row.

    Only JSON arrays give pairs, and only elements that are objects with non-null ids.
    Ids become text (a number as its integer text); ``product_name`` is null when absent.
    """
    sets = insights.where(F.col("insight_type") == INSIGHT_MATCHES)
    doc = parse_single_json(F.col("content"))
    elems = sets.select(
        F.col("id").alias("insight_id"), "created_at",
        F.posexplode(F.try_variant_get(doc, "$", "array<variant>")).alias("pos", "e"))
    h = field(F.col("e"), f"$.{home_key}")
    r = field(F.col("e"), f"$.{rival_key}")
    name = field(F.col("e"), "$.product_name")
    is_object = F.schema_of_variant(F.col("e")).startswith("OBJECT")
    keep = is_object & h.isNotNull() & ~F.is_variant_null(h) & r.isNotNull() & ~F.is_variant_null(r)
    return elems.where(keep).select(
        "insight_id", "created_at", F.col("pos").cast("long").alias("pos"),
        F.try_variant_get(h, "$", "string").alias("home_sku"),
        F.try_variant_get(r, "$", "string").alias("rival_sku"),
        F.try_variant_get(name, "$", "string").alias("product_name"),
    )


def match_set_in_force(insights: DataFrame, days: DataFrame) -> DataFrame:
    """For each day, the id of the newest match set created before the next midnight; of equal times the largest id."""
    sets = insights.where(F.col("insight_type") == INSIGHT_MATCHES).select(
        "insight_type", F.col("created_at").alias("at"), F.col("id").alias("value"))
    last_moment = F.date_add("scraped_date", 1).cast("timestamp_ntz") - F.expr("interval 1 microsecond")
    ends = days.select("scraped_date", F.lit(INSIGHT_MATCHES).alias("insight_type"), last_moment.alias("at"))
    found = as_of(ends, sets, ["insight_type"])
    return ends.join(found, ["insight_type", "at"], "left").select("scraped_date", F.col("value").alias("insight_id"))


def latest_match_set(insights: DataFrame, listings: DataFrame) -> DataFrame:
    """Per listing day, the pairs of the match set in force at the end of that day."""
    days = listings.select("scraped_date").distinct()
    in_force = match_set_in_force(insights, days).where(F.col("insight_id").isNotNull())
    pairs = parse_matches(insights)
    return in_force.join(pairs, "insight_id").select(
        "scraped_date", "insight_id", "pos", "home_sku", "rival_sku", "product_name")


def recent_insights(insights: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest insights of any type (created_at descending, nulls first, then id)."""
    order = [F.col("created_at").desc_nulls_first(), F.col("id").desc()]
    top = insights.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "id", "insight_type", "content", "created_at")


def latest_insights(insights: DataFrame, n: int = 10) -> DataFrame:
    """Among the ``n`` newest insights, the best-ranked analysis and the best-ranked match reply."""
    recent = recent_insights(insights, n)
    family = (F.when(F.col("insight_type") == INSIGHT_ANALYSIS, F.lit("analysis"))
              .when(F.col("insight_type").isin(INSIGHT_MATCHES, INSIGHT_MATCHES_RAW), F.lit("matches")))
    tagged = recent.withColumn("family", family).where(F.col("family").isNotNull())
    first = tagged.withColumn("_n", F.row_number().over(Window.partitionBy("family").orderBy("rank")))
    return first.where(F.col("_n") == 1).select("family", "id", "insight_type", "content", "created_at")


def _listing_keys(listings: DataFrame, source: str, sku_alias: str, flag: str) -> DataFrame:
    return listings.where(F.col("source") == source).select(
        "scraped_date", F.col("sku").alias(sku_alias), F.lit(True).alias(flag))


def validate_matches(pairs: DataFrame, listings: DataFrame, home: str = "home", rival: str = "rival") -> DataFrame:
    """Mark each proposed pair known (both SKUs listed that day by their side) or why not."""
    marked = (
        pairs.join(_listing_keys(listings, home, "home_sku", "_h"), ["scraped_date", "home_sku"], "left")
        .join(_listing_keys(listings, rival, "rival_sku", "_r"), ["scraped_date", "rival_sku"], "left")
    )
    h = F.col("_h").isNotNull()
    r = F.col("_r").isNotNull()
    reason = (F.when(h & r, F.lit(None).cast("string")).when(r, F.lit("unknown_home"))
              .when(h, F.lit("unknown_rival")).otherwise(F.lit("unknown_both")))
    return marked.select("scraped_date", "pos", "home_sku", "rival_sku", (h & r).alias("known"), reason.alias("reason"))


def snapshot_readiness(listings: DataFrame, pairs: DataFrame, home: str = "home", rival: str = "rival") -> DataFrame:
    """Per listing day, whether the comparison can run, or the first precondition that fails."""
    counts = listings.groupBy("scraped_date").agg(
        F.count_if(F.col("source") == home).alias("home_rows"),
        F.count_if(F.col("source") == rival).alias("rival_rows"))
    checked = validate_matches(pairs, listings, home, rival).groupBy("scraped_date").agg(
        F.count(F.lit(1)).alias("match_pairs"), F.count_if("known").alias("joined_pairs"))
    out = counts.join(checked, "scraped_date", "left").fillna(0, ["match_pairs", "joined_pairs"])
    status = (F.when(F.col("home_rows") == 0, F.lit("no_home")).when(F.col("rival_rows") == 0, F.lit("no_rival"))
              .when(F.col("match_pairs") == 0, F.lit("no_match_set"))
              .when(F.col("joined_pairs") == 0, F.lit("no_joined_pairs")).otherwise(F.lit("ready")))
    return out.select("scraped_date", "home_rows", "rival_rows", F.col("match_pairs").cast("long"),
                      F.col("joined_pairs").cast("long"), status.alias("status"))


PARSE_MATCHES_SQL = """
WITH s AS (SELECT id, created_at, content FROM insights
           WHERE insight_type = 'product_matches' AND json_valid(content) AND json_type(content) = 'ARRAY'),
e AS (SELECT id, created_at, content, unnest(range(CAST(json_array_length(content) AS BIGINT))) AS pos FROM s),
x AS (SELECT id, created_at, pos, json_extract(content, '$[' || pos || ']') AS e FROM e)
SELECT id AS insight_id, created_at, pos, json_extract_string(e, '$.home_id') AS home_sku,
       json_extract_string(e, '$.rival_id') AS rival_sku, json_extract_string(e, '$.product_name') AS product_name
FROM x WHERE json_type(e) = 'OBJECT' AND json_extract_string(e, '$.home_id') IS NOT NULL
  AND json_extract_string(e, '$.rival_id') IS NOT NULL
"""

LATEST_MATCH_SET_SQL = f"""
WITH days AS (SELECT DISTINCT scraped_date FROM price_listings),
pick AS (SELECT d.scraped_date,
           (SELECT i.id FROM insights i WHERE i.insight_type = 'product_matches' AND i.created_at IS NOT NULL
              AND i.created_at < CAST(d.scraped_date + INTERVAL 1 DAY AS TIMESTAMP)
            ORDER BY i.created_at DESC, i.id DESC LIMIT 1) AS insight_id FROM days d),
p AS ({PARSE_MATCHES_SQL})
SELECT pick.scraped_date, pick.insight_id, p.pos, p.home_sku, p.rival_sku, p.product_name
FROM pick JOIN p ON p.insight_id = pick.insight_id
"""

VALIDATE_MATCHES_SQL = f"""
WITH m AS ({LATEST_MATCH_SET_SQL})
SELECT m.scraped_date, m.pos, m.home_sku, m.rival_sku, h.sku IS NOT NULL AND r.sku IS NOT NULL AS known,
       CASE WHEN h.sku IS NOT NULL AND r.sku IS NOT NULL THEN NULL WHEN r.sku IS NOT NULL THEN 'unknown_home'
            WHEN h.sku IS NOT NULL THEN 'unknown_rival' ELSE 'unknown_both' END AS reason
FROM m LEFT JOIN price_listings h ON h.source = 'home' AND h.scraped_date = m.scraped_date AND h.sku = m.home_sku
       LEFT JOIN price_listings r ON r.source = 'rival' AND r.scraped_date = m.scraped_date AND r.sku = m.rival_sku
"""

SNAPSHOT_READINESS_SQL = f"""
WITH v AS ({VALIDATE_MATCHES_SQL}),
c AS (SELECT scraped_date, CAST(count_if(source = 'home') AS BIGINT) AS home_rows, CAST(count_if(source = 'rival') AS BIGINT) AS rival_rows
      FROM price_listings GROUP BY scraped_date),
k AS (SELECT scraped_date, count(*) AS match_pairs, CAST(count_if(known) AS BIGINT) AS joined_pairs FROM v GROUP BY scraped_date)
SELECT c.scraped_date, c.home_rows, c.rival_rows, CAST(coalesce(k.match_pairs, 0) AS BIGINT) AS match_pairs,
       CAST(coalesce(k.joined_pairs, 0) AS BIGINT) AS joined_pairs,
       CASE WHEN c.home_rows = 0 THEN 'no_home' WHEN c.rival_rows = 0 THEN 'no_rival'
            WHEN coalesce(k.match_pairs, 0) = 0 THEN 'no_match_set'
            WHEN coalesce(k.joined_pairs, 0) = 0 THEN 'no_joined_pairs' ELSE 'ready' END AS status
FROM c LEFT JOIN k ON k.scraped_date = c.scraped_date
"""

RECENT_INSIGHTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id DESC) AS INTEGER) AS rank,
       id, insight_type, content, created_at
FROM insights ORDER BY created_at DESC NULLS FIRST, id DESC LIMIT 10
"""

LATEST_INSIGHTS_SQL = f"""
WITH r AS ({RECENT_INSIGHTS_SQL}),
f AS (SELECT *, CASE WHEN insight_type = 'pricing_analysis' THEN 'analysis'
                     WHEN insight_type IN ('product_matches', 'product_matches_raw') THEN 'matches' END AS family FROM r)
SELECT family, id, insight_type, content, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY family ORDER BY rank) AS n FROM f WHERE family IS NOT NULL) WHERE n = 1
"""
