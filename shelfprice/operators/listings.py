"""Daily listing views: snapshots, lookups, dashboard tables, KPIs and trends.

Each function takes the listing history (stored layout) and returns a lazy DataFrame.
Every ordering ends in a unique key, so ranks and top-k cuts are deterministic.
The ``*_SQL`` constants state the same results in plain SQL over a ``price_listings``
view; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.pricing import is_out_of_stock, name_key, price_gap, price_position, short_label
from shelfprice.functions.rounding import py_round
from shelfprice.operators.ranking import rank_within, top_k
from shelfprice.schemas import LISTING_COLUMNS
from shelfprice.sqltext import py_round_sql

BOTH = ("home", "rival")


def selected(listings: DataFrame, sources=BOTH) -> DataFrame:
    """Rows of the selected sources; an empty selection gives no rows."""
    sources = list(sources)
    if not sources:
        return listings.where(F.lit(False))
    return listings.where(F.col("source").isin(sources))


def source_snapshot(listings: DataFrame) -> DataFrame:
    """The matcher's view of each retailer's day: sku, name, price and discount."""
    return listings.select("scraped_date", "source", "sku", "name", "final_price", "discount_percent")


SOURCE_SNAPSHOT_SQL = """
SELECT scraped_date, source, sku, name, final_price, discount_percent FROM price_listings
"""


def price_lookup(listings: DataFrame) -> DataFrame:
    """Price attributes used to compare matched products: null numbers 0, null text ''."""
    zero = F.lit(0).cast("decimal(10,2)")
    return listings.select(
        "scraped_date", "source", "sku",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("final_price", zero).alias("final_price"),
        F.coalesce("regular_price", zero).alias("regular_price"),
        F.coalesce("discount_percent", F.lit(0).cast("decimal(5,2)")).alias("discount_percent"),
        F.coalesce("promotion_text", F.lit("")).alias("promotion_text"),
        F.coalesce("stock_status", F.lit("")).alias("stock_status"),
    )


PRICE_LOOKUP_SQL = """
SELECT scraped_date, source, sku, coalesce(name, '') AS name,
       coalesce(final_price, 0)::DECIMAL(10,2) AS final_price,
       coalesce(regular_price, 0)::DECIMAL(10,2) AS regular_price,
       coalesce(discount_percent, 0)::DECIMAL(5,2) AS discount_percent,
       coalesce(promotion_text, '') AS promotion_text, coalesce(stock_status, '') AS stock_status
FROM price_listings
"""


def browse_listings(listings: DataFrame, sources=BOTH) -> DataFrame:
    """All listings of each day for the selected sources, dearest first (nulls first)."""
    rows = selected(listings, sources).select(*LISTING_COLUMNS)
    order = [F.col("final_price").desc_nulls_first(), F.col("source"), F.col("sku")]
    return rank_within(rows, ["scraped_date"], order).select(*LISTING_COLUMNS, "rank")


BROWSE_LISTINGS_SQL = """
SELECT source, sku, name, final_price, scraped_date, regular_price, discount_percent, promotion_text,
       stock_status, unit, product_id, member_price, thumbnail_url, scraped_at,
       CAST(row_number() OVER (PARTITION BY scraped_date
            ORDER BY final_price DESC NULLS FIRST, source, sku) AS INTEGER) AS rank
FROM price_listings WHERE source IN ('home', 'rival')
"""


def on_sale(listings: DataFrame) -> DataFrame:
    """Listings with a positive discount; promotion text alone does not count."""
    return listings.where(F.col("discount_percent") > 0).select(*LISTING_COLUMNS)


ON_SALE_SQL = """
SELECT source, sku, name, final_price, scraped_date, regular_price, discount_percent, promotion_text,
       stock_status, unit, product_id, member_price, thumbnail_url, scraped_at
FROM price_listings WHERE discount_percent > 0
"""


def out_of_stock(listings: DataFrame) -> DataFrame:
    """Listings whose status says unavailable ('OUT' in any case, or 'หมด'); null is available."""
    return listings.where(is_out_of_stock(F.col("stock_status"))).select(
        "scraped_date", "source", "sku", "name", "stock_status")


OUT_OF_STOCK_SQL = """
SELECT scraped_date, source, sku, name, stock_status FROM price_listings
WHERE coalesce(regexp_matches(stock_status, '(?i)OUT|หมด'), false)
"""


def available_dates(listings: DataFrame) -> DataFrame:
    """Distinct snapshot dates, rank 1 for the newest (one row per day, a small table)."""
    from pyspark.sql.window import Window
    days = listings.select("scraped_date").distinct()
    return days.withColumn("rank", F.row_number().over(Window.orderBy(F.col("scraped_date").desc())))


AVAILABLE_DATES_SQL = """
SELECT scraped_date, CAST(row_number() OVER (ORDER BY scraped_date DESC) AS INTEGER) AS rank
FROM (SELECT DISTINCT scraped_date FROM price_listings)
"""


def _mean_double(col: str):
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def format_kpi(value, places: int, prefix: str = "", suffix: str = ""):
    """A KPI label: the value rounded (binary, ties to even) and printed to ``places``."""
    return F.when(value.isNotNull(), F.concat(F.lit(prefix),
                  F.format_string(f"%.{places}f", py_round(value, places)), F.lit(suffix)))


def source_kpis(listings: DataFrame, sources=BOTH, currency: str = "฿") -> DataFrame:
    """Per day and source: listings (nulls included), mean selling price and its label."""
    agg = selected(listings, sources).groupBy("scraped_date", "source").agg(
        F.count(F.lit(1)).alias("products"), _mean_double("final_price").alias("mean_price"))
    return agg.withColumn("mean_price_label", format_kpi(F.col("mean_price"), 0, prefix=currency))


SOURCE_KPIS_SQL = f"""
SELECT scraped_date, source, products, mean_price,
       CASE WHEN mean_price IS NOT NULL THEN '฿' || printf('%.0f', {py_round_sql('mean_price', 0)}) END
         AS mean_price_label
FROM (SELECT scraped_date, source, count(*) AS products,
             CAST(sum(final_price) AS DOUBLE) / CAST(count(final_price) AS DOUBLE) AS mean_price
      FROM price_listings WHERE source IN ('home', 'rival') GROUP BY scraped_date, source)
"""


def selection_kpis(listings: DataFrame, sources=BOTH) -> DataFrame:
    """Per day over the selected sources together: rows, discounted rows, top discount, out of stock."""
    d = F.col("discount_percent")
    agg = selected(listings, sources).groupBy("scraped_date").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(d > 0).alias("on_sale"),
        F.max(F.when(d > 0, d)).alias("max_discount"),
        F.count_if(is_out_of_stock(F.col("stock_status"))).alias("out_of_stock"),
    )
    return agg.select("scraped_date", "products", "on_sale", "max_discount",
                      format_kpi(F.col("max_discount").cast("double"), 1, suffix="%").alias("max_discount_label"),
                      "out_of_stock")


SELECTION_KPIS_SQL = f"""
SELECT scraped_date, products, on_sale, max_discount,
       CASE WHEN max_discount IS NOT NULL
            THEN printf('%.1f', {py_round_sql('CAST(max_discount AS DOUBLE)', 1)}) || '%' END AS max_discount_label,
       out_of_stock
FROM (SELECT scraped_date, count(*) AS products, CAST(count_if(discount_percent > 0) AS BIGINT) AS on_sale,
             max(CASE WHEN discount_percent > 0 THEN discount_percent END) AS max_discount,
             CAST(count_if(coalesce(regexp_matches(stock_status, '(?i)OUT|หมด'), false)) AS BIGINT) AS out_of_stock
      FROM price_listings WHERE source IN ('home', 'rival') GROUP BY scraped_date)
"""


def price_trend(listings: DataFrame) -> DataFrame:
    """Per source and day over all history: mean price (exact decimal, half up) and row count."""
    mean = F.try_divide(F.sum("final_price"), F.count("final_price"))
    return listings.groupBy("source", "scraped_date").agg(
        F.round(mean, 2).cast("decimal(12,2)").alias("avg_price"),
        F.count(F.lit(1)).alias("products"),
    )


PRICE_TREND_SQL = """
SELECT source, scraped_date,
       CASE WHEN n > 0 THEN CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 END
         ::DECIMAL(12,2) AS avg_price,
       products
FROM (SELECT source, scraped_date, sum(CAST(final_price * 100 AS HUGEINT)) AS s,
             count(final_price) AS n, count(*) AS products
      FROM price_listings GROUP BY source, scraped_date)
"""


def count_trend(listings: DataFrame) -> DataFrame:
    """Rows per source and day over all history."""
    return listings.groupBy("source", "scraped_date").agg(F.count(F.lit(1)).alias("products"))


COUNT_TREND_SQL = """
SELECT source, scraped_date, count(*) AS products FROM price_listings GROUP BY source, scraped_date
"""


def trend_coverage(listings: DataFrame) -> DataFrame:
    """One row: the number of distinct days, and whether there is more than one."""
    days = listings.agg(F.count_distinct("scraped_date").alias("days"))
    return days.select(F.col("days").cast("long").alias("days"), (F.col("days") > 1).alias("has_trend"))


TREND_COVERAGE_SQL = """
SELECT count(DISTINCT scraped_date) AS days, count(DISTINCT scraped_date) > 1 AS has_trend FROM price_listings
"""


def top_priced(listings: DataFrame, sources=BOTH, n: int = 20) -> DataFrame:
    """Per day, the ``n`` dearest listings of the selected sources (nulls last)."""
    order = [F.col("final_price").desc_nulls_last(), F.col("source"), F.col("sku")]
    return top_k(selected(listings, sources), ["scraped_date"], order, n).select(
        "scraped_date", "rank", "source", "sku", "name", "final_price", "regular_price", "discount_percent")


TOP_PRICED_SQL = """
SELECT scraped_date, rank, source, sku, name, final_price, regular_price, discount_percent FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scraped_date
              ORDER BY final_price DESC NULLS LAST, source, sku) AS INTEGER) AS rank
  FROM price_listings WHERE source IN ('home', 'rival')) WHERE rank <= 20
"""


def _largest_discounts(listings: DataFrame, sources, n: int) -> DataFrame:
    order = [F.col("discount_percent").desc(), F.col("source"), F.col("sku")]
    rows = selected(listings, sources).where(F.col("discount_percent") > 0)
    return top_k(rows, ["scraped_date"], order, n)


def top_discounts(listings: DataFrame, sources=BOTH, n: int = 15) -> DataFrame:
    """Per day, the ``n`` largest positive discounts of the selected sources."""
    return _largest_discounts(listings, sources, n).select(
        "scraped_date", "rank", "source", "sku", "name", "discount_percent", "final_price", "promotion_text")


TOP_DISCOUNTS_SQL = """
SELECT scraped_date, rank, source, sku, name, discount_percent, final_price, promotion_text FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scraped_date
              ORDER BY discount_percent DESC, source, sku) AS INTEGER) AS rank
  FROM price_listings WHERE source IN ('home', 'rival') AND discount_percent > 0) WHERE rank <= 15
"""


def savings_table(listings: DataFrame, sources=BOTH, n: int = 15) -> DataFrame:
    """The top-discount rows with the money saved: regular minus final price, exact."""
    top = _largest_discounts(listings, sources, n)
    return top.select(
        "scraped_date", "rank", "source", "sku", "name", "regular_price", "final_price", "discount_percent",
        "promotion_text", (F.col("regular_price") - F.col("final_price")).cast("decimal(11,2)").alias("saving"))


SAVINGS_TABLE_SQL = """
SELECT scraped_date, rank, source, sku, name, regular_price, final_price, discount_percent, promotion_text,
       CAST(regular_price - final_price AS DECIMAL(11,2)) AS saving FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scraped_date
              ORDER BY discount_percent DESC, source, sku) AS INTEGER) AS rank
  FROM price_listings WHERE source IN ('home', 'rival') AND discount_percent > 0) WHERE rank <= 15
"""


def within_gap(pairs: DataFrame, max_gap: float = 10, gap: str = "gap") -> DataFrame:
    """Pairs whose gap is at most ``max_gap`` in either direction (a null gap drops the pair)."""
    return pairs.where(F.abs(F.col(gap)) <= F.lit(max_gap))


def sort_prefix_pairs(pairs: DataFrame, limit: int | None = 20) -> DataFrame:
    """Rank each day's quick-comparison pairs from the smallest gap up (then home and rival SKU)."""
    order = [F.col("gap"), F.col("home_sku"), F.col("rival_sku")]
    return top_k(pairs, ["scraped_date"], order, limit if limit is not None else 2**31 - 1)


def prefix_compare(listings: DataFrame, home: str = "home", rival: str = "rival", prefix: int = 10,
                   limit: int | None = 20, max_gap: float = 10, tolerance: float = 2) -> DataFrame:
    """The dashboard's quick comparison of products whose names start alike.

    Pairs every home row with every rival row of the same day whose name has the same
    first ``prefix`` code points, orders pairs by home price (dearest first, nulls first),
    home sku, rival price, rival sku, keeps the first ``limit``, then drops pairs more than
    ``max_gap`` apart (or with a null price) and labels the position.

    With a limit, only the top ``limit`` home rows that have a partner, and the top
    ``limit`` rival rows per name key, can reach the cut, so the join is bounded by
    ``limit`` x ``limit`` pairs per day however many products share a prefix.
    """
    keyed = listings.where(F.col("name").isNotNull()).select(
        "scraped_date", "source", "sku", "name", "final_price", name_key(F.col("name"), prefix).alias("key"))
    h = keyed.where(F.col("source") == home).select(
        "scraped_date", "key", F.col("sku").alias("home_sku"), F.col("name").alias("home_name"),
        F.col("final_price").alias("home_price"))
    r = keyed.where(F.col("source") == rival).select(
        "scraped_date", "key", F.col("sku").alias("rival_sku"), F.col("final_price").alias("rival_price"))
    home_order = [F.col("home_price").desc_nulls_first(), F.col("home_sku")]
    rival_order = [F.col("rival_price").desc_nulls_first(), F.col("rival_sku")]
    if limit is not None:
        h = top_k(h.join(r.select("scraped_date", "key").distinct(), ["scraped_date", "key"], "left_semi"),
                  ["scraped_date"], home_order, limit, "_h").drop("_h")
        r = top_k(r, ["scraped_date", "key"], rival_order, limit, "_r").drop("_r")
    pairs = h.join(r, ["scraped_date", "key"])
    if limit is not None:
        pairs = top_k(pairs, ["scraped_date"], home_order + rival_order, limit, "_p").drop("_p")
    kept = within_gap(pairs.withColumn("gap", price_gap(F.col("home_price"), F.col("rival_price"))), max_gap)
    labelled = kept.select(
        "scraped_date", "home_sku", "rival_sku", short_label(F.col("home_name")).alias("label"),
        "home_price", "rival_price", "gap", price_position(F.col("gap"), tolerance).alias("position"))
    return sort_prefix_pairs(labelled, limit).select("scraped_date", "rank", "home_sku", "rival_sku", "label", "home_price", "rival_price",
                         "gap", "position")


PREFIX_COMPARE_SQL = """
WITH k AS (SELECT scraped_date, source, sku, name, final_price, substring(name, 1, 10) AS key
           FROM price_listings WHERE name IS NOT NULL),
p AS (SELECT h.scraped_date, h.sku AS home_sku, r.sku AS rival_sku, h.name AS home_name,
             h.final_price AS home_price, r.final_price AS rival_price,
             row_number() OVER (PARTITION BY h.scraped_date ORDER BY h.final_price DESC NULLS FIRST, h.sku,
                                r.final_price DESC NULLS FIRST, r.sku) AS n
      FROM k h JOIN k r ON h.scraped_date = r.scraped_date AND h.key = r.key
      WHERE h.source = 'home' AND r.source = 'rival'),
f AS (SELECT *, CAST(home_price - rival_price AS DECIMAL(11,2)) AS gap FROM p
      WHERE n <= 20 AND abs(home_price - rival_price) <= 10)
SELECT scraped_date, CAST(row_number() OVER (PARTITION BY scraped_date ORDER BY gap, home_sku, rival_sku)
       AS INTEGER) AS rank, home_sku, rival_sku, substring(home_name, 1, 30) AS label, home_price, rival_price,
       gap, CASE WHEN gap > 2 THEN 'home_dearer' WHEN gap < -2 THEN 'home_cheaper' ELSE 'similar' END AS position
FROM f
"""
