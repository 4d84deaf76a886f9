"""Side-by-side prices of matched pairs, the gap and the price position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.pricing import diff_pct, price_gap, price_position
from shelfprice.operators.listings import price_lookup
from shelfprice.operators.ranking import rank_within

SIDE_FIELDS = {"name": "name", "regular": "regular_price", "final": "final_price",
               "discount": "discount_percent", "promo": "promotion_text", "stock": "stock_status"}

COMPARISON_COLUMNS = [
    "scraped_date", "pos", "home_sku", "rival_sku", "product",
    "home_name", "home_regular", "home_final", "home_discount", "home_promo", "home_stock",
    "rival_name", "rival_regular", "rival_final", "rival_discount", "rival_promo", "rival_stock",
    "price_diff", "diff_pct", "position",
]


def side_prices(listings: DataFrame, source: str, side: str) -> DataFrame:
    """One side's lookup rows with columns prefixed ``home_`` or ``rival_``."""
    lookup = price_lookup(listings).where(F.col("source") == source)
    return lookup.select("scraped_date", F.col("sku").alias(f"{side}_sku"),
                         *[F.col(src).alias(f"{side}_{dst}") for dst, src in SIDE_FIELDS.items()])


def with_gap(pairs: DataFrame, tolerance: float = 2) -> DataFrame:
    """Add ``price_diff`` (exact), ``diff_pct`` (over the rival price) and ``position``."""
    return pairs.withColumn("price_diff", price_gap(F.col("home_final"), F.col("rival_final"))).withColumns({
        "diff_pct": diff_pct(F.col("price_diff"), F.col("rival_final")),
        "position": price_position(F.col("price_diff"), tolerance),
    })


def compare_matched(pairs: DataFrame, listings: DataFrame, home: str = "home", rival: str = "rival",
                    tolerance: float = 2) -> DataFrame:
    """Join each day's pairs to both sides' lookup rows; unknown SKUs drop out, repeats stay."""
    joined = (
        pairs.join(side_prices(listings, home, "home"), ["scraped_date", "home_sku"])
        .join(side_prices(listings, rival, "rival"), ["scraped_date", "rival_sku"])
        .withColumn("product", F.coalesce(F.col("product_name"), F.col("home_name")))
    )
    return with_gap(joined, tolerance).select(*COMPARISON_COLUMNS)


def rank_by_gap(comparison: DataFrame) -> DataFrame:
    """Rank each day's pairs from the largest home premium down; ties keep match order."""
    ranked = rank_within(comparison, ["scraped_date"], [F.col("price_diff").desc(), F.col("pos")])
    return ranked.select("scraped_date", "rank", "pos", "home_sku", "rival_sku", "product", "price_diff",
                         "diff_pct", "position")


DAILY_COLUMNS = ["scraped_date", "home_sku", "rival_sku", "product", "home_final", "rival_final", "home_discount",
                 "rival_discount", "price_diff", "diff_pct", "position"]


def compare_pairs(pairs: DataFrame, listings: DataFrame, home: str = "home", rival: str = "rival",
                  tolerance: float = 2) -> DataFrame:
    """Prices of matcher pairs (scraped_date, home_sku, rival_sku) side by side; product is the home name."""
    joined = (
        pairs.select("scraped_date", "home_sku", "rival_sku")
        .join(side_prices(listings, home, "home"), ["scraped_date", "home_sku"])
        .join(side_prices(listings, rival, "rival"), ["scraped_date", "rival_sku"])
        .withColumn("product", F.col("home_name"))
    )
    return with_gap(joined, tolerance).select(*DAILY_COLUMNS)


def latest_day(listings: DataFrame) -> DataFrame:
    """The listings of the greatest scraped_date (a scalar subquery, evaluated once)."""
    return listings.where(F.col("scraped_date") == listings.agg(F.max("scraped_date")).scalar())


def home_dearer_latest_day(listings: DataFrame, aliases: DataFrame, home: str = "home", rival: str = "rival",
                           tolerance: float = 2) -> DataFrame:
    """On the latest day, matched products home sells for more than the rival, largest gap first."""
    from shelfprice.functions.pricing import HOME_DEARER
    from shelfprice.operators.matching import match_products
    day = latest_day(listings)
    pairs = match_products(day, aliases, home, rival)
    dearer = compare_pairs(pairs, day, home, rival, tolerance).where(F.col("position") == HOME_DEARER)
    ranked = rank_within(dearer, ["scraped_date"], [F.col("price_diff").desc(), F.col("home_sku"), F.col("rival_sku")])
    return ranked.select("scraped_date", "home_sku", "rival_sku", "rank", "product", "home_final", "rival_final",
                         "price_diff", "diff_pct")


def _compare_sql() -> str:
    from shelfprice.operators.insights import LATEST_MATCH_SET_SQL
    from shelfprice.operators.listings import PRICE_LOOKUP_SQL
    from shelfprice.sqltext import py_round_sql
    gap = "CAST(h.final_price - r.final_price AS DECIMAL(11,2))"
    pct = py_round_sql(f"CAST({gap} AS DOUBLE) / CAST(r.final_price AS DOUBLE) * 100.0", 1)
    return f"""
WITH m AS ({LATEST_MATCH_SET_SQL}), lk AS ({PRICE_LOOKUP_SQL})
SELECT m.scraped_date, m.pos, m.home_sku, m.rival_sku, coalesce(m.product_name, h.name) AS product,
       h.name AS home_name, h.regular_price AS home_regular, h.final_price AS home_final,
       h.discount_percent AS home_discount, h.promotion_text AS home_promo, h.stock_status AS home_stock,
       r.name AS rival_name, r.regular_price AS rival_regular, r.final_price AS rival_final,
       r.discount_percent AS rival_discount, r.promotion_text AS rival_promo, r.stock_status AS rival_stock,
       {gap} AS price_diff,
       CASE WHEN CAST(r.final_price AS DOUBLE) = 0 THEN 0.0 ELSE {pct} END AS diff_pct,
       CASE WHEN {gap} > 2 THEN 'home_dearer' WHEN {gap} < -2 THEN 'home_cheaper' ELSE 'similar' END AS position
FROM m JOIN lk h ON h.source = 'home' AND h.scraped_date = m.scraped_date AND h.sku = m.home_sku
       JOIN lk r ON r.source = 'rival' AND r.scraped_date = m.scraped_date AND r.sku = m.rival_sku
"""


COMPARE_MATCHED_SQL = _compare_sql()

RANK_BY_GAP_SQL = f"""
SELECT scraped_date, CAST(row_number() OVER (PARTITION BY scraped_date ORDER BY price_diff DESC, pos) AS INTEGER)
       AS rank, pos, home_sku, rival_sku, product, price_diff, diff_pct, position
FROM ({COMPARE_MATCHED_SQL})
"""
