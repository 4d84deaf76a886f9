"""The pricing report, computed as tables over the day's comparison.

The questions are the ones a pricing analyst asks of the comparison: where does home
stand overall, where is it dearer (and what to fix first), where is it cheaper, how do
promotions compare, and which pairs are not like for like. Each answer is a per-day
table; :func:`pricing_report` renders their top rows as one text report per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.functions.pricing import HOME_CHEAPER, HOME_DEARER, SIMILAR
from shelfprice.operators.attributes import product_attributes
from shelfprice.operators.ranking import rank_within, top_k

PAIR_COLUMNS = ["scraped_date", "priority", "pos", "product", "home_final", "rival_final", "home_discount",
                "rival_discount", "price_diff", "diff_pct"]
PACK_WORDING = "(?i)แพ็ค|pack"


def vulnerability_order() -> list[Column]:
    """Most urgent first: largest gap, then largest gap percent, then match order."""
    return [F.col("price_diff").desc(), F.col("diff_pct").desc(), F.col("pos")]


def strength_order() -> list[Column]:
    """Largest advantage first: most negative gap, then gap percent, then match order."""
    return [F.col("price_diff").asc(), F.col("diff_pct").asc(), F.col("pos")]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def position_overview(comparison: DataFrame) -> DataFrame:
    """Per day: pairs by position, mean gap, and the home basket over the rival basket."""
    agg = comparison.groupBy("scraped_date").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(F.col("position") == HOME_DEARER).alias("dearer"),
        F.count_if(F.col("position") == HOME_CHEAPER).alias("cheaper"),
        F.count_if(F.col("position") == SIMILAR).alias("similar"),
        (F.sum("price_diff").cast("double") / F.count("price_diff").cast("double")).alias("mean_gap"),
        F.sum("home_final").cast("decimal(20,2)").alias("home_total"),
        F.sum("rival_final").cast("decimal(20,2)").alias("rival_total"),
    )
    return agg.withColumn("basket_ratio", _ratio(F.col("home_total"), F.col("rival_total")))


def vulnerabilities(comparison: DataFrame) -> DataFrame:
    """Pairs where home is dearer; priority by gap, then gap percent, then match order."""
    rows = comparison.where(F.col("position") == HOME_DEARER)
    return rank_within(rows, ["scraped_date"], vulnerability_order(), "priority").select(*PAIR_COLUMNS)


def strengths(comparison: DataFrame) -> DataFrame:
    """Pairs where home is cheaper; largest advantage first."""
    rows = comparison.where(F.col("position") == HOME_CHEAPER)
    return rank_within(rows, ["scraped_date"], strength_order(), "priority").select(*PAIR_COLUMNS)


def promotion_comparison(comparison: DataFrame, home: str = "home", rival: str = "rival") -> DataFrame:
    """Per day and side: share discounted, share with offer text, mean and largest discount, top example."""
    def side(name, prefix):
        return F.struct(F.lit(name).alias("side"), F.col(f"{prefix}_discount").alias("discount"),
                        F.col(f"{prefix}_promo").alias("promo"))
    sides = comparison.select("scraped_date", "pos", "product",
                              F.explode(F.array(side(home, "home"), side(rival, "rival"))).alias("s"))
    d = F.col("s.discount")
    agg = sides.groupBy("scraped_date", F.col("s.side").alias("side")).agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(d > 0).alias("_discounted"),
        F.count_if(F.col("s.promo") != "").alias("_promo"),
        (F.sum(d).cast("double") / F.count(d).cast("double")).alias("mean_discount"),
        F.max(d).alias("max_discount"),
        F.min_by("product", F.struct((-d).alias("d"), F.col("pos").alias("p"))).alias("top_product"),
    )
    return agg.select("scraped_date", "side", "pairs",
                      (F.col("_discounted") / F.col("pairs")).alias("discounted_share"),
                      (F.col("_promo") / F.col("pairs")).alias("promo_share"),
                      "mean_discount", "max_discount", "top_product")


def comparability_flags(comparison: DataFrame, listings: DataFrame, aliases: DataFrame,
                        home: str = "home", rival: str = "rival", max_gap: float = 10,
                        attrs: DataFrame | None = None) -> DataFrame:
    """Flag pairs that may not be like for like; ``excluded`` pairs are kept out of price actions.

    ``attrs`` may pass name attributes a job already computed; otherwise they are read
    from the listings the comparison uses.
    """
    if attrs is None:
        wanted = comparison.select("scraped_date", F.col("home_sku").alias("sku")).unionByName(
            comparison.select("scraped_date", F.col("rival_sku").alias("sku")))
        used = listings.join(wanted.distinct(), ["scraped_date", "sku"], "left_semi")
        attrs = product_attributes(used, aliases)

    def side(source, prefix, sku):
        return attrs.where(F.col("source") == source).select(
            "scraped_date", F.col("sku").alias(sku), F.col("volume_ml").alias(f"{prefix}_ml"),
            F.col("pack_count").alias(f"{prefix}_pack"))
    c = (comparison.join(side(home, "h", "home_sku"), ["scraped_date", "home_sku"], "left")
         .join(side(rival, "r", "rival_sku"), ["scraped_date", "rival_sku"], "left"))
    wording = F.col("home_name").rlike(PACK_WORDING) != F.col("rival_name").rlike(PACK_WORDING)
    size = F.coalesce((F.col("h_ml") != F.col("r_ml")) | (F.col("h_pack") != F.col("r_pack")), F.lit(True))
    size = size | F.col("h_ml").isNull() | F.col("r_ml").isNull() | F.col("h_pack").isNull() | F.col("r_pack").isNull()
    large = (F.abs(F.col("price_diff")) > F.lit(max_gap)) & (F.col("home_promo") == "") & (F.col("rival_promo") == "")
    equal = F.col("price_diff") == 0
    return c.select("scraped_date", "pos", "home_sku", "rival_sku", wording.alias("wording_mismatch"),
                    size.alias("size_mismatch"), large.alias("large_gap_no_promo"), equal.alias("equal_price"),
                    (size | large | equal).alias("excluded"))


def action_items(comparison: DataFrame, listings: DataFrame, aliases: DataFrame, n: int = 3,
                 home: str = "home", rival: str = "rival", attrs: DataFrame | None = None) -> DataFrame:
    """Per day, the ``n`` most urgent comparable dearer products, with the cut that reaches parity."""
    flags = comparability_flags(comparison, listings, aliases, home, rival, attrs=attrs).select(
        "scraped_date", "pos", "excluded")
    dearer = comparison.where(F.col("position") == HOME_DEARER).join(flags, ["scraped_date", "pos"]) \
        .where(~F.col("excluded"))
    # The vulnerability order; only the first n per day are needed, so a group limit suffices.
    top = top_k(dearer, ["scraped_date"], vulnerability_order(), n)
    return top.select("scraped_date", "rank", "pos", "product", "home_final", "rival_final",
                      (F.col("home_final") - F.col("rival_final")).cast("decimal(11,2)").alias("price_cut"),
                      F.col("rival_final").alias("target_price"))


def brand_price_index(comparison: DataFrame, listings: DataFrame, aliases: DataFrame,
                      home: str = "home") -> DataFrame:
    """Per day and home brand: the home basket as a percentage of the rival basket."""
    homes = listings.where(F.col("source") == home).join(
        comparison.select("scraped_date", F.col("home_sku").alias("sku")).distinct(), ["scraped_date", "sku"],
        "left_semi")
    brands = product_attributes(homes, aliases).select(
        "scraped_date", F.col("sku").alias("home_sku"), "brand")
    c = comparison.join(brands, ["scraped_date", "home_sku"], "left")
    agg = c.groupBy("scraped_date", "brand").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("home_final").cast("decimal(20,2)").alias("home_total"),
        F.sum("rival_final").cast("decimal(20,2)").alias("rival_total"))
    return agg.withColumn("price_index", _ratio(F.col("home_total"), F.col("rival_total")) * F.lit(100.0))


def _side(label: str, p: str) -> Column:
    """One side of a pair: label and price, then whatever is remarkable about the offer."""
    notes = F.concat_ws(", ",
                        F.when(F.col(f"{p}_discount") > 0, F.format_string("%s%% off %s", F.col(f"{p}_discount").cast("string"),
                                                                           F.col(f"{p}_regular").cast("string"))),
                        F.when(F.col(f"{p}_promo") != "", F.col(f"{p}_promo")),
                        F.when(F.col(f"{p}_stock") != "", F.col(f"{p}_stock")))
    return F.concat(F.lit(f"{label} "), F.col(f"{p}_final").cast("string"), F.when(notes != "", F.concat(F.lit(" ("), notes, F.lit(")")))
                    .otherwise(F.lit("")))


def comparison_text(home_label: str = "home", rival_label: str = "rival") -> Column:
    """One line per pair: the gap first, then the product and both sides' offers, split by bars."""
    gap = F.format_string("%+.2f THB", F.col("price_diff").cast("double"))
    share = F.when(F.col("rival_final") != 0, F.format_string(" / %+.1f%%", F.col("diff_pct"))).otherwise(F.lit(""))
    return F.concat_ws(" | ", F.concat(gap, share), F.col("product"), _side(home_label, "home"), _side(rival_label, "rival"))


def comparison_digest(comparison: DataFrame, n: int = 50, **labels) -> DataFrame:
    """Per day, the comparison in gap order as text, one line per pair and ``n`` lines per row.

    A day's lines are split into chunks of ``n`` so that no cell, and no task, has to
    hold a whole day: chunk k holds ranks k*n+1 to (k+1)*n.
    """
    ranked = rank_within(comparison, ["scraped_date"], [F.col("price_diff").desc(), F.col("pos")])
    blocks = ranked.select("scraped_date", "rank", comparison_text(**labels).alias("block"))
    chunked = blocks.withColumn("chunk", ((F.col("rank") - 1) / n).cast("int"))
    agg = chunked.groupBy("scraped_date", "chunk").agg(
        F.min("rank").alias("first_rank"), F.max("rank").alias("last_rank"),
        F.array_sort(F.collect_list(F.struct("rank", "block"))).alias("_b"))
    return agg.select("scraped_date", "chunk", "first_rank", "last_rank",
                      F.array_join(F.transform("_b", lambda b: b["block"]), "\n").alias("digest"))


def _mention() -> Column:
    """A product with both prices and the gap."""
    return F.format_string("%s: %s here, %s there, %+.2f", F.col("product"), F.col("home_final").cast("string"),
                           F.col("rival_final").cast("string"), (F.col("home_final") - F.col("rival_final")).cast("double"))


def _lines(df: DataFrame, order: str, text: Column, alias: str) -> DataFrame:
    return df.groupBy("scraped_date").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), text.alias("t")))),
                                 lambda x: x["t"]), "\n").alias(alias))


def pricing_report(comparison: DataFrame, listings: DataFrame, aliases: DataFrame, top: int = 5,
                   home: str = "home", rival: str = "rival", attrs: DataFrame | None = None) -> DataFrame:
    """One ``pricing_analysis`` text per day from the overview, top vulnerabilities and strengths,
    promotions and action items. Every product is named with both prices and the gap."""
    ov = position_overview(comparison).select(
        "scraped_date", F.format_string(
            "pairs %d: home dearer %d, cheaper %d, similar %d; mean gap %.2f; basket ratio %s",
            "pairs", "dearer", "cheaper", "similar", "mean_gap",
            F.coalesce(F.format_number("basket_ratio", 3), F.lit("n/a"))).alias("overview"))
    vul = top_k(comparison.where(F.col("position") == HOME_DEARER), ["scraped_date"], vulnerability_order(), top,
                "priority")
    stg = top_k(comparison.where(F.col("position") == HOME_CHEAPER), ["scraped_date"], strength_order(), top,
                "priority")
    act = action_items(comparison, listings, aliases, 3, home, rival, attrs=attrs)
    promo = promotion_comparison(comparison, home, rival)
    parts = [
        _lines(act, "rank", F.concat(F.lit("- "), _mention(), F.format_string("; lower by %s", F.col("price_cut").cast("string"))), "actions"),
        _lines(vul, "priority", F.concat(F.lit("- "), _mention()), "dear"),
        _lines(stg, "priority", F.concat(F.lit("- "), _mention()), "cheap"),
        _lines(promo, "side", F.format_string("- %s: %.0f%% of products discounted, %.0f%% with an offer text", "side",
                                              F.col("discounted_share") * 100, F.col("promo_share") * 100), "offers"),
    ]
    out = ov
    for p in parts:
        out = out.join(p, "scraped_date", "left")
    sections = [("Reprice first", "actions"), ("Dearer than the rival", "dear"), ("Cheaper than the rival", "cheap"), ("Offers", "offers")]
    content = F.concat_ws("\n\n", F.format_string("Prices on %s\n%s", F.col("scraped_date").cast("string"), F.col("overview")),
                          *[F.when(F.col(c).isNotNull(), F.concat(F.lit(f"{title}\n"), F.col(c))) for title, c in sections])
    return out.select("scraped_date", F.lit("pricing_analysis").alias("insight_type"), content.alias("content"))


def _over_comparison(body: str) -> str:
    from shelfprice.operators.compare import COMPARE_MATCHED_SQL
    return f"WITH c AS ({COMPARE_MATCHED_SQL})\n{body}"


POSITION_OVERVIEW_SQL = _over_comparison("""
SELECT scraped_date, count(*) AS pairs, CAST(count_if(position = 'home_dearer') AS BIGINT) AS dearer,
       CAST(count_if(position = 'home_cheaper') AS BIGINT) AS cheaper, CAST(count_if(position = 'similar') AS BIGINT) AS similar,
       CAST(sum(price_diff) AS DOUBLE) / CAST(count(price_diff) AS DOUBLE) AS mean_gap,
       CAST(sum(home_final) AS DECIMAL(20,2)) AS home_total, CAST(sum(rival_final) AS DECIMAL(20,2)) AS rival_total,
       CASE WHEN sum(rival_final) <> 0 THEN CAST(sum(home_final) AS DOUBLE) / CAST(sum(rival_final) AS DOUBLE) END
         AS basket_ratio
FROM c GROUP BY scraped_date
""")

_PRIORITY_SQL = """
SELECT scraped_date, CAST(row_number() OVER (PARTITION BY scraped_date ORDER BY {order}) AS INTEGER) AS priority,
       pos, product, home_final, rival_final, home_discount, rival_discount, price_diff, diff_pct
FROM c WHERE position = '{position}'
"""
VULNERABILITIES_SQL = _over_comparison(_PRIORITY_SQL.format(order="price_diff DESC, diff_pct DESC, pos",
                                                            position="home_dearer"))
STRENGTHS_SQL = _over_comparison(_PRIORITY_SQL.format(order="price_diff, diff_pct, pos", position="home_cheaper"))

PROMOTION_COMPARISON_SQL = _over_comparison("""
, s AS (SELECT scraped_date, pos, product, 'home' AS side, home_discount AS discount, home_promo AS promo FROM c
        UNION ALL
        SELECT scraped_date, pos, product, 'rival' AS side, rival_discount, rival_promo FROM c),
t AS (SELECT scraped_date, side, product AS top_product FROM (
        SELECT *, row_number() OVER (PARTITION BY scraped_date, side ORDER BY discount DESC, pos) AS n FROM s)
      WHERE n = 1)
SELECT s.scraped_date, s.side, count(*) AS pairs,
       CAST(count_if(discount > 0) AS BIGINT) / count(*) AS discounted_share, CAST(count_if(promo <> '') AS BIGINT) / count(*) AS promo_share,
       CAST(sum(discount) AS DOUBLE) / CAST(count(discount) AS DOUBLE) AS mean_discount, max(discount) AS max_discount,
       any_value(t.top_product) AS top_product
FROM s JOIN t ON t.scraped_date = s.scraped_date AND t.side = s.side GROUP BY s.scraped_date, s.side
""")


def member_price_gap(comparison: DataFrame, listings: DataFrame, home: str = "home", tolerance: float = 2) -> DataFrame:
    """Matched pairs where home offers a loyalty price: that price against the rival's selling price.

    Shows whether members get a price at or below the rival even where the shelf price is
    dearer. Pairs without a positive member price are left out.
    """
    from shelfprice.functions.pricing import price_position
    members = listings.where((F.col("source") == home) & (F.col("member_price") > 0)).select(
        "scraped_date", F.col("sku").alias("home_sku"), F.col("member_price").alias("home_member"))
    joined = comparison.join(members, ["scraped_date", "home_sku"])
    gap = (F.col("home_member") - F.col("rival_final")).cast("decimal(11,2)")
    return joined.select("scraped_date", "pos", "home_sku", "rival_sku", "product", "home_final", "home_member",
                         "rival_final", "price_diff", gap.alias("member_gap"),
                         price_position(gap, tolerance).alias("member_position"))


MEMBER_PRICE_GAP_SQL = _over_comparison("""
SELECT c.scraped_date, c.pos, c.home_sku, c.rival_sku, c.product, c.home_final, l.member_price AS home_member,
       c.rival_final, c.price_diff, CAST(l.member_price - c.rival_final AS DECIMAL(11,2)) AS member_gap,
       CASE WHEN l.member_price - c.rival_final > 2 THEN 'home_dearer'
            WHEN l.member_price - c.rival_final < -2 THEN 'home_cheaper' ELSE 'similar' END AS member_position
FROM c JOIN price_listings l ON l.source = 'home' AND l.scraped_date = c.scraped_date AND l.sku = c.home_sku
WHERE l.member_price > 0
""")


def _flags_body() -> str:
    from shelfprice.operators.attributes import PRODUCT_ATTRIBUTES_SQL
    return f"""
, a AS ({PRODUCT_ATTRIBUTES_SQL}),
f AS (SELECT c.*, 
        coalesce(regexp_matches(c.home_name, '(?i)แพ็ค|pack'), false)
          <> coalesce(regexp_matches(c.rival_name, '(?i)แพ็ค|pack'), false) AS wording_mismatch,
        (h.volume_ml IS NULL OR r.volume_ml IS NULL OR h.pack_count IS NULL OR r.pack_count IS NULL
          OR h.volume_ml <> r.volume_ml OR h.pack_count <> r.pack_count) AS size_mismatch,
        (abs(c.price_diff) > 10 AND c.home_promo = '' AND c.rival_promo = '') AS large_gap_no_promo,
        (c.price_diff = 0) AS equal_price
      FROM c LEFT JOIN a h ON h.source = 'home' AND h.scraped_date = c.scraped_date AND h.sku = c.home_sku
             LEFT JOIN a r ON r.source = 'rival' AND r.scraped_date = c.scraped_date AND r.sku = c.rival_sku)
"""


COMPARABILITY_FLAGS_SQL = _over_comparison(_flags_body() + """
SELECT scraped_date, pos, home_sku, rival_sku, wording_mismatch, size_mismatch, large_gap_no_promo, equal_price,
       size_mismatch OR large_gap_no_promo OR equal_price AS excluded
FROM f
""")

ACTION_ITEMS_SQL = _over_comparison(_flags_body() + """
SELECT scraped_date, rank, pos, product, home_final, rival_final, price_cut, target_price FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY scraped_date ORDER BY price_diff DESC, diff_pct DESC, pos)
                 AS INTEGER) AS rank,
         CAST(home_final - rival_final AS DECIMAL(11,2)) AS price_cut, rival_final AS target_price
  FROM f WHERE position = 'home_dearer' AND NOT (size_mismatch OR large_gap_no_promo OR equal_price))
WHERE rank <= 3
""")


def _brand_index_sql() -> str:
    from shelfprice.operators.attributes import PRODUCT_ATTRIBUTES_SQL
    return _over_comparison(f"""
, a AS ({PRODUCT_ATTRIBUTES_SQL})
SELECT c.scraped_date, a.brand, count(*) AS pairs, CAST(sum(c.home_final) AS DECIMAL(20,2)) AS home_total,
       CAST(sum(c.rival_final) AS DECIMAL(20,2)) AS rival_total,
       CASE WHEN sum(c.rival_final) <> 0
            THEN CAST(sum(c.home_final) AS DOUBLE) / CAST(sum(c.rival_final) AS DOUBLE) * 100.0 END AS price_index
FROM c LEFT JOIN a ON a.source = 'home' AND a.scraped_date = c.scraped_date AND a.sku = c.home_sku
GROUP BY c.scraped_date, a.brand
""")


BRAND_PRICE_INDEX_SQL = _brand_index_sql()
