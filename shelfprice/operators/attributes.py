"""Brand, volume and piece count read out of free-text product names.

Names carry everything the matcher needs: ``Sachai น้ำดื่ม 600 มล. แพ็ค 12`` and
``น้ำดื่มตราซาชัย ขนาด 0.60 ลิตร x12`` are the same product. Thai is written without
spaces and the brand may follow the product type, so the brand is found by containment
against a dictionary of aliases (longest alias wins) rather than by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Thai digits ๐-๙ and their ASCII equivalents.
THAI_DIGITS = "๐๑๒๓๔๕๖๗๘๙"
ASCII_DIGITS = "0123456789"

# A number followed, after optional spaces, by a volume unit: millilitres ('มล', 'ml'
# in any case) or litres ('ลิตร', or a standalone 'l'/'L').
VOLUME_PATTERN = r"(?i)(\d+(?:\.\d+)?)\s*(มล|ml|ลิตร|l(?![a-z]))"
# A piece count: a number after 'แพ็ค', 'pack' (any case) or 'x'/'X', spaces allowed.
PACK_PATTERN = r"(?i)(?:แพ็ค|pack|x)\s*(\d+)"
# Words removed from the descriptor besides brand, volume and pack expressions.
DESCRIPTOR_NOISE = r"[()\[\].,/]|ขนาด|ตรา"

# Aliases are filed under this many of their characters.
FILED_CHARS = 3


def filed_aliases(aliases: DataFrame, size: int = FILED_CHARS) -> DataFrame:
    """Each lower-cased alias once, filed under the piece of ``size`` characters that fewest aliases contain.

    Shorter aliases are filed whole. Equally rare pieces: the first in text order.
    """
    known = aliases.select(F.lower("alias").alias("_alias"), "brand").where("_alias <> ''").groupBy("_alias").agg(F.min("brand").alias("brand"))
    pieces = known.select("_alias", "brand", F.explode(F.array_distinct(pieces_of(F.col("_alias"), size))).alias("_piece"))
    common = pieces.groupBy("_piece").agg(F.count(F.lit(1)).alias("_aliases"))
    return pieces.join(common, "_piece").groupBy("_alias", "brand") \
        .agg(F.min(F.struct("_aliases", "_piece"))["_piece"].alias("_piece"))


def pieces_of(text: Column, size: int) -> Column:
    """All pieces of ``size`` characters in a row; a shorter text is one piece."""
    last = F.greatest(F.char_length(text) - size + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.substring(text, i, F.lit(size)))


def brand_of_names(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """For each distinct name, the brand of the longest alias it contains (ties: smaller brand).

    Latin aliases compare ignoring case (both sides are lower-cased; Thai has no case).
    Names look up their pieces in an index of aliases (:func:`filed_aliases`) and compare in
    full only with what they find, so the dictionary may have any size.
    """
    filed = filed_aliases(aliases)
    lowered = names.withColumn("_lower", F.lower("name"))
    hits = None
    # Aliases too short for a whole piece need names cut as short. Without such aliases these steps are skipped at run time.
    for size in range(FILED_CHARS, 0, -1):
        some = filed.where(F.char_length("_piece") == size)
        found = lowered.withColumn("_piece", F.explode(pieces_of(F.col("_lower"), size))).join(some, "_piece") \
            .where(F.col("_lower").contains(F.col("_alias"))).select("name", "brand", "_alias")
        hits = found if hits is None else hits.unionByName(found)
    order = F.struct((-F.length("_alias")).alias("l"), F.col("brand").alias("b"), F.col("_alias").alias("a"))
    best = F.min_by(F.struct("brand", "_alias"), order)
    return hits.groupBy("name").agg(best.alias("_best")).select(
        "name", F.col("_best.brand").alias("brand"), F.col("_best._alias").alias("_matched_alias"))


def name_attributes(names: DataFrame, aliases: DataFrame) -> DataFrame:
    """Brand, volume, pack and descriptor for each distinct name (column ``name``)."""
    rows = names.join(brand_of_names(names, aliases), "name", "left")
    # Each pattern is applied once per name in its own projection; the rules below then
    # combine plain columns (filters on volume or pack reuse them instead of re-running regexes).
    digits = rows.withColumn("_d", F.translate(F.col("name"), THAI_DIGITS, ASCII_DIGITS))
    parts = digits.select(
        "name", "brand", "_matched_alias", "_d",
        F.regexp_extract("_d", VOLUME_PATTERN, 1).alias("_amount"),
        F.lower(F.regexp_extract("_d", VOLUME_PATTERN, 2)).alias("_unit"),
        F.regexp_extract("_d", PACK_PATTERN, 1).alias("_pack"),
        F.regexp_replace(F.regexp_replace(F.lower("_d"), VOLUME_PATTERN, " "), PACK_PATTERN, " ").alias("_rest"))
    value = F.col("_amount").try_cast("decimal(20,6)")
    litres = F.col("_unit").isin("ลิตร", "l")
    volume = F.when(F.col("_amount") != "",
                    F.round(F.when(litres, value * 1000).otherwise(value), 0).try_cast("int"))
    pack_count = F.coalesce(F.when(F.col("_pack") != "", F.col("_pack").try_cast("int")), F.lit(1))
    stripped = F.when(F.col("_matched_alias").isNotNull(),
                      F.replace(F.col("_rest"), F.col("_matched_alias"), F.lit(" "))).otherwise(F.col("_rest"))
    stripped = F.regexp_replace(stripped, DESCRIPTOR_NOISE, " ")
    descriptor = F.trim(F.regexp_replace(stripped, "[\\s\u00a0]+", " "))
    return parts.select("name", "brand", volume.alias("volume_ml"), pack_count.alias("pack_count"),
                        descriptor.alias("descriptor"))


def product_attributes(listings: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per listing: brand, volume_ml, pack_count (default 1) and a descriptor.

    Attributes depend on the name alone, and a product keeps its name from day to day,
    so they are computed once per distinct name and joined back; a name repeated in a
    large share of rows is a skewed join key that adaptive execution splits.
    """
    names = listings.where(F.col("name").isNotNull()).select("name").distinct()
    attrs = name_attributes(names, aliases)
    rows = listings.select("scraped_date", "source", "sku", "name").join(attrs, "name", "left")
    return rows.select("scraped_date", "source", "sku", "brand", "volume_ml",
                       F.coalesce("pack_count", F.lit(1)).alias("pack_count"), "descriptor")


# The same reading in SQL (DuckDB). Its regex engine has no lookahead, so the standalone
# litre sign also takes the character after it; the number and the unit are unchanged.
_VOLUME_SQL = r"(?i)(\d+(?:\.\d+)?)\s*(มล|ml|ลิตร|l(?:[^a-z]|$))"
_PACK_SQL = r"(?i)(?:แพ็ค|pack|x)\s*(\d+)"
_SPACE_SQL = r"[\s\x{00a0}]+"
PRODUCT_ATTRIBUTES_SQL = f"""
WITH b AS (SELECT name, brand, alias FROM (
             SELECT n.name, a.brand, lower(a.alias) AS alias,
                    row_number() OVER (PARTITION BY n.name ORDER BY length(lower(a.alias)) DESC, a.brand,
                                       lower(a.alias)) AS k
             FROM (SELECT DISTINCT name FROM price_listings WHERE name IS NOT NULL) n
             JOIN brand_aliases a ON contains(lower(n.name), lower(a.alias))) WHERE k = 1),
r AS (SELECT l.scraped_date, l.source, l.sku, b.brand, b.alias,
             translate(l.name, '{THAI_DIGITS}', '{ASCII_DIGITS}') AS d
      FROM price_listings l LEFT JOIN b ON b.name = l.name),
p AS (SELECT *, regexp_extract(d, '{_VOLUME_SQL}', 1) AS amount, lower(regexp_extract(d, '{_VOLUME_SQL}', 2)) AS unit,
             regexp_extract(d, '{_PACK_SQL}', 1) AS pk,
             regexp_replace(regexp_replace(lower(d), '{_VOLUME_SQL}', ' ', 'g'), '{_PACK_SQL}', ' ', 'g') AS rest
      FROM r)
SELECT scraped_date, source, sku, brand,
       CASE WHEN amount <> '' THEN TRY_CAST(round(CASE WHEN unit = 'ลิตร' OR unit LIKE 'l%'
            THEN TRY_CAST(amount AS DECIMAL(20,6)) * 1000 ELSE TRY_CAST(amount AS DECIMAL(20,6)) END, 0) AS INTEGER)
       END AS volume_ml,
       coalesce(CASE WHEN pk <> '' THEN TRY_CAST(pk AS INTEGER) END, 1) AS pack_count,
       trim(regexp_replace(regexp_replace(CASE WHEN alias IS NOT NULL THEN replace(rest, alias, ' ') ELSE rest END,
            '{DESCRIPTOR_NOISE}', ' ', 'g'), '{_SPACE_SQL}', ' ', 'g')) AS descriptor
FROM p
"""
