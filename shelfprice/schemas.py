"""Stored and intermediate schemas.

The listing history keeps one row per (source, sku, scraped_date). Money is stored as
decimal(10,2) and discounts as decimal(5,2); the computation before storage is in
binary doubles, as the feeds deliver them.
"""

from pyspark.sql import types as T

LISTING_KEY = ["source", "sku", "scraped_date"]

# Listing columns in stored order (without the surrogate id).
LISTING_COLUMNS = [
    "source", "sku", "name", "final_price", "scraped_date", "regular_price", "discount_percent",
    "promotion_text", "stock_status", "unit", "product_id", "member_price", "thumbnail_url", "scraped_at",
]

MONEY = T.DecimalType(10, 2)
PERCENT = T.DecimalType(5, 2)

LISTING_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("final_price", MONEY),
    T.StructField("scraped_date", T.DateType()),
    T.StructField("regular_price", MONEY),
    T.StructField("discount_percent", PERCENT),
    T.StructField("promotion_text", T.StringType()),
    T.StructField("stock_status", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("member_price", MONEY),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
])

# Where a row stands among the rows of its key that are merged: stored before incoming, then by time, payload and position.
PLACE = T.StructType([
    T.StructField("incoming", T.IntegerType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("payload_id", T.StringType()),
    T.StructField("pos", T.LongType()),
])

# Listings with the places of the rows that gave their product_id and their other values; stored rows may lack both.
PLACED_SCHEMA = T.StructType([*LISTING_SCHEMA, T.StructField("first_place", PLACE), T.StructField("last_place", PLACE)])

INSIGHT_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("insight_type", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

# Normalized product rows, as both feed normalizers return them.
PRODUCT_COLUMNS = [
    "payload_id", "pos", "source", "scraped_at", "scraped_date", "product_id", "sku", "name",
    "regular_price", "final_price", "member_price", "discount_percent", "stock_status",
    "promotion_text", "thumbnail_url", "unit",
]

# Observation rows: listing columns with double money, plus where the row came from.
OBSERVATION_COLUMNS = LISTING_COLUMNS + ["payload_id", "pos"]

INSIGHT_MATCHES = "product_matches"
INSIGHT_MATCHES_RAW = "product_matches_raw"
INSIGHT_ANALYSIS = "pricing_analysis"
