"""shelfprice: daily shelf-price monitoring of two retailers on Apache Spark.

The library reads landed product feeds (JSON API responses and HTML category pages
with an embedded JSON document), normalizes them into one listing schema, keeps an
idempotent daily price history, matches equivalent products across the two
retailers, and computes price gaps, promotion and stock views, trends and reports.

Every operator is a function from DataFrames to a DataFrame; no data passes through
the Spark driver. Retailer names default to ``home`` (whose prices are judged) and
``rival`` (the competitor) and are parameters throughout.
"""

HOME = "home"
RIVAL = "rival"

__all__ = ["HOME", "RIVAL"]
