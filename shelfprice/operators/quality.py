"""Health of the landed feed per capture day and retailer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.conform import conform_listings
from shelfprice.operators.normalize import as_observations, normalize_documents
from shelfprice.session import checkpoint_root
from shelfprice.sources.payloads import payload_documents, rejected_from_documents

DAY = ["capture_date", "source"]


def feed_quality_report(payloads: DataFrame, home: str = "home", rival: str = "rival") -> DataFrame:
    """Per capture day and source: deliveries, payloads, rejects, products, invalid rows, listing keys."""
    checkpoint_root(payloads.sparkSession)
    day = F.to_date(F.col("captured_at").cast("timestamp_ntz")).alias("capture_date")
    deliveries = payloads.groupBy(day, "source").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_distinct("payload_id").alias("payloads"))
    # Each body is parsed once; reasons and products both come from the checkpointed documents.
    docs = payload_documents(payloads, home, rival).checkpoint()
    rejected = rejected_from_documents(docs).join(docs.select("payload_id", day), "payload_id").groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("rejected"))
    products = normalize_documents(docs, home, rival).checkpoint()
    checked = conform_listings(as_observations(products)).withColumn("capture_date", F.col("scraped_date"))
    counts = checked.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("invalid_rows"),
        F.count_distinct(F.when(F.col("reject_reason").isNull(), F.col("sku"))).alias("listing_keys"))
    out = deliveries.join(rejected, DAY, "left").join(counts, DAY, "left")
    return out.select(*DAY, "deliveries", "payloads",
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                        for c in ["rejected", "products", "invalid_rows", "listing_keys"]])
