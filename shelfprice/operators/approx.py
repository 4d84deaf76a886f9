"""Approximate aggregates over the large observation log.

Both are sketches that Spark merges partially on the map side (HyperLogLog++ and a
quantile summary), so their cost per group is bounded however many rows a day holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (well inside a 5% error budget).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_products(observations: DataFrame) -> DataFrame:
    """Per day and source, an estimate of the distinct SKUs observed ('' counts as a value)."""
    return observations.groupBy("scraped_date", "source").agg(
        F.approx_count_distinct("sku", DISTINCT_RSD).cast("long").alias("distinct_skus"))


def approx_price_quantiles(observations: DataFrame) -> DataFrame:
    """Per day and source, approximate median and 90th percentile of observed selling prices."""
    q = F.percentile_approx(F.col("final_price").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    return observations.groupBy("scraped_date", "source").agg(q.alias("_q")).select(
        "scraped_date", "source", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
