"""How much dearer each retailer has become, product against itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def retailer_inflation(listings: DataFrame) -> DataFrame:
    """Per retailer and day, the chained price index of its products: 100 on the first day.

    A product keeps its last price above 0 while it is not listed. ``products`` counts those
    that had a price on the retailer's day before; ``day_ratio`` is the geometric mean of
    their price changes since then, null if there are none. A new product does not move the
    index on its first day. Only days on which a price was listed add to the sums, so no
    product is written out for days without it.
    """
    daily = listings.where("final_price > 0").groupBy("source", "sku", "scraped_date") \
        .agg(F.ln(F.max_by("final_price", F.struct("scraped_at", "id")).cast("double")).alias("price"))
    before = F.lag("price").over(Window.partitionBy("source", "sku").orderBy("scraped_date"))
    moves = daily.withColumn("before", before).groupBy("source", "scraped_date").agg(
        F.count_if(F.col("before").isNull()).alias("new"), F.sum(F.col("price") - F.col("before")).alias("move"))
    days = listings.select("source", "scraped_date").distinct().join(moves, ["source", "scraped_date"], "left")
    # From here on there is one row for each retailer and day.
    so_far = Window.partitionBy("source").orderBy("scraped_date")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    counted = days.withColumn("products", F.coalesce(F.sum("new").over(earlier), F.lit(0)))
    mean = F.when(F.col("products") > 0, F.coalesce("move", F.lit(0.0)) / F.col("products"))
    return counted.withColumn("mean", mean).select(
        "source", "scraped_date", "products", F.exp("mean").alias("day_ratio"),
        (100 * F.exp(F.coalesce(F.sum("mean").over(so_far), F.lit(0.0)))).alias("price_index"))
