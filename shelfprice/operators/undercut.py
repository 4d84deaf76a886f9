"""Days on which the rival starts to undercut home on a matched product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PAIR = ["home_sku", "rival_sku"]


def pair_gaps(listings: DataFrame, pairs: DataFrame, home: str = "home", rival: str = "rival") -> DataFrame:
    """Both selling prices and their gap for each of ``pairs`` (distinct) and day on which both products have a price."""
    def side(source: str, name: str) -> DataFrame:
        return listings.where((F.col("source") == source) & F.col("final_price").isNotNull()) \
            .select("scraped_date", F.col("sku").alias(f"{name}_sku"), F.col("final_price").alias(f"{name}_price"))
    gap = (F.col("home_price") - F.col("rival_price")).cast("decimal(11,2)")
    return side(home, "home").join(pairs, "home_sku").join(side(rival, "rival"), ["scraped_date", "rival_sku"]) \
        .select(*PAIR, "scraped_date", "home_price", "rival_price", gap.alias("gap"))


def undercut_alerts(gaps: DataFrame, tolerance: float = 2) -> DataFrame:
    """Gaps above ``tolerance`` whose pair had none above it on its previous day, however long ago that was."""
    last = F.lag(F.struct("scraped_date", "gap")).over(Window.partitionBy(*PAIR).orderBy("scraped_date"))
    return gaps.withColumn("last", last).where((F.col("gap") > tolerance) & (F.col("last.gap") <= tolerance)).select(
        *gaps.columns, F.col("last.scraped_date").alias("prev_date"), F.col("last.gap").alias("prev_gap"))


def alerts_since(gaps: DataFrame, first_day, tolerance: float = 2) -> DataFrame:
    """The alerts of ``first_day`` and later; of the days before, each pair's newest gap is enough."""
    newest = gaps.where(F.col("scraped_date") < first_day).groupBy(*PAIR) \
        .agg(F.max_by(F.struct(*gaps.columns), "scraped_date").alias("g")).select("g.*")
    later = gaps.where(F.col("scraped_date") >= first_day)
    return undercut_alerts(newest.unionByName(later), tolerance).where(F.col("scraped_date") >= first_day)
