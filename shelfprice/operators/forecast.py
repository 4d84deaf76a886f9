"""Next-day price forecast per product from its price history.

Shelf prices mostly stay put and move when a promotion starts or ends, so the forecast
holds the last price unless the product is on promotion. For a discounted product it
asks how often, across the whole history, a promotion that has run for the same number
of days was still running the next day: if that is more likely than not, the promotion
price is forecast, otherwise the regular price. The continuation table has one row per
run length (at most the number of days), so it is broadcast; every other step is a
per-product window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

PRODUCT = ["source", "sku"]


def promotion_days(listings: DataFrame) -> DataFrame:
    """Listings with the promotion state: on promotion, days the run has lasted, and whether it
    continued on the next calendar day (null when that day is not listed)."""
    w = Window.partitionBy(*PRODUCT).orderBy("scraped_date")
    rows = listings.where(F.col("final_price").isNotNull()).select(
        *PRODUCT, "scraped_date", "final_price", "regular_price", "discount_percent")
    rows = rows.withColumn("promo", F.coalesce(F.col("discount_percent") > 0, F.lit(False))).withColumns({
        "_prev_date": F.lag("scraped_date").over(w), "_prev_promo": F.lag("promo").over(w),
        "_next_date": F.lead("scraped_date").over(w), "_next_promo": F.lead("promo").over(w)})
    starts = F.col("promo") & (~F.coalesce(F.col("_prev_promo"), F.lit(False))
                               | (F.col("_prev_date") != F.date_sub("scraped_date", 1)))
    run_start = F.max(F.when(starts, F.col("scraped_date"))).over(w.rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("_run_start", run_start)
    next_is_tomorrow = F.col("_next_date") == F.date_add("scraped_date", 1)
    return rows.select(
        *PRODUCT, "scraped_date", "final_price", "regular_price", "promo",
        F.when(F.col("promo"), F.datediff("scraped_date", "_run_start") + 1).alias("run_days"),
        F.when(F.col("promo") & next_is_tomorrow, F.col("_next_promo").cast("double")).alias("continued"))


def promotion_continuation(days: DataFrame) -> DataFrame:
    """Share of promotion days followed by another promotion day, per retailer and run length so far."""
    return days.where(F.col("continued").isNotNull()).groupBy("source", "run_days").agg(
        F.avg("continued").alias("p_continue"), F.count(F.lit(1)).alias("observed"))


def price_forecast(listings: DataFrame, as_of=None) -> DataFrame:
    """Per (source, sku): the forecast selling price for the day after its last listing.

    ``as_of`` limits the history to days on or before it. ``method`` says which rule
    applied: 'hold', 'promotion_continues' or 'promotion_ends'.
    """
    rows = listings if as_of is None else listings.where(F.col("scraped_date") <= F.lit(as_of).cast("date"))
    days = promotion_days(rows)
    table = promotion_continuation(days)
    overall = days.where(F.col("continued").isNotNull()).agg(F.avg("continued")).scalar()
    last = days.withColumn("_n", F.row_number().over(
        Window.partitionBy(*PRODUCT).orderBy(F.col("scraped_date").desc()))).withColumn(
        "history_days", F.count(F.lit(1)).over(Window.partitionBy(*PRODUCT))).where(F.col("_n") == 1)
    last = last.join(F.broadcast(table.select("source", "run_days", "p_continue")), ["source", "run_days"], "left")
    p = F.coalesce(F.col("p_continue"), overall, F.lit(1.0))
    can_revert = F.col("promo") & F.coalesce(F.col("regular_price") > 0, F.lit(False))
    ends = can_revert & (p < 0.5)
    method = (F.when(~F.col("promo"), F.lit("hold")).when(ends, F.lit("promotion_ends"))
              .otherwise(F.lit("promotion_continues")))
    forecast = F.when(ends, F.col("regular_price")).otherwise(F.col("final_price"))
    return last.select(*PRODUCT, F.col("scraped_date").alias("last_date"),
                       F.date_add("scraped_date", 1).alias("forecast_date"),
                       F.col("final_price").alias("last_price"), forecast.alias("forecast_price"),
                       F.col("history_days").cast("int").alias("history_days"), method.alias("method"))


def forecast_backtest(listings: DataFrame) -> DataFrame:
    """Forecast each product's price on its last listed day from the days before, against the actual.

    ``naive_price`` (the last price before) is the baseline a forecast should beat.
    """
    w = Window.partitionBy(*PRODUCT).orderBy(F.col("scraped_date").desc())
    ranked = listings.where(F.col("final_price").isNotNull()).withColumn("_n", F.row_number().over(w))
    actual = ranked.where(F.col("_n") == 1).select(*PRODUCT, F.col("scraped_date").alias("actual_date"),
                                                   F.col("final_price").alias("actual_price"))
    past = price_forecast(ranked.where(F.col("_n") > 1).drop("_n"))
    return past.join(actual, PRODUCT).select(
        *PRODUCT, "actual_date", "actual_price", "forecast_price", F.col("last_price").alias("naive_price"), "method")
