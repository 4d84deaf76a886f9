"""Versions of each day's price comparison, as its runs added and corrected prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.functions.pricing import HOME_CHEAPER, HOME_DEARER, SIMILAR, price_position

PAIR = ["scraped_date", "home_sku", "rival_sku"]
_COUNTED = {"pairs": None, "dearer": HOME_DEARER, "cheaper": HOME_CHEAPER, "similar": SIMILAR}


def _changes(states: DataFrame, run: str) -> DataFrame:
    """States of pairs that differ from the pair's state at the run before, with that earlier state."""
    before = F.lag("state").over(Window.partitionBy(*PAIR).orderBy(run))
    return states.withColumn("before", before).where(~F.col("state").eqNullSafe(F.col("before")))


def _difference(position: str | None):
    """How a change alters the number of pairs, or of those in one price position."""
    def counts(state: str):
        priced = F.col(state).isNotNull()
        return F.coalesce((priced if position is None else priced & (F.col(f"{state}.position") == position)).cast("long"), F.lit(0))
    return F.sum(counts("state") - counts("before"))


def comparison_changes(prices: DataFrame, tolerance: float = 2) -> DataFrame:
    """Each pair whose price, or presence, in a day's comparison changed with a version.

    ``prices`` is a log of (id, scraped_date, home_sku, rival_sku, home_price, rival_price,
    recorded_at); rows of one day and time are a run. A pair has the prices of its last row
    so far (equal times: the larger id) and is absent while one of these is null. A run that
    leaves no pair is no version: what it changed counts for the next run with pairs.
    ``state`` and ``before`` hold home_price, rival_price and position, or are null.
    """
    position = price_position(F.col("home_price") - F.col("rival_price"), tolerance).alias("position")
    state = F.when(F.col("home_price").isNotNull() & F.col("rival_price").isNotNull(), F.struct("home_price", "rival_price", position))
    runs = prices.groupBy(*PAIR, "recorded_at").agg(F.max_by(F.struct(state.alias("state")), "id")["state"].alias("state"))
    # Runs with a day's pairs, from how many each run adds or takes away; few rows for each day.
    added = _changes(runs, "recorded_at").groupBy("scraped_date", "recorded_at").agg(_difference(None).alias("more"))
    so_far = Window.partitionBy("scraped_date").orderBy("recorded_at")
    filled = added.withColumn("filled", F.sum("more").over(so_far) > 0)
    next_filled = F.min(F.when(F.col("filled"), F.col("recorded_at"))).over(so_far.rowsBetween(0, Window.unboundedFollowing))
    valid = filled.select("scraped_date", "recorded_at", next_filled.alias("valid_from"))
    shown = _changes(runs, "recorded_at").join(valid, ["scraped_date", "recorded_at"]).where("valid_from is not null") \
        .groupBy(*PAIR, "valid_from").agg(F.max_by(F.struct("state"), "recorded_at")["state"].alias("state"))
    return _changes(shown, "valid_from")


def report_versions(changes: DataFrame) -> DataFrame:
    """One row per version of a day's comparison, from its changed pairs (see :func:`comparison_changes`).

    version counts from 1 within the day; valid_to is the time of the next version, null
    for the newest. pairs, dearer, cheaper and similar describe the whole comparison.
    """
    day = Window.partitionBy("scraped_date").orderBy("valid_from")
    each = changes.groupBy("scraped_date", "valid_from").agg(
        F.count(F.lit(1)).alias("changed_pairs"), *[_difference(p).alias(name) for name, p in _COUNTED.items()])
    return each.select(
        "scraped_date", F.row_number().over(day).alias("version"), "valid_from", F.lead("valid_from").over(day).alias("valid_to"),
        "changed_pairs", *[F.sum(name).over(day).alias(name) for name in _COUNTED])


def version_reports(versions: DataFrame, changes: DataFrame, top: int = 5) -> DataFrame:
    """scraped_date, valid_from and the text of each version's report: its counts and the largest changed gaps."""
    gap = F.abs(F.col("state.home_price") - F.col("state.rival_price"))
    order = Window.partitionBy("scraped_date", "valid_from").orderBy(gap.desc_nulls_last(), "home_sku", "rival_sku")
    largest = changes.withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)

    def prices(state: str):
        return F.concat_ws(" against ", F.col(f"{state}.home_price").cast("string"), F.col(f"{state}.rival_price").cast("string"))

    line = F.concat(F.lit("- "), "home_sku", F.lit(" and "), "rival_sku", F.lit(": "),
                    F.when(F.col("state").isNull(), F.lit("no longer compared")).otherwise(prices("state")),
                    F.when(F.col("before").isNotNull(), F.concat(F.lit(", before "), prices("before"))).otherwise(F.lit("")))
    lines = largest.groupBy("scraped_date", "valid_from").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))), lambda x: x["line"]), "\n").alias("lines"))
    head = F.format_string("Prices on %s, version %d\npairs %d: home dearer %d, cheaper %d, similar %d; %d changed",
                           F.col("scraped_date").cast("string"), "version", "pairs", "dearer", "cheaper", "similar", "changed_pairs")
    return versions.join(lines, ["scraped_date", "valid_from"]).select("scraped_date", "valid_from", F.concat_ws("\n\n", head, "lines").alias("content"))
