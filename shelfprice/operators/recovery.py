"""Recover observations that lack a name, so that their prices are not lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.operators.asof import as_of
from shelfprice.operators.conform import conform_listings

PRODUCT = ["source", "sku"]


def known_names(*tables: DataFrame) -> DataFrame:
    """source, sku, at, value: the names that products had, each with its time; of equal times the smallest name."""
    rows = None
    for table in tables:
        named = table.where(F.col("name").rlike(r"(?U)\S") & (F.col("sku") != "")) \
            .select(*PRODUCT, F.col("scraped_at").cast("timestamp_ntz").alias("at"), "name")
        rows = named if rows is None else rows.unionByName(named)
    return rows.where(F.col("at").isNotNull()).groupBy(*PRODUCT, "at").agg(F.min("name").alias("value"))


def recover_nameless_rows(observations: DataFrame, listings: DataFrame) -> DataFrame:
    """Observations without a name, each (payload_id, pos) once, with the name that their product had.

    That is the product's newest name up to the row's time or, before its first, the
    earliest one. An empty SKU names no product. Returns rows as ``conform_listings`` does;
    those still without a name keep the reason ``null_name``.
    """
    place = ["payload_id", "pos"]
    rest = [c for c in observations.columns if c not in place]
    nameless = observations.where(F.col("name").isNull()).groupBy(*place).agg(F.min(F.struct(*rest)).alias("row")) \
        .select(*place, "row.*").withColumn("at", F.col("scraped_at").cast("timestamp_ntz"))
    names = known_names(observations, listings).join(nameless.select(*PRODUCT).distinct(), PRODUCT, "left_semi")
    newest = as_of(nameless, names, PRODUCT)
    earliest = names.groupBy(*PRODUCT).agg(F.min_by("value", "at").alias("first"))
    named = nameless.join(newest, [*PRODUCT, "at"], "left").join(earliest, PRODUCT, "left") \
        .withColumn("name", F.coalesce("value", "first"))
    return conform_listings(named)
