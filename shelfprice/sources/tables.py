"""Readers for the tables a deployment keeps as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps are stored without zone; read them as timestamp_ntz whatever the writer chose.
_NTZ = {
    "price_listings": ["scraped_at"],
    "price_observations": ["scraped_at", "landed_at"],
    "insights": ["created_at"],
    "feed_payloads": ["captured_at", "landed_at"],
    "matched_prices": ["recorded_at"],
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet``, with zone-less timestamps as timestamp_ntz."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    ntz = _NTZ.get(name, [])
    if ntz:
        df = df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in ntz if c in df.columns})
    return df


def listings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_listings")


def observations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_observations")


def insights(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "insights")


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_payloads")


def brand_aliases(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "brand_aliases")


TABLE_NAMES = ["price_listings", "price_observations", "insights", "feed_payloads", "brand_aliases"]


def register_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register the tables of a folder as temporary views under their own names."""
    from shelfprice.session import path_exists
    registered = []
    for name in names or TABLE_NAMES:
        if not path_exists(spark, f"{root.rstrip('/')}/{name}.parquet"):
            continue
        read_table(spark, root, name).createOrReplaceTempView(name)
        registered.append(name)
    return registered


def run_sql(spark: SparkSession, sql: str, params: dict | None = None, cache: bool = False) -> DataFrame:
    """Parameterized Spark SQL over registered tables (named ``:markers``), optionally cached."""
    df = spark.sql(sql, args=params) if params else spark.sql(sql)
    return df.cache() if cache else df
