"""The listing and insight store: Parquet folders under one root.

Layout under ``root``:

- ``listings/``  the daily price history, partitioned by ``scraped_date`` and ``source``;
  an upsert rewrites only the partitions its batch touches (dynamic partition overwrite),
  so every other partition stays byte-identical.
- ``insights/``  append-only model replies and reports; ids are deterministic, so a
  rerun of the same day appends nothing new.
- ``insight_versions/``  which insight holds which version of a day's result, by job.
- ``observation_log/``  every product of the landed payloads, stamped, before validation.
- ``quarantine/payloads``, ``quarantine/rows``  rejected inputs with their reason.
- ``rows/``  the durable log of a stream's observation rows, valid or not, by batch.
- ``special_keys/``, ``staged/``  of the latest batch of a stream: its new or much repeated keys, and the partitions it changed.
- ``merged/``, ``numbered/``  the listings that the latest upsert wrote, without and with the ids of new rows.
- ``skipped/``  days a job did not process, with the reason.

The store assumes one writer at a time: the partition swap is not atomic across
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.merge import assign_new_ids, reduce_keys
from shelfprice.schemas import INSIGHT_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA
from shelfprice.session import path_exists

PARTITIONS = ["scraped_date", "source"]


def path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def ensure_tables(spark: SparkSession, root: str) -> None:
    """Declare the listing and insight tables if absent; existing data is left alone."""
    if not path_exists(spark, path(root, "listings")):
        spark.createDataFrame([], LISTING_SCHEMA).write.partitionBy(*PARTITIONS).parquet(path(root, "listings"))
    if not path_exists(spark, path(root, "insights")):
        spark.createDataFrame([], INSIGHT_SCHEMA).write.parquet(path(root, "insights"))


def read_listings(spark: SparkSession, root: str) -> DataFrame:
    """The stored history in stored column order."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path(root, "listings")).select("id", *LISTING_COLUMNS)


def read_insights(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(INSIGHT_SCHEMA).parquet(path(root, "insights"))


def gather(rows: DataFrame) -> DataFrame:
    """Rows dealt out by partition; a large partition is spread over several tasks and files."""
    return rows.hint("rebalance", *[F.col(c) for c in PARTITIONS])


def write_partitions(rows: DataFrame, folder: str) -> None:
    """Replace exactly the (scraped_date, source) partitions of ``folder`` that are present in ``rows``.

    Rows should be gathered by partition, as :func:`gather` or a read from such a folder gives them.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(folder)


def write_listing_partitions(rows: DataFrame, root: str, gathered: bool = False) -> None:
    """Replace exactly the (scraped_date, source) partitions of the history that are present in ``rows``."""
    rows = rows.select("id", *LISTING_COLUMNS)
    write_partitions(rows if gathered else gather(rows), path(root, "listings"))


def seed_listings(spark: SparkSession, root: str, listings: DataFrame) -> None:
    """Load an existing history (stored layout, with ids) into an empty store."""
    ensure_tables(spark, root)
    write_listing_partitions(listings, root)


def touched(incoming: DataFrame) -> list[tuple]:
    """The (scraped_date, source) pairs of a batch; at most days x sources values."""
    return [(r[0], r[1]) for r in incoming.select(*PARTITIONS).distinct().collect()]


def partition_filter(parts: list[tuple]):
    """A condition on the partition columns that holds for exactly the given pairs.

    It is a flat list of values, so it prunes folders and stays small for years of days.
    """
    wanted = [f"{day}|{source}" for day, source in parts if day is not None and source is not None]
    return F.concat_ws("|", F.col("scraped_date").cast("string"), F.col("source")).isin(wanted)


def upsert_listings(spark: SparkSession, root: str, incoming: DataFrame) -> list[tuple]:
    """Upsert valid, rounded observation rows into the store; returns the touched partitions.

    Stored rows of the touched partitions are read (partition pruning keeps the rest
    unread), merged with the batch by key (stored row first, then the batch by
    scraped_at, payload_id, pos; last row wins, first product_id stays), new keys get
    ids above the largest stored id, and only those partitions are rewritten.
    """
    ensure_tables(spark, root)
    parts = touched(incoming)
    if not parts:
        return []
    stored = read_listings(spark, root)
    next_id = id_watermark(spark, root)
    # Numbering reads the merged rows several times, so they are merged and written once before.
    merged = _kept(reduce_keys(stored.where(partition_filter(parts)), incoming).write, path(root, "merged"), stored)
    numbered = gather(assign_new_ids(merged, next_id)).write.option("partitionOverwriteMode", "static").partitionBy(*PARTITIONS)
    merged = _kept(numbered, path(root, "numbered"), stored)
    top = merged.agg(F.max("id")).first()[0]
    # First the watermark: a stop in between then wastes ids and never gives one out twice.
    set_id_watermark(spark, root, max(next_id, int(top or 0)))
    write_listing_partitions(merged, root, gathered=True)
    return parts


def _kept(writer: DataFrameWriter, folder: str, like: DataFrame) -> DataFrame:
    """Write a step of an upsert, in place of that of the upsert before, and read it back."""
    writer.mode("overwrite").parquet(folder)
    return like.sparkSession.read.schema(like.schema).parquet(folder)


def id_watermark(spark: SparkSession, root: str) -> int:
    """The largest id ever given out in this store.

    Kept in a one-row file so that an upsert does not scan every stored id; computed
    from the table only when the file is missing (a store seeded from elsewhere).
    """
    marker = path(root, "_meta", "id_watermark")
    if path_exists(spark, marker):
        return int(spark.read.parquet(marker).first()[0])
    value = read_listings(spark, root).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    return int(value)


def set_id_watermark(spark: SparkSession, root: str, value: int) -> None:
    spark.createDataFrame([(int(value),)], "id_watermark long").coalesce(1).write.mode("overwrite") \
        .parquet(path(root, "_meta", "id_watermark"))


def insight_id(job: str, insight_type, day, *more) -> F.Column:
    """A deterministic positive id for the insight that one job stores for a type and day.

    A job that may store several for a day tells them apart by ``more`` columns.
    """
    return F.abs(F.xxhash64(F.lit("shelfprice"), F.lit(job), insight_type, day.cast("string"), *more))


def append_insights(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Append insight rows (id, insight_type, content, created_at) whose id is not stored yet.

    Existing rows are never updated or deleted. Returns the rows that were new.
    """
    ensure_tables(spark, root)
    existing = read_insights(spark, root).select("id")
    new = rows.select("id", "insight_type", "content", F.col("created_at").cast("timestamp_ntz")) \
        .join(existing, "id", "left_anti").checkpoint()
    new.write.mode("append").parquet(path(root, "insights"))
    return new


_VERSIONS = "scraped_date date, insight_type string, version int, content_hash long"


def append_versions(spark: SparkSession, root: str, job: str, rows: DataFrame) -> DataFrame:
    """Append the insights of a job (scraped_date, insight_type, content, created_at) that are new or changed.

    A day's insight is stored if its content differs from the newest version that the job
    stored for this day and type. Version n is stamped n - 1 seconds after ``created_at``, so
    readers that take the newest insight get it. Earlier versions stay. Returns the new rows.
    """
    ensure_tables(spark, root)
    log = path(root, "insight_versions", f"job={job}")
    key = ["scraped_date", "insight_type"]
    known = spark.read.schema(_VERSIONS).parquet(log) if path_exists(spark, log) else spark.createDataFrame([], _VERSIONS)
    newest = known.groupBy(*key).agg(F.max_by(F.struct("version", "content_hash"), "version").alias("last"))
    held = F.xxhash64("content")
    changed = rows.join(newest, key, "left").where(~F.col("last.content_hash").eqNullSafe(held)) \
        .withColumn("version", F.coalesce(F.col("last.version"), F.lit(0)) + 1).checkpoint()
    # A run that stops before the version is noted stores the same id again, which adds nothing.
    new = append_insights(spark, root, changed.select(
        insight_id(job, F.col("insight_type"), F.col("scraped_date"), F.col("version")).alias("id"), "insight_type", "content",
        (F.col("created_at") + F.make_dt_interval(secs=F.col("version") - 1)).alias("created_at")))
    changed.select(*key, "version", held.alias("content_hash")).write.mode("append").parquet(log)
    return new


def log_observations(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Append observations of payloads (source, payload_id) that the log does not hold yet; returns the whole log."""
    log = path(root, "observation_log")
    if path_exists(spark, log):
        held = spark.read.schema(rows.schema).parquet(log).select("source", "payload_id").distinct()
        rows = rows.join(held, ["source", "payload_id"], "left_anti").select(*rows.columns).checkpoint()
    rows.write.mode("append").parquet(log)
    return spark.read.schema(rows.schema).parquet(log)


def quarantine(rows: DataFrame, root: str, kind: str, run_id: str) -> None:
    """Keep rejected inputs with their reason under ``quarantine/<kind>/run_id=<run>``."""
    rows.write.mode("overwrite").parquet(path(root, "quarantine", kind, f"run_id={run_id}"))


def record_skipped(rows: DataFrame, root: str, job: str, run_id: str) -> None:
    """Keep the days a job skipped (scraped_date, reason)."""
    rows.write.mode("overwrite").parquet(path(root, "skipped", job, f"run_id={run_id}"))
