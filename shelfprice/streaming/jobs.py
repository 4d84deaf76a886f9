"""Streaming jobs: payload dedup, feed ingest, observation merge, daily KPIs, stock alerts.

Inputs are folders where files land (Parquet files of payload or observation rows);
files are taken oldest first, up to ``max_bytes`` per micro-batch, so that many small files
do not mean many rewrites. Each job keeps its
Structured Streaming checkpoint under the store, so stopping and restarting resumes
where it stopped, and ``foreachBatch`` writes are keyed by batch id, so a replayed
batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfprice.operators.conform import conform_listings
from shelfprice.operators.listings import source_kpis
from shelfprice.operators.normalize import as_observations, normalize_documents
from shelfprice.functions.pricing import is_out_of_stock
from shelfprice.operators.undercut import alerts_since, pair_gaps
from shelfprice.session import checkpoint_root, path_exists
from shelfprice.sources import store
from shelfprice.sources.payloads import payload_documents, payloads_of_files, rejected_from_documents
from shelfprice.sources.store import PARTITIONS, partition_filter, path
from shelfprice.streaming.history import fold_batch, read_log, start_history
from shelfprice.streaming.seen import payloads_at, places_of_new, with_place

MAX_BYTES = 1 << 30
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _few_listing_tasks(spark: SparkSession):
    """Folders are listed by a few tasks for each core; by default every folder gets a task, which takes longer than to list it."""
    return _setting(spark, _LISTING_TASKS, str(4 * max(spark.sparkContext.defaultParallelism, 8)))


def landed(spark: SparkSession, folder: str, schema: StructType, max_bytes: int = MAX_BYTES) -> DataFrame:
    """A stream of the Parquet files landing in ``folder``, oldest first."""
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(folder)


def _run(stream: DataFrame, root: str, name: str, handler, until_done: bool = True,
         every: str | None = None):
    """Start the stream; with ``until_done`` process what has landed and stop, else keep running."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", path(root, "_checkpoints", name))
    if until_done:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    spark = stream.sparkSession
    # Files are listed with the settings of the moment, as long as the query runs.
    with _few_listing_tasks(spark):
        # A state may outgrow executor memory, so it is kept in RocksDB. The query copies this setting when it starts.
        with _setting(spark, _STATE_STORE, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"):
            query = writer.start()
        if until_done:
            query.awaitTermination()
    return query


# Payload dedup.
def _dedup_batch(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        agg = batch.groupBy("payload_id").agg(
            F.min_by(F.struct("source", F.col("captured_at").cast("timestamp_ntz").alias("captured_at"), "body"),
                     "landed_at").alias("d"),
            F.min(F.col("landed_at").cast("timestamp_ntz")).alias("first_landed_at"),
            F.count(F.lit(1)).alias("deliveries"),
        ).select("payload_id", "d.*", "first_landed_at", "deliveries")
        earlier = read_log(spark, root, "dedup_log")
        agg.write.mode("overwrite").parquet(path(root, "dedup_log", f"batch_id={batch_id}"))
        fresh = spark.read.schema(agg.schema).parquet(path(root, "dedup_log", f"batch_id={batch_id}"))
        if earlier is not None:
            fresh = fresh.join(earlier.where(F.col("batch_id") < batch_id).select("payload_id"), "payload_id",
                               "left_anti")
        fresh.write.mode("overwrite").parquet(path(root, "unique_payloads", f"batch_id={batch_id}"))
    return handle


def stream_payload_dedup(spark: SparkSession, landing: str, root: str, schema: StructType,
                         max_bytes: int = MAX_BYTES, until_done: bool = True, every: str | None = None):
    """Pass each fetch on once however often it is delivered.

    With ``until_done`` (the default) processes what has landed and returns the
    per-payload table; otherwise returns the running query (trigger ``every``, e.g. '5 minutes').
    """
    query = _run(landed(spark, landing, schema, max_bytes), root, "payload_dedup", _dedup_batch(root), until_done, every)
    return payload_dedup_table(spark, root) if until_done else query


def payload_dedup_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per payload seen: first landing, delivery count, and one delivery's content."""
    log = spark.read.parquet(path(root, "dedup_log"))
    return log.groupBy("payload_id").agg(
        F.min_by(F.struct("source", "captured_at", "body"), "first_landed_at").alias("d"),
        F.min("first_landed_at").alias("first_landed_at"), F.sum("deliveries").alias("deliveries"),
    ).select("payload_id", "d.source", "d.captured_at", "first_landed_at", F.col("deliveries").cast("long"),
             "d.body")


# History upkeep from observation rows or payloads.
def _log_and_fold(spark: SparkSession, root: str, stream: str, observations: DataFrame, batch_id: int) -> list[tuple]:
    """Validate one batch, log its rows once, then fold them into the partitions they touch.

    Rows are written to ``rows/stream=<name>/batch_id=<n>`` partitioned by (valid, scraped_date, source):
    valid rows are the observation log, the others the quarantine with their reason. The
    partitions a batch saw and touched are read from the folder names, without a job.
    Returns every (scraped_date, source) the batch's rows name, valid or not.
    """
    conformed = conform_listings(observations).withColumn("valid", F.col("reject_reason").isNull())
    out = path(root, "rows", f"stream={stream}", f"batch_id={batch_id}")
    conformed.write.mode("overwrite").partitionBy("valid", *PARTITIONS).parquet(out)
    seen, parts = set(), set()
    for valid, day, source in partition_folders(spark, out):
        seen.add((day, source))
        if valid:
            parts.add((day, source))
    if parts:
        valid_rows = spark.read.schema(conformed.drop("valid", "reject_reason").schema).parquet(path(out, "valid=true"))
        fold_batch(spark, root, f"{stream}/{batch_id}", valid_rows, sorted(parts, key=str))
    return sorted(seen, key=str)


def partition_folders(spark: SparkSession, folder: str) -> list[tuple]:
    """(valid, scraped_date, source) of the partition folders Spark wrote below ``folder``."""
    import datetime as dt
    from urllib.parse import unquote
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []

    def value(name):
        raw = unquote(name.split("=", 1)[1])
        return None if raw == "__HIVE_DEFAULT_PARTITION__" else raw
    found = []
    for v in fs.listStatus(base):
        if not v.isDirectory() or not v.getPath().getName().startswith("valid="):
            continue
        valid = value(v.getPath().getName()) == "true"
        for d in fs.listStatus(v.getPath()):
            if not d.isDirectory() or not d.getPath().getName().startswith("scraped_date="):
                continue
            day = value(d.getPath().getName())
            for src in fs.listStatus(d.getPath()):
                if src.isDirectory() and src.getPath().getName().startswith("source="):
                    found.append((valid, None if day is None else dt.date.fromisoformat(day),
                                  value(src.getPath().getName())))
    return found


def _observation_batch(root: str, stream: str, after=None, record_seen: bool = False):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _log_and_fold(spark, root, stream, batch, batch_id)
        if record_seen:
            spark.createDataFrame(seen, "scraped_date date, source string").write.mode("overwrite").parquet(
                path(root, "seen_partitions", f"batch_id={batch_id}"))
        if after is not None:
            after(spark, root, seen, batch_id)
    return handle


def stream_observation_merge(spark: SparkSession, landing: str, root: str, base: DataFrame, schema: StructType,
                             max_bytes: int = MAX_BYTES, after=None, name: str = "observation_merge",
                             record_seen: bool = False, until_done: bool = True, every: str | None = None):
    """Merge streamed observation rows into the history.

    With ``until_done`` returns the history once all landed rows are in; otherwise returns
    the running query.
    """
    start_history(spark, root, base)
    query = _run(landed(spark, landing, schema, max_bytes), root, name,
                 _observation_batch(root, name, after, record_seen), until_done, every)
    return store.read_listings(spark, root) if until_done else query


def _payload_batch(root: str, stream: str, read, home: str, rival: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Written once, since a plan that updates the stream's state must not run twice.
        places_path = path(root, "payload_places", f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(places_path)
        once = payloads_at(read(spark.read), spark.read.schema(batch.schema).parquet(places_path))
        once.write.mode("overwrite").parquet(path(root, "payload_log", f"batch_id={batch_id}"))
        fresh = spark.read.schema(once.schema).parquet(path(root, "payload_log", f"batch_id={batch_id}"))
        docs = payload_documents(fresh, home, rival)
        docs.write.mode("overwrite").parquet(path(root, "documents", f"batch_id={batch_id}"))
        docs = spark.read.schema(docs.schema).parquet(path(root, "documents", f"batch_id={batch_id}"))
        rejected_from_documents(docs).write.mode("overwrite").parquet(
            path(root, "quarantine", "payloads", f"batch_id={batch_id}"))
        products = normalize_documents(docs, home, rival)
        products.write.mode("overwrite").parquet(path(root, "products", f"batch_id={batch_id}"))
        logged = spark.read.schema(products.schema).parquet(path(root, "products", f"batch_id={batch_id}"))
        _log_and_fold(spark, root, stream, as_observations(logged), batch_id)
    return handle


def stream_feed_ingest(spark: SparkSession, landing: str, root: str, base: DataFrame, schema: StructType,
                       home: str = "home", rival: str = "rival", max_bytes: int = MAX_BYTES, until_done: bool = True,
                       every: str | None = None):
    """Ingest payloads as they land (a payload id seen before is ignored).

    With ``until_done`` returns the history once all landed payloads are in; otherwise
    returns the running query.
    """
    start_history(spark, root, base)

    def read(reader) -> DataFrame:
        return with_place(reader.schema(schema).parquet(landing), F.col("_metadata.file_path"), F.col("_metadata.row_index"))

    arriving = read(spark.readStream.option("maxBytesPerTrigger", max_bytes))
    query = _run(places_of_new(arriving), root, "feed_ingest", _payload_batch(root, "feed_ingest", read, home, rival),
                 until_done, every)
    return store.read_listings(spark, root) if until_done else query


def stream_landed_files(spark: SparkSession, folder: str, root: str, base: DataFrame | None = None,
                        home: str = "home", rival: str = "rival", max_bytes: int = MAX_BYTES, until_done: bool = True,
                        every: str | None = None):
    """Watch the folder tree where raw responses and pages land, and keep the history current from the files.

    Folders name each file's payload, source and capture time (see ``payloads_of_files``).
    ``base`` is the history to start from, by default none. Files without usable products and
    invalid product rows go to quarantine. With ``until_done`` returns the history once all
    landed files are in; otherwise returns the running query.
    """
    start_history(spark, root, spark.createDataFrame([], store.LISTING_SCHEMA) if base is None else base)

    def read(reader) -> DataFrame:
        files = payloads_of_files(reader.option("recursiveFileLookup", "true").text(folder, wholetext=True))
        return with_place(files, F.col("url"), F.lit(0))

    with _few_listing_tasks(spark):
        arriving = read(spark.readStream.option("maxBytesPerTrigger", max_bytes))
    query = _run(places_of_new(arriving), root, "landed_files", _payload_batch(root, "landed_files", read, home, rival),
                 until_done, every)
    return store.read_listings(spark, root) if until_done else query


# Derived tables kept current per batch.
def _refresh_kpis(spark: SparkSession, root: str, seen: list[tuple], batch_id: int) -> None:
    if not seen:
        return
    current = store.read_listings(spark, root).where(partition_filter(seen))
    (source_kpis(current).repartition(*PARTITIONS).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(path(root, "kpis")))


def stream_daily_kpis(spark: SparkSession, landing: str, root: str, base: DataFrame, schema: StructType,
                      max_bytes: int = MAX_BYTES) -> DataFrame:
    """Per-day, per-source product counts and mean prices, current after every batch."""
    stream_observation_merge(spark, landing, root, base, schema, max_bytes, after=_refresh_kpis, name="daily_kpis")
    kpis = spark.read.parquet(path(root, "kpis"))
    return kpis.select("scraped_date", "source", "products", "mean_price", "mean_price_label")


def stock_alerts(listings: DataFrame, days: DataFrame) -> DataFrame:
    """Rows of ``days`` that are out of stock while the product was listed and available the day before."""
    today = listings.join(days, "scraped_date", "left_semi").where(is_out_of_stock(F.col("stock_status")))
    before = listings.select("source", "sku", F.date_add("scraped_date", 1).alias("scraped_date"),
                             F.col("stock_status").alias("prev_status"))
    return today.join(before, ["source", "sku", "scraped_date"]).where(~is_out_of_stock(F.col("prev_status"))) \
        .select("source", "sku", "scraped_date", "stock_status", "prev_status")


def _refresh_alerts(spark: SparkSession, root: str, seen: list[tuple], batch_id: int) -> None:
    seen_days = spark.read.parquet(path(root, "seen_partitions")).select("scraped_date").distinct()
    touched = sorted({d for d, _ in seen})
    candidates = sorted(set(touched) | {d.fromordinal(d.toordinal() + 1) for d in touched})
    wanted = [r[0] for r in seen_days.where(F.col("scraped_date").isin(candidates)).collect()]
    if not wanted:
        return
    current = store.read_listings(spark, root).where(
        F.col("scraped_date").isin(wanted + [d.fromordinal(d.toordinal() - 1) for d in wanted]))
    days = spark.createDataFrame([(d,) for d in wanted], "scraped_date date")
    # A null row for each day makes the write replace days that no longer have alerts, too.
    alerts = stock_alerts(current, days).unionByName(days, allowMissingColumns=True)
    (alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("scraped_date")
     .parquet(path(root, "alerts")))


def stream_stock_alerts(spark: SparkSession, landing: str, root: str, base: DataFrame, schema: StructType,
                        max_bytes: int = MAX_BYTES) -> DataFrame:
    """Products going out of stock after being available the day before, kept current per batch."""
    stream_observation_merge(spark, landing, root, base, schema, max_bytes, after=_refresh_alerts,
                             name="stock_alerts", record_seen=True)
    alerts = spark.read.schema("source string, sku string, stock_status string, prev_status string, "
                               "scraped_date date").parquet(path(root, "alerts")).where(F.col("sku").isNotNull())
    return alerts.select("source", "sku", "scraped_date", "stock_status", "prev_status")


def _refresh_undercuts(pairs: DataFrame):
    def refresh(spark: SparkSession, root: str, seen: list[tuple], batch_id: int) -> None:
        touched = sorted({day for day, _ in seen if day is not None})
        if not touched:
            return
        write_gaps(pair_gaps(store.read_listings(spark, root).where(F.col("scraped_date").isin(touched)), pairs), root)
        # A late price may also change what the next day with both prices is compared with.
        alerts = alerts_since(spark.read.schema(_GAPS).parquet(path(root, "pair_gaps")), touched[0])
        days = spark.read.parquet(path(root, "seen_partitions")).select("scraped_date").distinct() \
            .where(F.col("scraped_date") >= touched[0])
        # A null row for each day makes the write replace days that no longer have alerts, too.
        rows = alerts.join(days, "scraped_date", "left_semi").unionByName(days, allowMissingColumns=True)
        (rows.repartition("scraped_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("scraped_date").parquet(path(root, "undercuts")))
    return refresh


_GAPS = "home_sku string, rival_sku string, home_price decimal(10,2), rival_price decimal(10,2), gap decimal(11,2), scraped_date date"


def write_gaps(gaps: DataFrame, root: str) -> None:
    (gaps.repartition("scraped_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("scraped_date").parquet(path(root, "pair_gaps")))


def stream_undercut_alerts(spark: SparkSession, landing: str, root: str, base: DataFrame, schema: StructType,
                           pairs: DataFrame, max_bytes: int = MAX_BYTES) -> DataFrame:
    """Matched products on which the rival starts to undercut home, kept current per batch.

    ``pairs`` (home_sku, rival_sku) stay the same for the life of the store. Only days that
    landed rows name give alerts; late rows may add, change or withdraw them.
    """
    checkpoint_root(spark)
    pairs = pairs.select("home_sku", "rival_sku").distinct().checkpoint()
    start_history(spark, root, base)
    if not path_exists(spark, path(root, "_meta", "gaps_seeded")):
        write_gaps(pair_gaps(store.read_listings(spark, root), pairs), root)
        spark.range(1).write.mode("overwrite").parquet(path(root, "_meta", "gaps_seeded"))
    stream_observation_merge(spark, landing, root, base, schema, max_bytes, after=_refresh_undercuts(pairs),
                             name="undercut_alerts", record_seen=True)
    if not path_exists(spark, path(root, "undercuts")):
        return spark.createDataFrame([], _UNDERCUTS)
    return spark.read.schema(_UNDERCUTS).parquet(path(root, "undercuts")).where(F.col("home_sku").isNotNull())


_UNDERCUTS = ("home_sku string, rival_sku string, scraped_date date, home_price decimal(10,2), rival_price decimal(10,2), "
              "gap decimal(11,2), prev_date date, prev_gap decimal(11,2)")
