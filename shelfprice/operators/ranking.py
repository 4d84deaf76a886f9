"""Ranking inside groups without sending a whole group to one task.

A window partitioned by day puts every row of a day on one task, so a day holding a
third of all rows would be sorted by a single core. :func:`rank_within` instead range-
partitions the rows by (group, order), numbers rows inside each partition, and adds the
count of the group's rows in earlier partitions. The per-partition counts form a table
of at most (partitions + groups) rows, which is broadcast.

The numbered rows are checkpointed so that the counts and the rows come from one range
partitioning: two separate range exchanges sample with different seeds and could disagree
on boundaries. The files are shared, so the numbering survives the loss of an executor,
and nothing stays in executor memory.

Top-k cuts (``row_number() <= k``) stay plain windows: Spark plans them with a group
limit before the shuffle, so each group sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.session import checkpoint_root


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group under ``order``.

    ``order`` must end in a unique key so that the result is deterministic.
    ``group_cols`` must not be null.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id())
        .checkpoint()
    )
    stats = tagged.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*group_cols).orderBy("_pid")) - F.col("_n")
    stats = stats.withColumn("_before", before).drop("_n")
    return (
        tagged.join(F.broadcast(stats), ["_pid", *group_cols])
        .withColumn(name, (F.col("_before") + F.col("_idx") - F.col("_first") + F.lit(1)).cast("int"))
        .drop("_pid", "_idx", "_first", "_before")
    )


def top_k(df: DataFrame, group_cols: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
