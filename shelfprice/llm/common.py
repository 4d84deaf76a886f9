"""Helpers shared by the corpus operations."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.session import checkpoint_root

BROADCAST_ROWS = 1_000_000


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The corpus table below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder and read on from there.

    Later steps then start from files that every executor can reach, so a lost executor
    costs one task and not the steps before.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it has at most ``rows`` rows.

    Beyond that, the join shuffles both sides; the result is the same.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def minus_rows(docs: DataFrame, dropped: DataFrame, key: str, text: str) -> DataFrame:
    """Rows of ``docs`` whose hash of key and text is not among the ``row_key`` of a stored table."""
    own = F.xxhash64(docs[key], docs[text])
    return docs.join(small_side(dropped), own == dropped["row_key"], "left_anti")


def bounded_sample(df: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``; all rows if there are fewer.

    The counts cover the whole table and read no other column than the label.
    """
    counts = {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    rate = F.lit(0.0)
    for value, n in counts.items():
        rate = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(rate)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < rate * 1_000_000)


def remainder_of(key: Column, parts: int) -> Column:
    """crc32 of the key's text form, modulo ``parts``: a stable split into folds."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(parts))


def in_blocks(texts: list, size: int = 1 << 21) -> Iterator[slice]:
    """Consecutive slices of a batch with at most ``size`` characters each, or one text."""
    start = total = 0
    for i, t in enumerate(texts):
        n = len(t or "")
        if i > start and total + n > size:
            yield slice(start, i)
            start, total = i, 0
        total += n
    if len(texts) > start:
        yield slice(start, len(texts))
