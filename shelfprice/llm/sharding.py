"""Contiguous shards of nearly equal size.

Rows are put in one global order by the hash of their text, so copies lie side by side and
the content of each shard is mixed. Sizes are summed within each partition; partition
totals, which are few, turn these into positions on one line, and the line is cut at equal
distances.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.llm.common import stored


def running_totals(rows: DataFrame, order: list[str], size: str, parts: int | None = None) -> DataFrame:
    """Add ``start``, the sum of ``size`` over all rows before, and ``number``, the count of rows before.

    The input is stored range by range, so that positions stay the same if work is repeated.
    """
    ranged = rows.repartitionByRange(parts, *order) if parts else rows.repartitionByRange(*order)
    ranged = stored(ranged.withColumn("_part", F.spark_partition_id()))
    totals = ranged.groupBy("_part").agg(F.sum(size).alias("_size"), F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_size0"),
                            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows0"))
    inside = Window.partitionBy("_part").orderBy(*order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    # One row for each partition, so the broadcast is small at any input size.
    return ranged.withColumns({"_sum": F.sum(size).over(upto), "_no": F.row_number().over(inside)}) \
        .join(F.broadcast(offsets), "_part") \
        .select(*rows.columns, (F.col("_size0") + F.col("_sum") - F.col(size)).alias("start"),
                (F.col("_rows0") + F.col("_no") - 1).alias("number"))


def _place_groups(groups: list[tuple[int, int]], shards: int, target: float) -> tuple[dict[int, int], list[int]]:
    """A shard for each (hash, size) that fits, largest first into the emptiest, and how full the shards are then."""
    homes, filled = {}, [0] * shards
    for text_hash, size in sorted(groups, key=lambda g: (-g[1], g[0])):
        home = filled.index(min(filled))
        if filled[home] + size <= target:
            homes[text_hash] = home
            filled[home] += size
    return homes, filled


def shard_documents(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text",
                    small: float = 0.05) -> DataFrame:
    """Assign each row to a shard: key, size, text_crc32, shard and slot.

    ``size`` is the text's length in UTF-8 bytes plus one; a null text has size one. Shards
    are numbered from 0 and nearly equal in size; slots count from 0 in each. Equal texts
    stay together: groups above the share ``small`` of a shard are dealt out first, and the
    rest fills the shards up, cut between groups. A shard's size is off by at most that
    share, and by one row at each end. Only a group that no shard has room for is cut like
    other rows. An empty table gives no rows.
    """
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(raw) + 1).cast("long").alias("size"),
                       F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("text_hash"))
    rows = stored(rows.withColumn("tie", F.xxhash64("key")))
    total = rows.agg(F.sum("size")).first()[0] or 0
    target = total / shards
    # At most shards / small groups are that large.
    large = rows.groupBy("text_hash").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")) \
        .where((F.col("size") > small * target) & (F.col("n") > 1)).select("text_hash", "size").collect()
    homes, filled = _place_groups([tuple(g) for g in large], shards, target)
    table = docs.sparkSession.createDataFrame(list(homes.items()), "text_hash long, home int")
    split = rows.join(F.broadcast(table), "text_hash", "left")

    line = stored(running_totals(split.where("home is null").drop("home"), ["text_hash", "tie", "key"], "size"))
    targets = [round(t) for t in accumulate(target - f for f in filled)][:-1]
    # A cut falls into one row, so at most as many groups as cuts need a closer look.
    crossed = line.where(F.lit(False)) if not targets else line.where(
        F.exists(F.array(*map(F.lit, targets)), lambda t: (F.col("start") <= t) & (t < F.col("start") + F.col("size"))))
    groups = line.join(F.broadcast(crossed.select("text_hash").distinct()), "text_hash", "left_semi") \
        .groupBy("text_hash").agg(F.min("start").alias("a"), F.max(F.col("start") + F.col("size")).alias("b")).collect()
    cuts = []
    for t in targets:
        edges = [(g.a, g.b) for g in groups if g.a <= t < g.b and g.b - g.a <= small * target]
        cuts.append(min(edges[0], key=lambda e: abs(e - t)) if edges else t)
    shard = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c <= F.col("start"))) if cuts else F.lit(0)
    placed = line.withColumn("shard", shard.cast("int"))
    if homes:
        # Large groups come after the other rows of their shard.
        whole = running_totals(split.where("home is not null"), ["home", "text_hash", "tie", "key"], "size")
        behind = placed.agg(F.count(F.lit(1))).first()[0]
        placed = placed.withColumn("late", F.lit(0)).unionByName(
            whole.withColumn("number", F.col("number") + behind).withColumn("late", F.lit(1)).withColumnRenamed("home", "shard"))
    else:
        placed = placed.withColumn("late", F.lit(0))
    placed = stored(placed)
    # Two rows for each shard at most: where its numbers begin, and how many other rows come before its large groups.
    first = placed.groupBy("shard", "late").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    ahead = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("late").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return placed.join(F.broadcast(first.withColumn("ahead", ahead)), ["shard", "late"]).select(
        F.col("key").alias(key), "size", "text_crc32", "shard", (F.col("number") - F.col("first") + F.col("ahead")).alias("slot"))
