"""Document fingerprints: bottom-k sketches of word n-grams.

A fingerprint holds the k smallest hashes of a text's n-grams. Fingerprints of parts merge
into that of the whole, and two of them estimate resemblance, containment and the number of
distinct n-grams. All of it is SQL over arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from pyspark.ml.feature import Bucketizer

from shelfprice.llm.words import gram_hashes, let, word_hashes

K = 128
# 48-bit values keep fingerprints short; two n-grams of one text rarely share one.
_BITS = 48
# Bytes of text that one range of neighbouring rows holds, in tables beyond 200 ranges.
RANGE_BYTES = 1 << 26


def fingerprint(text: Column, size: int = 5, k: int = K) -> Column:
    """The k smallest distinct n-gram hashes of a text, ascending; empty for null or no words."""
    def of(hashes: Column) -> Column:
        grams = F.transform(gram_hashes(hashes, tuple(range(size))), lambda h: F.shiftrightunsigned(h, 64 - _BITS))
        return F.slice(F.sort_array(F.array_distinct(grams)), 1, k)

    return let(word_hashes(text), of)


def merged(a: Column, b: Column, k: int = K) -> Column:
    """Fingerprint of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_by(prints: DataFrame, by: str, column: str = "fingerprint", k: int = K) -> DataFrame:
    """One fingerprint for each value of ``by``; never holds more than k hashes of a group."""
    each = prints.select(F.col(by), F.explode(column).alias("_hash")).distinct()
    rank = F.row_number().over(Window.partitionBy(by).orderBy("_hash"))
    return each.withColumn("_rank", rank).where(F.col("_rank") <= k).groupBy(by) \
        .agg(F.sort_array(F.collect_list("_hash")).alias(column))


def distinct_ngrams(a: Column, k: int = K) -> Column:
    """Estimated number of distinct n-grams; exact below k."""
    spread = F.lit(float((k - 1) * 2**_BITS)) / F.get(a, F.lit(k - 1))
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(spread)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity, 0 to 1; two empty fingerprints are alike."""
    return let(merged(a, b, k), lambda both: F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both)))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's n-grams that b has, 0 to 1; an empty a is contained."""
    union = distinct_ngrams(merged(a, b, k), k)
    share = resemblance(a, b, k) * union / distinct_ngrams(a, k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(share, F.lit(1.0)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string of twelve hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), _BITS // 4, "0")), "")


def with_next(docs: DataFrame, key: str, columns: list[str], parts: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the value in the next row by descending key; the first row follows the last.

    Rows are dealt by ranges of the key, and each range also gets the first row of the range
    that follows, so no step sees all rows at once. Null keys come last; rows with equal keys
    are ordered by the hash of their columns. ``key`` must be numeric. The number of ranges
    follows the size of the texts among the columns, unless ``parts`` sets it.
    """
    if parts is None:
        texts = [F.octet_length(c) for c in columns if docs.schema[c].dataType.typeName() == "string"]
        size = sum((F.coalesce(n, F.lit(0)) for n in texts), F.lit(0)).cast("long")
        parts = max(200, (docs.agg(F.sum(size)).first()[0] or 0) // RANGE_BYTES)
    # Distinct large keys may share a position; it only deals rows to ranges.
    position = F.coalesce(-F.col(key).cast("double"), F.lit(float("inf")))
    placed = docs.withColumn("_at", position)
    quantiles = F.percentile_approx("_at", [i / parts for i in range(1, parts)] or [0.5], 10 * parts)
    edges = sorted(set(placed.where(F.col(key).isNotNull()).agg(quantiles).first()[0] or []))
    split = Bucketizer(splits=[-float("inf"), *edges, float("inf")], inputCol="_at", outputCol="_part")
    placed = split.transform(placed) if edges else placed.withColumn("_part", F.lit(0.0))
    heads = sorted(tuple(r) for r in placed.select("_part", "_at").groupBy("_part").agg(F.min("_at")).collect())
    # At most one row for each range: where its first rows serve as guests.
    hosts = docs.sparkSession.createDataFrame(
        [(at, heads[i - 1][0], i == 0) for i, (_, at) in enumerate(heads)], "_at double, _host double, _wraps boolean")
    here = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"), F.lit(False).alias("wraps"))
    there = F.struct(F.col("_host").alias("part"), F.lit(True).alias("guest"), F.col("_wraps").alias("wraps"))
    both = F.when(F.col("_host").isNull(), F.array(here)).otherwise(F.array(here, there))
    spread = placed.join(F.broadcast(hosts), "_at", "left").withColumn("_seat", F.explode(both))
    order = Window.partitionBy("_seat.part").orderBy("_seat.wraps", F.desc_nulls_last(key), "_seat.guest", F.xxhash64(*columns))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return spread.withColumns(following).where(~F.col("_seat.guest")).select(*docs.columns, *following)
