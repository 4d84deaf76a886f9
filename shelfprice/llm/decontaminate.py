"""Benchmark decontamination with spaced seeds.

A mask picks some words of a window and ignores the rest, so a passage still matches where
ignored words were replaced. Hashes of all masked windows of the corpus meet those of the
benchmark in a join. Each hit fixes how document and benchmark text lie against each other,
and that alignment is then compared word by word. All of it is SQL.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.common import minus_rows, small_side, stored
from shelfprice.llm.words import gram_hashes, let, word_hashes

# Word positions that count. Three replaced words among fifteen leave a window that matches one of the masks.
MASKS = ((0, 1, 6, 7, 8), (0, 1, 3, 7, 8))
# Passages of fewer words have masks of their own length.
SHORT = 13


def _seeds(hashes):
    """All masked window hashes of an array of word hashes, mask after mask."""
    return F.concat(*[gram_hashes(hashes, mask, F.lit(number)) for number, mask in enumerate(MASKS)])


def _seed_rows(words: DataFrame, *keep: str) -> DataFrame:
    """One row for each masked window: its hash, and the position of its first word."""
    windows = F.greatest(F.size("words") - MASKS[0][-1], F.lit(1))
    return words.where(F.size("words") > 0).select(*keep, windows.alias("_windows"), F.posexplode(_seeds(F.col("words")))) \
        .select(*keep, F.col("col").alias("seed"), (F.col("pos") % F.col("_windows")).alias("at"))


def _short_seed_rows(words: DataFrame, width: int, threshold: float, outside: bool, *keep: str) -> DataFrame:
    """Like ``_seed_rows``, for passages of ``width`` words; with ``outside``, they may reach over the text's ends.

    The words of a passage are dealt into two groups more than there may be replaced words.
    At least two groups are then intact, and each pair of groups is a mask.
    """
    replaced = width - ceil(threshold * width - 1e-9)
    masks = [[k for k in range(width) if k % (replaced + 2) in pair] for pair in combinations(range(replaced + 2), 2)]
    over = replaced if outside else 0
    last = F.size("words") - width + over
    hashes = lambda i: F.array(*[F.xxhash64(*[F.get("words", i + k) for k in mask], F.lit(width), F.lit(number))
                                 for number, mask in enumerate(masks)])
    places = F.transform(F.sequence(F.lit(-over), last), lambda i: F.struct(i.alias("at"), hashes(i).alias("seeds")))
    return words.where(last >= -over).select(*keep, F.explode(places).alias("place")) \
        .select(*keep, F.explode("place.seeds").alias("seed"), F.col("place.at").alias("at"))


def _leaks(docs: DataFrame, benchmark: DataFrame, key: str, text: str, item: str, item_text: str, window: int,
           threshold: float) -> DataFrame:
    """row_key, key, item, first_word, matched and similarity of each document's best match with each item."""
    items = stored(benchmark.select(F.col(item).alias("item"), word_hashes(F.col(item_text)).alias("words"))
                   .where(F.size("words") > 0).distinct())
    named = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("row_key"), F.col(text).alias("text"))
    words = named.select("row_key", word_hashes(F.col("text")).alias("words"))
    passage = F.least(F.size("words"), F.lit(window))
    item_seeds, seeds = _seed_rows(items.where(passage >= SHORT), "item"), _seed_rows(words, "row_key")
    for width, in items.select(passage).where(passage < SHORT).distinct().collect():
        item_seeds = item_seeds.unionByName(_short_seed_rows(items.where(passage == width), width, threshold, False, "item"))
        seeds = seeds.unionByName(_short_seed_rows(words, width, threshold, True, "row_key"))
    item_seeds = stored(item_seeds.withColumnRenamed("at", "item_at"))
    hits = seeds.join(small_side(item_seeds), "seed")
    lines = stored(hits.select("row_key", "item", (F.col("at") - F.col("item_at")).alias("first_word")).distinct())

    aligned = lines.join(small_side(items.withColumnRenamed("words", "item_words")), "item")
    spots = aligned.groupBy("row_key").agg(F.collect_list(F.struct("item", "first_word", "item_words")).alias("spots"))
    found = named.join(small_side(stored(spots)), "row_key").dropDuplicates(["row_key"]) \
        .select("key", "row_key", "spots", word_hashes(F.col("text")).alias("words"))

    def compare(spot):
        n = F.size(spot["item_words"])
        width = F.least(n, F.lit(window))
        same = F.transform(spot["item_words"], lambda w, i: F.when(
            spot["first_word"] + i >= 0, F.coalesce((F.get(F.col("words"), spot["first_word"] + i) == w).cast("int"), F.lit(0))).otherwise(0))
        total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)
        return let(same, lambda s: F.struct(
            (F.array_max(F.transform(F.sequence(F.lit(1), n - width + 1), lambda i: total(F.slice(s, i, width)))) / width)
            .alias("similarity"), total(s).alias("matched"), spot["item"].alias("item"), spot["first_word"].alias("first_word")))

    each = found.select("key", "row_key", F.explode(F.transform("spots", compare)).alias("m")).where(F.col("m.similarity") >= threshold)
    best = each.groupBy("row_key", "m.item").agg(F.first("key").alias("key"), F.max("m").alias("m"))
    return best.select("row_key", "key", "m.item", "m.first_word", "m.matched", "m.similarity")


def contaminated(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                 item: str = "item_id", item_text: str = "text", window: int = 15, threshold: float = 0.8) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    A passage counts if, among ``window`` consecutive words of the item (or all words of a
    shorter one), at least the share ``threshold`` stands at the same places in the document.
    Returns one row for each document and item: key, item, ``first_word`` (where the item's
    first word would lie in the document, from 0; negative if the item begins before it),
    ``matched`` words along the whole item, and ``similarity``, the best window's share.
    Null and empty texts match nothing. Repeated rows give one row.
    """
    return _leaks(docs, benchmark, key, text, item, item_text, window, threshold).select(
        F.col("key").alias(key), F.col("item").alias(item), "first_word", "matched", "similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text", window: int = 15, threshold: float = 0.8,
                  fewest: int = 5) -> DataFrame:
    """The rows that ``contaminated`` does not name, with all their columns.

    Benchmark items of fewer than ``fewest`` words drop nothing, since such phrases are
    common in clean texts. ``contaminated`` still tells where they occur.
    """
    telling = benchmark.where(F.size(word_hashes(F.col(item_text))) >= fewest)
    leaks = stored(_leaks(docs, telling, key, text, item, item_text, window, threshold).select("row_key").distinct())
    return minus_rows(docs, leaks, key, text)
