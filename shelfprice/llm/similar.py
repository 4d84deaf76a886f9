"""Similarity join on word n-grams with Bayesian pruning.

Texts with a Jaccard similarity of at least the threshold are linked. Equal texts count as
one. MinHash values, taken in bands, bring possibly similar texts into one neighbourhood;
a neighbourhood is a connected component of "shares a band", so it needs no list of pairs.
Inside, pairs are compared a few MinHash values at a time, and a pair is dropped as soon as
the posterior probability that it reaches the threshold falls below a tolerance. What
remains is verified on the full sets of n-grams. Large neighbourhoods are cut into blocks,
and each pair of blocks is a task of bounded size that returns counts, not pairs.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.common import in_blocks, minus_rows, small_side, stored
from shelfprice.llm.text import mix, shingles, word_hashes
from shelfprice.operators.clusters import connected_components

BANDS, ROWS = 30, 6
STEP = 30
_FACTORS = (np.random.default_rng(11).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_BLOCK_TEXTS, _BLOCK_SHINGLES = 1000, 1_000_000


def minhashes(grams: np.ndarray) -> np.ndarray:
    """One minimum for each of the hash functions over a set of n-gram hashes."""
    out = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    low = (grams >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(low), 4096):
        np.minimum(out, (_FACTORS[:, None] * low[None, at:at + 4096]).min(axis=1), out=out)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    rows = signature.reshape(BANDS, ROWS).astype(np.uint64)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, k])
    return key.view(np.int64)


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For n compared MinHash values, the fewest matches that keep a pair.

    With a uniform prior, the posterior probability of a similarity of at least t after m
    matches among n equals that of at most m successes in n + 1 trials of probability t.
    """
    out = np.zeros(BANDS * ROWS + 1, int)
    for n in range(1, len(out)):
        total, m = 0.0, 0
        while (total := total + comb(n + 1, m) * threshold**m * (1 - threshold)**(n + 1 - m)) < tolerance:
            m += 1
        out[n] = m
    return out


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray], threshold: float, least: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of n-gram sets, one from each list, that reach the threshold."""
    a, b = np.stack([minhashes(g) for g in left]), np.stack([minhashes(g) for g in right])
    same = np.zeros((len(a), len(b)), np.int16)
    for k in range(STEP):
        same += a[:, k, None] == b[None, :, k]
    i, j = np.nonzero(same >= least[STEP])
    matches = same[i, j].astype(int)
    for n in range(STEP, BANDS * ROWS, STEP):
        for k in range(n, n + STEP):
            matches += a[i, k] == b[j, k]
        keep = matches >= least[n + STEP]
        i, j, matches = i[keep], j[keep], matches[keep]
    names, ids = np.unique(np.concatenate(right), return_inverse=True)
    sizes = np.array([len(g) for g in right])
    ends = np.cumsum(sizes)
    marked, good = np.zeros(len(names), bool), np.zeros(len(i), bool)
    for row in np.unique(i):
        where = slice(*np.searchsorted(i, [row, row + 1]))
        own = np.searchsorted(names, left[row])
        own = own[(own < len(names)) & (names[np.minimum(own, len(names) - 1)] == left[row])]
        marked[own] = True
        others = j[where]
        shared = np.array([np.count_nonzero(marked[ids[ends[o] - sizes[o]:ends[o]]]) for o in others])
        marked[own] = False
        good[where] = shared >= threshold * (len(left[row]) + sizes[others] - shared) - 1e-9
    return i[good], j[good]


def _components(n: int, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Smallest position connected to each of n positions."""
    label = np.arange(n)
    while True:
        before = label.copy()
        np.minimum.at(label, pairs[0], label[pairs[1]])
        np.minimum.at(label, pairs[1], label[pairs[0]])
        label = label[label]
        if (label == before).all():
            return label


def _classes(docs: DataFrame, key: str, text: str, size: int, threshold: float, tolerance: float) -> DataFrame:
    """One row per input row: row_key, key, class_id, links, copies, and whether the row stands for its class."""
    kind = docs.schema[key].dataType.simpleString()

    def sketch(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_blocks(texts):
                words, first = word_hashes(texts[part])
                grams = [shingles(words[a:b], size) for a, b in zip(first[:-1], first[1:])]
                yield pd.DataFrame({"key": batch["key"].iloc[part], "same": batch["same"].iloc[part],
                                    "row_key": batch["row_key"].iloc[part],
                                    "grams": [len(g) for g in grams],
                                    "bands": [band_keys(minhashes(g)) if len(g) else [] for g in grams]})

    named = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("same"),
                        F.xxhash64(F.col(key), F.col(text)).alias("row_key"), F.col(text).alias("text"))
    rows = stored(named.mapInPandas(sketch, f"key {kind}, same long, row_key long, grams long, bands array<long>"))

    bands = rows.select("same", F.explode("bands").alias("band"))
    heads = bands.groupBy("band").agg(F.min("same").alias("head"), F.max("same").alias("last")).where("head < last")
    near = bands.join(heads, "band").where("same <> head").select(F.col("same").alias("src"), F.col("head").alias("dst"))
    areas = connected_components(near.distinct()).select(F.col("node").alias("same"), F.col("label").alias("area"))

    first = rows.where("grams > 0").groupBy("same").agg(F.min("row_key").alias("row_key"), F.max("grams").alias("grams"))
    members = stored(areas.join(first, "same"))
    blocks = members.groupBy("area").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / _BLOCK_TEXTS), F.ceil(F.sum("grams") / _BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = stored(members.join(blocks, "area").withColumn(
        "block", F.pmod(F.xxhash64("same", F.lit("block")), F.col("blocks")).cast("int")))

    def expand(batches):
        for batch in batches:
            texts = batch["text"].tolist()
            for part in in_blocks(texts):
                words, at = word_hashes(texts[part])
                yield batch.iloc[part].drop(columns="text").assign(
                    grams=[shingles(words[a:b], size).tobytes() for a, b in zip(at[:-1], at[1:])])

    sets = named.join(small_side(members.select("same", "row_key", "area", "block", "blocks")), ["same", "row_key"]) \
        .select("same", "area", "block", "blocks", "text") \
        .mapInPandas(expand, "same long, area long, block int, blocks int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    cells = sets.withColumn("_other", other).select(
        "same", "area", "block", "grams", F.least("block", "_other").alias("a"), F.greatest("block", "_other").alias("b"))
    least = least_matches(threshold, tolerance)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("same").sort_values("same", ignore_index=True)
        grams = [np.frombuffer(g, np.uint64) for g in cell["grams"]]
        left = np.flatnonzero(cell["block"] == cell["a"])
        right = np.flatnonzero(cell["block"] == cell["b"])
        if not len(left) or not len(right):
            return pd.DataFrame({"same": [], "root": [], "links": []})
        i, j = linked_pairs([grams[k] for k in left], [grams[k] for k in right], threshold, least)
        i, j = left[i], right[j]
        once = i < j if cell["a"].iloc[0] == cell["b"].iloc[0] else i >= 0
        i, j = i[once], j[once]
        links = np.bincount(np.concatenate([i, j]), minlength=len(cell))
        root = cell["same"].to_numpy()[_components(len(cell), (i, j))]
        return pd.DataFrame({"same": cell["same"], "root": root, "links": links})[links > 0]

    found = stored(cells.groupBy("area", "a", "b").applyInPandas(compare, "same long, root long, links long"))
    groups = connected_components(found.where("same <> root").select(F.col("same").alias("src"), F.col("root").alias("dst")))
    links = found.groupBy("same").agg(F.sum("links").alias("links")) \
        .join(groups.select(F.col("node").alias("same"), F.col("label").alias("class")), "same", "left")

    texts = rows.where("grams > 0").groupBy("same").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("copies")) \
        .join(small_side(stored(links)), "same", "left").withColumn("class", F.coalesce("class", "same"))
    texts = stored(texts)
    first = texts.groupBy("class").agg(F.min(F.struct("least", "same")).alias("first"))
    classes = texts.join(first, "class").select("same", "first", "links", "copies")
    alone = F.col("grams") == 0
    return rows.select("row_key", "key", "same", "grams").join(classes, "same", "left").select(
        "row_key", "key", F.when(alone, F.col("key")).otherwise(F.col("first.least")).alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("links"), F.when(alone, F.lit(1)).otherwise(F.col("copies")).alias("copies"),
        (alone | (F.col("key").eqNullSafe(F.col("first.least")) & (F.col("same") == F.col("first.same")))).alias("stands"))


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                      threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row per input row: key, class_id, links and copies.

    ``class_id`` is the smallest key among all texts reachable over links or equality,
    ``links`` the number of different texts at or above the threshold, and ``copies`` the
    number of rows with this very text. A null text or one without words is similar to
    nothing: it is its own class, without links. A text of fewer than ``size`` words is one
    n-gram. Repeated rows count as copies.
    """
    return _classes(docs, key, text, size, threshold, tolerance).select(F.col("key").alias(key), "class_id", "links", "copies")


def one_per_class(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5,
                  threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """One row of each class, with all its columns: the one with the smallest key, null before all others.

    Texts without words are all kept. Of rows that repeat both key and text, one stays.
    """
    found = _classes(docs, key, text, size, threshold, tolerance)
    kept = minus_rows(docs, stored(found.where(~F.col("stands")).select("row_key").distinct()), key, text)
    return kept.dropDuplicates([key, text])
