"""Language identification by nearest centroid.

A text becomes a vector of hashed character n-grams: damped counts times inverse document
frequency, scaled to length one. Each language has several centroids, found by spherical
k-means, so that different kinds of text in one language do not blur into one average.
A text gets the language of the centroid with the largest cosine. It is rejected if that
cosine is below what nearly all texts of similar length reach on centroids learned without them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.common import bounded_sample

DIMENSIONS = 4096
# Below about this many letters a low cosine says little, so the limit of rejection falls towards 0.
SHORT = 60
UNKNOWN = "und"
_ASCII_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_LETTER = re.compile(r"[^\W\d_]")
_BLOCK = 1 << 20


def ngram_counts(text: str | None) -> np.ndarray:
    """Hashed counts of the two- and three-byte sequences of a text's letters, over the whole text."""
    counts = np.zeros(DIMENSIONS, np.float64)
    data = (" " + (text or "").lower() + " ").encode("utf-8", "replace").translate(_ASCII_LETTERS)
    for at in range(0, len(data) - 2, _BLOCK):
        a = np.frombuffer(data, np.uint8, min(_BLOCK + 2, len(data) - at), at).astype(np.uint32)
        two = a[:-2] << np.uint32(8) | a[1:-1]
        for grams in (two, two << np.uint32(8) | a[2:]):
            counts += np.bincount(grams * np.uint32(2654435761) >> np.uint32(20), minlength=DIMENSIONS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _size_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int)


@dataclass
class LanguageModel:
    """Centroids with their languages, n-gram weights, and the least cosine by size class."""

    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def label(self, texts: pd.Series) -> pd.DataFrame:
        """Columns lang, score (cosine, 0 to 1) and rejected for each text."""
        names, scores, rejected = [], [], []
        for start in range(0, len(texts), 256):
            part = texts.iloc[start:start + 256]
            counts = np.stack([ngram_counts(t) for t in part])
            cosine = self.vectors(counts) @ self.centroids.T
            best = cosine.argmax(axis=1)
            top = np.clip(cosine[np.arange(len(part)), best], 0, 1)
            size = counts.sum(axis=1)
            limit = self.least[np.minimum(_size_class(counts), len(self.least) - 1)] * size / (size + 2 * SHORT)
            for t, b, s, low in zip(part, best, top, limit):
                known = t is not None and _LETTER.search(t) is not None
                names.append(self.languages[b] if known else UNKNOWN)
                scores.append(float(s) if known else 0.0)
                rejected.append(not known or bool(s < low))
        return pd.DataFrame({"lang": names, "score": scores, "rejected": rejected})


def _cluster(rows: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means from spread-out starting rows."""
    centres = rows[:1]
    while len(centres) < min(clusters, len(rows)):
        centres = np.vstack([centres, rows[(rows @ centres.T).max(axis=1).argmin()]])
    for _ in range(steps):
        own = (rows @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([rows[own == k].mean(axis=0) if (own == k).any() else centres[k]
                                  for k in range(len(centres))]))
    return centres


def _least_cosines(rows: np.ndarray, names: np.ndarray, sizes: np.ndarray, clusters: int, share: float,
                   folds: int = 3, texts: int = 100) -> np.ndarray:
    """For each size class, the cosine that all but ``share`` of the texts of about this size reach.

    Each text meets centroids of its own language that were learned without it. At least
    ``texts`` texts speak for a size class, so that a single odd one does not decide.
    """
    reached = np.full(len(rows), np.nan)
    for name in set(names):
        own = np.flatnonzero(names == name)
        for fold in range(min(folds, len(own)) if len(own) > 1 else 0):
            held = np.arange(len(own)) % folds == fold
            reached[own[held]] = (rows[own[held]] @ _cluster(rows[own[~held]], clusters).T).max(axis=1)
    reached, sizes = reached[~np.isnan(reached)], sizes[~np.isnan(reached)]
    if not len(reached):
        return np.zeros(1)
    least = []
    for size in range(sizes.max() + 1):
        away = np.abs(sizes - size)
        near = away <= np.sort(away)[min(texts, len(away)) - 1]
        least.append(np.quantile(reached[near], share))
    return np.array(least)


def fit_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                  per_language: int = 300, clusters: int = 4, slack: float = 0.7) -> LanguageModel:
    """Learn centroids from a bounded sample of labelled texts.

    ``per_language`` bounds the sample; rows without a language or without letters teach
    nothing. n-grams are counted on the executors. The limit of rejection is ``slack`` times
    the cosine that 99% of the sample's texts of similar size reach when they are held out.
    If no row is labelled, the model knows no language: every text is ``und``, and only texts without letters are rejected.
    """
    rows = bounded_sample(labelled.select(F.col(key).alias("k"), F.col(lang).alias("lang"), F.col(text).alias("t")),
                          "k", "lang", per_language).where(F.col("t").rlike(r"\p{L}"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"k": b["k"].astype(str), "lang": b["lang"].astype(str),
                                "counts": [ngram_counts(t).astype(np.float32).tobytes() for t in b["t"]]})

    # As bytes, a sampled text takes 16 KB on its way to the driver.
    sample = rows.mapInPandas(count, "k string, lang string, counts binary").toPandas()
    if sample.empty:
        return LanguageModel([UNKNOWN], np.zeros((1, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(1))
    sample = sample.sort_values(["lang", "k"])
    counts = np.stack([np.frombuffer(c, np.float32) for c in sample.pop("counts")])
    weights = (np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    model = LanguageModel([], np.zeros((0, DIMENSIONS)), weights, np.zeros(1))
    rows_of, names = model.vectors(counts), sample["lang"].to_numpy()
    for name in sorted(set(names)):
        centres = _cluster(rows_of[names == name], clusters)
        model.languages += [name] * len(centres)
        model.centroids = np.vstack([model.centroids, centres])
    model.least = slack * _least_cosines(rows_of, names, _size_class(counts), clusters, 0.01)
    return model


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct column (lang, score, rejected) for a text column.

    A null text, or one without a letter, has lang ``und``, score 0 and is rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def label(texts: pd.Series) -> pd.DataFrame:
        return model.label(texts)

    return label(text)
