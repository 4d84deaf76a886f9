"""Text quality by logistic regression on hashed word n-grams.

Tokens are words and runs of punctuation. Single tokens are hashed as they are; pairs and
triples are hashed by the form of their tokens (case, digits, the punctuation itself, or a
repeat of the token before), because forms recur across texts where words do not. Weights
are learned by follow-the-regularised-leader updates, and a score is a sparse dot product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.common import bounded_sample, in_blocks
from shelfprice.llm.text import mix, tokenize

BUCKETS = 1 << 18
_KINDS = np.array([1 if b >= 128 or chr(b).isalnum() else 0 if b <= 32 or b == 127 else 2 for b in range(256)], np.uint8)
_LOWER, _UPPER, _DIGIT, _REPEAT = (np.uint64(x) for x in (1, 2, 3, 4))


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams of a list of texts, which text each belongs to, and each text's token count."""
    tokens = tokenize(texts, _KINDS)
    count = np.diff(tokens.first)
    of = np.repeat(np.arange(len(texts)), count)
    upper = (tokens.opening >= 65) & (tokens.opening <= 90)
    form = np.where(upper, _UPPER, _LOWER)
    form = np.where(upper & (tokens.closing >= 65) & (tokens.closing <= 90), _UPPER + _DIGIT + _REPEAT, form)
    form = np.where((tokens.opening >= 48) & (tokens.opening <= 57), _DIGIT, form)
    form = np.where(_KINDS[tokens.opening] == 2, tokens.hashes, form)
    form[1:][tokens.hashes[1:] == tokens.hashes[:-1]] = _REPEAT
    grams, owner = [tokens.hashes], [of]
    for n in (2, 3):
        gram = np.full(max(0, len(form) - n + 1), n, np.uint64)
        for k in range(n):
            gram = gram * np.uint64(1_000_003) + form[k:len(form) - n + 1 + k]
        whole = of[:len(gram)] == of[n - 1:]
        grams.append(mix(gram)[whole])
        owner.append(of[:len(gram)][whole])
    return (np.concatenate(grams) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owner), count


@dataclass
class FtrlRegression:
    """Logistic regression with per-coordinate follow-the-regularised-leader updates."""

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.02
    l2: float = 0.1

    def __post_init__(self):
        self.z, self.n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2))

    def learn(self, at: np.ndarray, x: np.ndarray, label: int) -> None:
        w = self.weights(at)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
        self.z[at] += g - (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / self.alpha * w
        self.n[at] += g * g


def _rows(texts: list[str | None]):
    """Sparse vector of each text: distinct buckets with damped, length-one counts, and a constant."""
    buckets, owner, _ = features(texts)
    key, times = np.unique(owner * BUCKETS + buckets, return_counts=True)
    ends = np.searchsorted(key, np.arange(len(texts) + 1) * BUCKETS)
    for a, b in zip(ends[:-1], ends[1:]):
        x = np.log1p(times[a:b])
        yield np.append(key[a:b] % BUCKETS, BUCKETS), np.append(x / max(np.linalg.norm(x), 1e-12), 1.0)


@dataclass
class QualityModel:
    """Learned weights; the last one is the constant's."""

    weights: np.ndarray

    def score(self, texts: pd.Series) -> pd.Series:
        """Probability of label 1 for each text; a text without tokens gets the constant's alone."""
        texts, out = texts.tolist(), []
        for part in in_blocks(texts):
            buckets, owner, _ = features(texts[part])
            n = part.stop - part.start
            key, times = np.unique(owner * BUCKETS + buckets, return_counts=True)
            x, of = np.log1p(times), key // BUCKETS
            dot = np.bincount(of, x * self.weights[key % BUCKETS], n) / np.sqrt(np.maximum(np.bincount(of, x * x, n), 1e-12))
            out.append(1 / (1 + np.exp(-np.clip(dot + self.weights[-1], -35, 35))))
        return pd.Series(np.concatenate(out) if out else np.zeros(0))


def fit_quality(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id",
                label: str = "quality", per_label: int = 4000, shards: int = 4, passes: int = 4) -> QualityModel:
    """Learn from a bounded sample of labelled texts.

    ``per_label`` bounds the sample of each label. The sample is cut into ``shards`` that
    learn side by side; their weights are averaged. Rows with a null label teach nothing.
    Without any labelled text every score is 0.5.
    """
    chosen = bounded_sample(labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y")), "k", "y", per_label)
    rows = documents.select(F.col(key).alias("k"), F.col(text).alias("t")).join(F.broadcast(chosen), "k")
    shard = F.pmod(F.xxhash64("k"), F.lit(shards)).alias("shard")

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("k")
        texts, model = group["t"].tolist(), FtrlRegression()
        vectors = [row for part in in_blocks(texts) for row in _rows(texts[part])]
        examples = list(zip(vectors, group["y"]))
        order = np.random.default_rng(7)
        for _ in range(passes):
            for i in order.permutation(len(examples)):
                (at, x), y = examples[i]
                model.learn(at, x, y)
        w = model.weights()
        kept = np.append(np.flatnonzero(w[:-1]), BUCKETS)
        return pd.DataFrame({"bucket": kept, "weight": w[kept]})

    learned = rows.select("k", "t", "y", shard).groupBy("shard").applyInPandas(learn, "bucket long, weight double") \
        .groupBy("bucket").agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("n")).toPandas()
    weights = np.zeros(BUCKETS + 1)
    if len(learned):
        weights[learned["bucket"]] = learned["weight"] / learned["n"].max()
    return QualityModel(weights)


def quality_of(model: QualityModel, text: Column) -> Column:
    """Score between 0 and 1 for a text column; null and empty texts get the score of no evidence."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.score(texts)

    return score(text)
