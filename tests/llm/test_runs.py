"""Periodic runs against a plain search over all periods."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfprice.llm import runs


def plain_runs(words, least):
    """Every maximal stretch by its smallest period, from comparing words q apart for each q."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - q + 1):
            same = i < len(words) - q and words[i] == words[i + q]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + q >= max(least, 2 * q):
                    found.setdefault((start, i - start + q), q)
                start = None
    return sorted((s, n, q) for (s, n), q in found.items())


def odd_texts():
    rng = random.Random(3)
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 70):
            part = rng.choices("abc", k=rng.randint(1, 9))
            words += part * rng.choice((1, 1, 2, 3, 6)) + part[:rng.randint(0, len(part))]
        yield " ".join(words)


def test_symbols_against_all_periods():
    rng = random.Random(1)
    for _ in range(500):
        word = rng.choices(range(1, rng.randint(2, 5)), k=rng.randint(1, 40))
        assert [tuple(r) for r in runs.runs_of(word, 6, 2).tolist()] == plain_runs(word, 2), word


def test_common_lengths_of_suffixes():
    word = random.Random(2).choices((1, 2), k=60)
    common = runs.CommonLength([*word, 0], 3)
    pairs = [(a, b) for a in range(60) for b in range(60) if a != b]
    want = [next((k for k in range(60) if max(a, b) + k == 60 or word[a + k] != word[b + k])) for a, b in pairs]
    assert common(*np.array(pairs).T).tolist() == want


def test_texts_against_all_periods(spark, monkeypatch):
    monkeypatch.setattr(runs, "TREE_WORDS", 100)
    texts = [*odd_texts(), *(" ".join(["same"] * n) for n in (11, 12, 30_000)), None, "", " \n\t ", "x" * 100_000, "Ab ab " * 9,
             " a b\x1c " * 12, "far " + " ".join(map(str, range(20))) + " off " + " ".join(map(str, range(20)))]
    for text, (found, kept) in zip(texts, runs.runs_of_texts([(t or "").encode() for t in texts], 12)):
        words = (text or "").encode().split()
        want = [(0, 30_000, 1)] if len(words) == 30_000 else plain_runs(words, 12)
        assert [tuple(r) for r in found.tolist()] == want, text
        gone = {i for s, n, q in want for i in range(s + q, s + n)}
        assert kept == b" ".join(w for i, w in enumerate(words) if i not in gone)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = table.select("*", runs.periodic_runs(F.col("text")).alias("found")).collect()
    assert [len(r.found.runs) for r in rows] == [len(f) for f, _ in runs.runs_of_texts([(t or "").encode() for t in texts], 12)]
    assert table.where("false").select(runs.periodic_runs(F.col("text"))).count() == 0
