"""Ranked search against scoring every document, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from shelfprice.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [a + b for a in ("ka", "Lo", "mi", "ß", "É", "7") for b in ("na", "ro", "VEL", "x")]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranking(counted, query, k=10):
    """Scores of all documents for a query, by the definition, given how often each document has each term."""
    count, total = sum(bool(tf) for _, tf in counted), sum(tf.total() for _, tf in counted)
    df = Counter(t for _, tf in counted for t in tf)
    found = []
    for key, tf in counted:
        m = 100 - 75 + (75 * tf.total() * count) // max(1, total)
        score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (1_000_000_000 * tf[t] // (1000 * tf[t] + 8 * m))
                    for t in terms(query))
        if score > 0:
            found.append((-score, key is None, key))
    return [(key, -s) for s, _, key in sorted(found)[:k]]


def texts(rng, many, longest):
    return [" ".join(rng.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))], k=rng.randint(0, longest))) for _ in range(many)]


def test_best_documents_against_all_scores(spark, monkeypatch):
    rng = random.Random(8)
    copies = texts(rng, 1, 30) * 60
    docs = [*enumerate(texts(rng, 150, 40) + copies), (2**60 + 1, "kana Loro rare"), (2**60, "kana Loro rare"), (None, "kana Loro rare"),
            (5, "again lone"), (5, "again lone"), (900, None), (901, ""), (902, " .,- "), (903, "word-a_b\x00c Öl " * 3000)]
    items = [*enumerate(texts(rng, 25, 12)), (90, "rare kana rare"), (91, "Again"), (92, None), (93, "nowhere"), (94, "öl Öl A")]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as key", "2 as n", "3 as rank")
    asked = spark.createDataFrame([*items, items[3]], "item_id long, text string").selectExpr("*", "4 as query")
    counted = [(key, Counter(terms(t))) for key, t in docs]
    for small, entries, size in ((4, 300, 4_000_000), (1, 10**6, 500)):
        monkeypatch.setattr(lexical, "SMALL_BRANCH", small)
        monkeypatch.setattr(lexical, "TREE_ENTRIES", entries)
        monkeypatch.setattr(lexical, "QUERY_BYTES", size)
        found = {}
        for r in sorted(lexical.best_documents(table.repartition(3), asked).collect(), key=lambda r: (r.item_id, r.rank)):
            found.setdefault(r.item_id, []).append((r.doc_id, r.score))
            assert r.rank == len(found[r.item_id])
        assert found == {i: want for i, t in items if (want := ranking(counted, t))}
    assert lexical.best_documents(table.where("false"), asked).count() == 0 == lexical.best_documents(table, asked.where("false")).count()


def test_few_branches_are_visited(monkeypatch):
    """A query for rare terms looks at a small part of a large tree."""
    rng = np.random.default_rng(3)
    vectors = [np.unique(2999 - rng.zipf(1.3, 20) % 3000) for _ in range(5000)]
    ends = np.append(0, np.cumsum([len(v) for v in vectors]))
    tree = lexical.DocumentTree(ends, np.concatenate(vectors), np.ones(ends[-1], np.int64), np.full(5000, 100))
    assert len(tree.branches) > 1000
    seen, plain = [], lexical.score
    monkeypatch.setattr(lexical, "score", lambda branch, *a: seen.append(len(branch.below)) or plain(branch, *a))
    query = vectors[17][:6]
    best = tree.search(query, 3000 - query, list(range(5000)), [], 1)
    scores = [-sum(int(3000 - t) * (10**9 // 1800) for t in query if t in v) for v in vectors]
    assert best == sorted((s, False, i) for i, s in enumerate(scores) if s)[:1]
    assert len(seen) < len(tree.branches) / 10
