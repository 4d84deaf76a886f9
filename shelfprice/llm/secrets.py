"""Secret scanning with a random forest that removes false positives.

A scan for long tokens, and for whatever follows a word such as "password", finds keys and
passwords, but also checksums, identifiers, paths and plain words. Each candidate is described by its length, the transitions between its
characters, how much of it consists of words the text itself uses, whether it is part of a
path, and the words beside it. A forest trained on labelled findings tells them apart.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CANDIDATE = re.compile(r"(?<![A-Za-z0-9_+/=.-])[A-Za-z0-9_+/=.-]{12,}+")
_PIECE = re.compile(r"[^\W\d_]{3,}")
_NEAR = 40
# Words beside a candidate that speak for a secret, and for something public.
_SECRET = ("token", "secret", "password", "passwd", "pwd", "key", "apikey", "credential", "auth", "bearer", "private")
_PUBLIC = ("commit", "checksum", "digest", "hash", "revision", "example", "sample", "test", "uuid", "version", "build")
# What a secret word names, of any length and with any symbols: "pwd: x", "password is x", "the key x".
_NAMED = re.compile(rf"(?i:{'|'.join(_SECRET)})(?i:s?)(?![A-Za-z])[\"'`]?\s{{0,3}}(?:[:=]=?>?|(?i:is|was)\s)?\s{{0,3}}[\"'`]?"
                    r"([^\s\"'`,;:=()<>{}\[\]][^\s\"'`,;()<>{}\[\]]*)")
FEATURES = ("length", "case_changes", "digit_changes", "symbols", "entropy", "hex", "digits", "dictionary", "slashes", "in_path",
            "quoted", "assigned", "secret_word_before", "public_word_before", "public_word_after")


def describe(text: str, start: int, end: int, words: set[str]) -> list[float]:
    """The numbers named in FEATURES for one candidate; ``words`` are those of the text."""
    token, steps = text[start:end], max(1, end - start - 1)
    before, after = text[max(0, start - _NEAR):start].lower(), text[end:end + _NEAR].lower()
    beside, behind = _PIECE.findall(before)[-3:], _PIECE.findall(after)[:2]
    pairs = list(zip(token, token[1:]))
    covered = sum(len(p) for p in _PIECE.findall(token) if p.lower() in words)
    counts = Counter(token)
    return [float(x) for x in (
        len(token),
        sum(a.isalpha() and b.isalpha() and a.isupper() != b.isupper() for a, b in pairs) / steps,
        sum(a.isdigit() != b.isdigit() for a, b in pairs) / steps,
        sum(not c.isalnum() for c in token) / len(token),
        -sum(n / len(token) * math.log2(n / len(token)) for n in counts.values()),
        all(c in "0123456789abcdefABCDEF" for c in counts),
        sum(c.isdigit() for c in token) / len(token),
        covered / len(token),
        token.count("/") / len(token),
        before.endswith(("/", "\\", ":", "://", "@")) or "." in token.strip("."),
        before.endswith(('"', "'", "`")),
        before.rstrip(" \"'`").endswith(("=", ":")),
        any(w in _SECRET for w in beside),
        any(w in _PUBLIC for w in beside),
        any(w in _PUBLIC for w in behind),
    )]


def candidates(text: str) -> list[tuple[int, int, list[float]]]:
    """(start, end, features) of every token that might be a secret.

    These are tokens of twelve characters or more with a digit, and all that a secret word names.
    """
    spans = [m.span() for m in _CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0])]
    named = [m.span(1) for m in _NAMED.finditer(text)]
    # Of two that overlap, the one that begins first stays, or the longer one.
    spans, both = [], sorted({*spans, *named}, key=lambda s: (s[0], -s[1]))
    for span in both:
        if not spans or span[0] >= spans[-1][1]:
            spans.append(span)
    if not spans:
        return []
    words = Counter(w.lower() for w in _PIECE.findall(text))
    for a, b in spans:
        words.subtract(w.lower() for w in _PIECE.findall(text[a:b]))
    known = {w for w, n in words.items() if n > 0}
    return [(a, b, describe(text, a, b, known)) for a, b in spans]


def scan(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each candidate in the whole text of each row: key, start, end, features. Null texts have none."""
    kind = docs.schema[key].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(k, *c) for k, t in zip(batch["key"], batch["text"]) if t for c in candidates(t)]
            yield pd.DataFrame(rows, columns=["key", "start", "end", "features"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .mapInPandas(find, f"key {kind}, start long, end long, features array<double>").withColumnRenamed("key", key)


def fit_findings(labelled: DataFrame, trees: int = 40, depth: int = 8) -> RandomForestClassificationModel:
    """Train the forest on labelled findings: columns text and label (1: a secret, 0: a false positive).

    Each text is the surroundings of one finding; all candidates in it share its label.
    Both labels must occur.
    """
    rows = scan(labelled.where("label is not null"), "label").select(
        F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=5).fit(rows)


def secrets(docs: DataFrame, model: RandomForestClassificationModel, key: str = "doc_id", text: str = "text",
            threshold: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets: key, start, end (characters, end exclusive) and score."""
    scored = model.transform(scan(docs, key, text).withColumn("features", array_to_vector("features")))
    return scored.select(key, "start", "end", vector_to_array("probability")[1].alias("score")).where(F.col("score") >= threshold)
