"""Word n-gram hashes as SQL expressions, for operations that stay inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to a value that is computed once, however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_hashes(text: Column) -> Column:
    """Hashes of the lower-cased runs of letters and digits of a text; empty for null."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def gram_hashes(hashes: Column, offsets: tuple[int, ...], *salt: Column) -> Column:
    """One hash for each position of an array of word hashes, over the words at ``offsets`` from it.

    Positions run as long as the last offset lies inside the array; a shorter array gives
    one hash of the words it has, and an empty one gives none.
    """
    last = F.greatest(F.size(hashes) - 1 - offsets[-1], F.lit(0))
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in offsets], *salt))
    return F.when(F.size(hashes) > 0, grams).otherwise(F.array().cast("array<bigint>"))
