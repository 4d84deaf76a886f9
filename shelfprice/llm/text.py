"""Vectorised word hashing for Arrow batches of text.

A word is a run of ASCII letters and digits or of any characters outside ASCII, in lower
case. Hashing works on the bytes of many texts at once and in blocks of bounded size, so
a batch of short texts and one very long text cost the same per byte.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)], np.uint8)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES + 4096), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps)
    return have


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them can serve as a hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Tokens(NamedTuple):
    """Tokens of many texts in order; those of text i lie between ``first[i]`` and ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    opening: np.ndarray
    closing: np.ndarray


def tokenize(texts: Sequence[str | None], kinds: np.ndarray = WORD) -> Tokens:
    """Hash every token of every text, with its first and last byte. Null and empty texts have none.

    ``kinds`` gives each byte a kind: 0 separates tokens, and so does a change of kind.
    """
    parts = [(t or "").encode("utf-8", "replace") for t in texts]
    begins = np.concatenate(([0], np.cumsum([len(p) + 1 for p in parts]))).astype(np.int64)
    data = b" ".join(parts) + b" "
    found, at = [], 0
    while at < len(data):
        end = data.find(b" ", min(at + BLOCK_BYTES, len(data) - 1)) + 1
        block = np.frombuffer(data, np.uint8, end - at, at)
        kind = kinds[block]
        change = np.flatnonzero(np.diff(kind, prepend=0, append=0))
        starts, ends = change[:-1][kind[change[:-1]] > 0], change[1:][kind[change[:-1]] > 0] - 1
        if len(starts):
            value = (block.astype(np.uint64) + np.uint64(1)) * (kind > 0)
            sums = np.add.reduceat(value * _powers_of(_BASE, len(block))[:len(block)], starts)
            found.append((mix(sums * _powers_of(_INVERSE, len(block))[starts]), starts + at, block[starts], block[ends]))
        at = end
    if not found:
        none = np.zeros(0, np.uint8)
        return Tokens(np.zeros(0, np.uint64), np.zeros(len(parts) + 1, np.int64), none, none)
    hashes, where, opening, closing = map(np.concatenate, zip(*found))
    return Tokens(hashes, np.searchsorted(where, begins), opening, closing)


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every lower-cased word of every text, and where each text's words begin."""
    found = tokenize([(t or "").lower() for t in texts])
    return found.hashes, found.first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of one text; a shorter text is one n-gram."""
    if not len(words):
        return np.zeros(0, np.uint64)
    n = min(size, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + words[k:len(words) - n + 1 + k]
    return np.unique(mix(total + np.uint64(n)))
