"""Passages in which the same words come round again and again, found by their exact period.

A run is a stretch of words with a smallest period q, at least two periods long, that no
neighbouring word continues. All runs of a text follow from its Lyndon roots: each position
offers one root by each of two opposite orders, and a root is extended to both sides as far
as the period holds. How far that is takes one step to look up: suffix trees of the words
and of their reversal give the common length of any two suffixes at the deepest node above
both.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Passages of several texts share one pair of trees of up to this many words, or one passage.
TREE_WORDS = 50_000


def suffix_order(word: list[int], symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in sorted order, and how many symbols each shares with the one before it.

    Builds the suffix tree from left to right (Ukkonen) and walks round it once. The last
    symbol must be 0 and occur nowhere else; ``symbols`` is above all symbols.
    """
    n = len(word)
    start, stop, link, child = [0], [0], [0], {}
    # Where the next suffix goes on: a node, and some symbols down the edge that begins as at ``edge``.
    node = edge = down = waiting = 0
    leaf_of = []
    for i, symbol in enumerate(word):
        waiting += 1
        inner = 0
        while waiting:
            if not down:
                edge = i
            key = node * symbols + word[edge]
            below = child.get(key)
            if below is None:
                child[key] = len(start)
                if inner:
                    link[inner] = node
                inner = 0
            else:
                begin = start[below]
                if down >= stop[below] - begin:
                    step = stop[below] - begin
                    edge, down, node = edge + step, down - step, below
                    continue
                if word[begin + down] == symbol:
                    down += 1
                    if inner:
                        link[inner] = node
                    break
                split = len(start)
                start.append(begin)
                stop.append(begin + down)
                link.append(0)
                child[key] = split
                start[below] = begin + down
                child[split * symbols + word[begin + down]] = below
                child[split * symbols + symbol] = split + 1
                if inner:
                    link[inner] = split
                inner = split
            leaf_of.append(len(start))
            start.append(i)
            stop.append(n)
            link.append(0)
            waiting -= 1
            if node:
                node = link[node]
            elif down:
                down -= 1
                edge = i - waiting + 1

    # Children of a node lie side by side, in the order of their first symbols.
    keys = np.fromiter(child, np.int64, len(child))
    order = np.argsort(keys)
    first = np.searchsorted(keys[order], np.arange(len(start) + 1) * symbols).tolist()
    children = np.fromiter(child.values(), np.int64, len(child))[order].tolist()
    number = np.full(len(start), -1)
    number[leaf_of] = np.arange(n)
    number = number.tolist()
    suffixes, shared = [], []
    # The tour: between two leaves in turn, the shallowest node passed is the deepest one above both.
    tour, above = [(v, 0, 0 if k else -1) for k, v in enumerate(children[first[0]:first[1]])][::-1], 0
    while tour:
        node, depth, passed = tour.pop()
        if passed >= 0:
            above = passed
        if number[node] >= 0:
            suffixes.append(number[node])
            shared.append(above)
        else:
            depth += stop[node] - start[node]
            a, b = first[node], first[node + 1]
            tour += [(v, depth, depth) for v in children[b - 1:a:-1]]
            tour.append((children[a], depth, -1))
    return np.array(suffixes), np.array(shared)


class CommonLength:
    """How many symbols two suffixes share, in constant time for each pair."""

    def __init__(self, word: list[int], symbols: int):
        suffixes, shared = suffix_order(word, symbols)
        self.rank = np.empty(len(word), np.int64)
        self.rank[suffixes] = np.arange(len(word))
        # Smallest values of all stretches whose length is a power of two.
        self.lowest = [shared.astype(np.int32)]
        while (step := 1 << len(self.lowest) - 1) * 2 <= len(word):
            self.lowest.append(np.minimum(self.lowest[-1][:-step], self.lowest[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different suffixes ``a`` and ``b``."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - (1 << k)])
        return found


def next_below(rank: list[int]) -> list[int]:
    """For each position the next one of smaller rank, or the number of positions."""
    found, waiting = [len(rank)] * len(rank), []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            found[waiting.pop()] = i
        waiting.append(i)
    return found


def runs_of(word: list[int], symbols: int, least: int) -> np.ndarray:
    """Rows of (start, length, period) of all runs of at least ``least`` symbols, in order.

    Symbols lie between 1 and ``symbols`` - 1.
    """
    n = len(word)
    forward, backward = CommonLength([*word, 0], symbols), CommonLength([*word[::-1], 0], symbols)
    rank, i = forward.rank[:n], np.arange(n)
    roots = [np.array(next_below(r.tolist())) - i for r in (rank, -rank)]
    i, period = np.concatenate([i, i]), np.concatenate(roots)
    right, left = forward(i, i + period), np.zeros(2 * n, np.int64)
    inside = i > 0
    left[inside] = backward(n - i[inside], n - i[inside] - period[inside])
    length = left + period + right
    kept = length >= np.maximum(least, 2 * period)
    found = np.unique(np.stack([i - left, length, period], 1)[kept], axis=0)
    # A root that reaches the last symbol may hold several periods; the smallest comes first.
    return found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))[:len(found)]]


def periodic_passages(hashes: np.ndarray, least: int) -> list[tuple[int, int]]:
    """(start, end) of passages outside which no run of ``least`` words can lie, given a hash of each word.

    Every few words of a run come again within it, so a run lies in a stretch covered by
    such repeated groups of words, and each group has its like in the same stretch.
    """
    n, size = len(hashes), max(1, least // 2)
    if n < least:
        return []
    groups = hashes[:n - size + 1].astype(np.uint64)
    for k in range(1, size):
        groups = groups * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n - size + 1 + k].astype(np.uint64)
    order = np.argsort(groups, kind="stable")
    again = groups[order[1:]] == groups[order[:-1]]
    a, b = order[:-1][again], order[1:][again]
    while len(a):
        cover = np.zeros(n + 1, np.int64)
        ends = np.unique(np.concatenate([a, b]))
        cover[ends] += 1
        cover[ends + size] -= 1
        covered = np.concatenate([[0], np.cumsum(cover[:n]) > 0, [0]])
        edges = np.flatnonzero(np.diff(covered)).reshape(-1, 2)
        near = np.searchsorted(edges[:, 0], a, "right") == np.searchsorted(edges[:, 0], b, "right")
        if near.all():
            return [(int(s), int(e)) for s, e in edges if e - s >= least]
        a, b = a[near], b[near]
    return []


def _runs_of_passages(passages: list[list[bytes]], least: int) -> Iterator[np.ndarray]:
    """The runs of each passage; all share one pair of trees, with a different symbol between any two."""
    symbols: dict[bytes, int] = {}
    word, starts = [], []
    for k, words in enumerate(passages):
        starts.append(len(word))
        word += [symbols.setdefault(w, len(symbols) + 1) for w in words]
        # No word is a number, so these stand for themselves only.
        word.append(symbols.setdefault(k, len(symbols) + 1))
    found = runs_of(word, len(symbols) + 1, least)
    for start, part in zip(starts, np.split(found, np.searchsorted(found[:, 0], starts[1:]))):
        yield part - [start, 0, 0]


def runs_of_texts(texts: list[bytes], least: int) -> Iterator[tuple[np.ndarray, bytes]]:
    """For each text its runs, and its words without the repeated periods, joined by one space."""
    split = [t.split() for t in texts]
    where = [(i, *p) for i, words in enumerate(split)
             for p in periodic_passages(np.fromiter(map(hash, words), np.int64, len(words)), least)]
    found: dict[int, list[np.ndarray]] = {}
    while where:
        total, many = 0, 0
        while many < len(where) and (not many or total + where[many][2] - where[many][1] <= TREE_WORDS):
            total, many = total + where[many][2] - where[many][1], many + 1
        some, where = where[:many], where[many:]
        for (i, a, _), runs in zip(some, _runs_of_passages([split[i][a:b] for i, a, b in some], least)):
            found.setdefault(i, []).append(runs + [a, 0, 0])
    for i, words in enumerate(split):
        runs = np.concatenate(found[i]) if i in found else np.zeros((0, 3), np.int64)
        if len(runs):
            dropped = np.zeros(len(words) + 1, np.int64)
            np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
            np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
        yield runs, b" ".join(words)


def periodic_runs(text: Column, least: int = 12) -> Column:
    """Runs of at least ``least`` words in a text, and the text with each run cut to its first period.

    A struct of ``runs``, an array of (start, length, period) by start, then length, in words from 0, and
    ``collapsed``, the words outside all repeated periods, joined by one space. Words are
    what ASCII white space separates, and count as equal only if they are identical. Null
    and empty texts have no runs and an empty ``collapsed``. Memory grows with the longest
    periodic passage, by about one kilobyte for each of its words.
    """

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = [([dict(zip(("start", "length", "period"), map(int, r))) for r in runs], kept.decode("utf-8", "replace"))
                for runs, kept in runs_of_texts([(t or "").encode("utf-8", "replace") for t in texts], least)]
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return find(text)
