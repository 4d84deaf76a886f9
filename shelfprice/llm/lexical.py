"""Ranked lexical search: the best documents for each of many queries, without scoring all of them.

Only terms that a query uses matter, so each document becomes a short vector of these. In
every partition the vectors form a tree: their terms are ordered from rare to frequent, and
documents that begin with the same terms share a branch. A branch knows how often each term
occurs at most in one of its documents, and how short the shortest is. That gives an upper
bound for a query; branches are visited from the most promising on, and those that cannot
reach the results found so far are left out.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.llm.common import stored

# Queries are answered in groups of about this many bytes of text, since each task holds a group's terms.
QUERY_BYTES = 4_000_000
BLOCK_BYTES = 1 << 22
TREE_ENTRIES = 1_000_000
# A branch of so few documents is not divided further.
SMALL_BRANCH = 32
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: str | None) -> Iterator[list[bytes]]:
    """Runs of ASCII letters and digits and of any other characters outside ASCII, with A-Z lower-cased, in blocks."""
    data = (text or "").encode("utf-8", "replace").translate(_TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_vectors(docs: DataFrame, terms: dict[bytes, int], key: str, text: str) -> DataFrame:
    """For each document its key, its number ``n`` of terms, and how often it has each of the given ones."""
    kind = docs.schema[key].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, often = [], [], []
            for t in batch.column("text"):
                n, own = 0, np.zeros(0, np.int32)
                for words in terms_of(t.as_py()):
                    ids = np.fromiter(map(terms.get, words, repeat(-1)), np.int32, len(words))
                    n, own = n + len(words), np.concatenate([own, ids[ids >= 0]])
                ids, counts = np.unique(own, return_counts=True)
                sizes.append(n)
                found.append(ids)
                often.append(counts.astype(np.int32))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *x])) for x in (found, often)]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(sizes, pa.int64()), *lists], ["key", "n", "terms", "often"])

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")) \
        .mapInArrow(count, f"key {kind}, n long, terms array<int>, often array<int>")


class Branch(NamedTuple):
    """The parts below one branch: documents (their number) or smaller branches (-1 minus their number).

    ``terms`` are in order; from ``first[i]`` on, ``part`` and ``most`` say how often term i
    occurs at most in one document of each part that has it.
    """

    below: np.ndarray
    shortest: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    part: np.ndarray
    most: np.ndarray


class DocumentTree:
    """Documents by the terms they share, from the rarest on.

    Document i has the terms ``terms[ends[i]:ends[i + 1]]``, in ascending order, each as often
    as ``often`` says; ``length`` is the length measure of each document.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, often: np.ndarray, length: np.ndarray):
        path = terms.astype(">u4").tobytes()
        self.order = np.array(sorted(range(len(length)), key=lambda i: path[4 * ends[i]:4 * ends[i + 1]]), np.int64)
        sizes = np.diff(ends)[self.order]
        self.ends = np.append(0, np.cumsum(sizes))
        entries = np.repeat(ends[self.order] - self.ends[:-1], sizes) + np.arange(self.ends[-1])
        self.terms, self.often, self.length = terms[entries], often[entries], length[self.order]
        self.branches: list[Branch] = []
        waiting = [(0, len(length), 0)]
        planned = 1
        for low, high, depth in waiting:
            starts, depth = self._parts(low, high, depth)
            many = np.diff(np.append(starts, high))
            below = np.where(many == 1, starts, 0)
            for k in np.flatnonzero(many > 1):
                waiting.append((int(starts[k]), int(starts[k] + many[k]), depth + 1))
                below[k] = -1 - planned
                planned += 1
            self.branches.append(self._summary(low, high, below, starts, many))

    def _parts(self, low: int, high: int, depth: int) -> tuple[np.ndarray, int]:
        """Where the parts of a branch begin, whose documents share ``depth`` terms or more, and how many they share."""
        each = np.arange(low, high)
        a, b = self.terms[self.ends[low]:self.ends[low + 1]], self.terms[self.ends[high - 1]:self.ends[high]]
        same = a[:len(b)] == b[:len(a)]
        depth = len(same) if same.all() else int(np.argmin(same))
        if high - low <= SMALL_BRANCH or len(a) == len(b) == depth:
            return each, depth
        at = self.ends[low:high] + depth
        following = np.where(at < self.ends[low + 1:high + 1], self.terms[np.minimum(at, len(self.terms) - 1)], -1)
        return low + np.flatnonzero(np.append(True, following[1:] != following[:-1])), depth

    def _summary(self, low: int, high: int, below: np.ndarray, starts: np.ndarray, many: np.ndarray) -> Branch:
        a, b = self.ends[low], self.ends[high]
        part = np.repeat(np.repeat(np.arange(len(starts)), many), np.diff(self.ends[low:high + 1]))
        place = self.terms[a:b].astype(np.int64) * len(starts) + part
        order = np.argsort(place, kind="stable")
        first = np.flatnonzero(np.diff(place[order], prepend=-1))
        most = np.maximum.reduceat(self.often[a:b][order], first) if len(first) else np.zeros(0, np.int64)
        terms, part = np.divmod(place[order][first], len(starts))
        names, begin = np.unique(terms, return_index=True)
        return Branch(below, np.minimum.reduceat(self.length[low:high], starts - low), names, np.append(begin, len(terms)), part, most)

    def search(self, terms: np.ndarray, weights: np.ndarray, keys: list, best: list[tuple], k: int) -> list[tuple]:
        """The ``k`` best of ``best`` and all documents here, as (-score, key is null, key) in order."""
        waiting = [(math.inf, 0)]
        while waiting:
            bound, number = waiting.pop()
            least = max(1, -best[-1][0]) if len(best) == k else 1
            if bound < least:
                continue
            branch = self.branches[number]
            bounds = score(branch, terms, weights)
            good = np.flatnonzero(bounds >= least)
            found = good[branch.below[good] >= 0]
            if len(found):
                names = [keys[i] for i in self.order[branch.below[found]]]
                best = heapq.nsmallest(k, [*best, *((-int(s), name is None, name) for s, name in zip(bounds[found], names))])
            further = good[branch.below[good] < 0]
            waiting += sorted(zip(bounds[further].tolist(), (-1 - branch.below[further]).tolist()))
        return best


def score(branch: Branch, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The highest score that a document of each part can have; for a single document, its score."""
    at = np.searchsorted(branch.terms, terms)
    has = at < len(branch.terms)
    has[has] = branch.terms[at[has]] == terms[has]
    a, sizes = branch.first[at[has]], branch.first[at[has] + 1] - branch.first[at[has]]
    entries = np.repeat(a - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    part, often = branch.part[entries], branch.most[entries].astype(np.int64)
    gain = np.repeat(weights[has], sizes) * (1_000_000_000 * often // (1000 * often + 8 * branch.shortest[part]))
    total = np.zeros(len(branch.below), np.int64)
    np.add.at(total, part, gain)
    return total


def best_documents(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   query_key: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` documents of highest score above 0 for each query: its key, rank, the document's key and score.

    The score of a document sums over the query's terms, repeats included, the rarity of the
    term times a measure of its frequency that levels off and allows for the document's
    length (BM25 with k1 = 0.8 and b = 0.75 up to a factor, in whole numbers). Equal scores are ordered by the
    document's key, nulls last. A null or empty text has no terms. Repeated documents rank
    each for itself; a query that is repeated as a whole counts once, and one without
    results gives no rows. The corpus is read once for every ``QUERY_BYTES`` of query text.
    """
    asked = queries.select(F.col(query_key).alias("query"), F.col(query_text).alias("text")).where("text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = -(-size // QUERY_BYTES)
    found = [_answer(docs, [tuple(r) for r in asked.where(F.pmod(F.xxhash64("query", "text"), F.lit(groups)) == g).collect()], k, key, text,
                     queries.schema[query_key].dataType.simpleString()) for g in range(max(1, groups))]
    whole = found[0]
    for part in found[1:]:
        whole = whole.unionByName(part)
    # A query's number is unique within its group only, so the groups are ranked apart.
    return whole.select(F.col("query").alias(query_key), "rank", F.col("key").alias(key), "score")


def _answer(docs: DataFrame, asked: list[tuple], k: int, key: str, text: str, query_type: str) -> DataFrame:
    """Results of one group of queries, given as (key, text)."""
    spark = docs.sparkSession
    wanted = [Counter(w for words in terms_of(t) for w in words) for _, t in asked]
    names = {w: i for i, w in enumerate(sorted(set().union(*wanted)))}
    vectors = stored(term_vectors(docs, names, key, text))
    all_docs, all_terms = vectors.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = np.zeros(len(names), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = n
    # Terms are renamed from the rarest to the most frequent.
    rank = np.empty(len(names), np.int64)
    rank[np.argsort(holding, kind="stable")] = np.arange(len(names))
    searches = []
    for terms in wanted:
        ids = np.array([names[w] for w in terms], np.int64)
        weights = [n * math.floor(1000 * math.log((2 * all_docs + 2) / (2 * int(holding[i]) + 1))) for i, n in zip(ids, terms.values())]
        searches.append((rank[ids], np.array(weights, np.int64)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in searches]
        kind = None
        for batch in batches:
            kind = batch.schema.field("key").type
            ends = np.append(0, np.cumsum(batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
            terms = rank[batch.column("terms").flatten().to_numpy()]
            often = batch.column("often").flatten().to_numpy()
            order = np.argsort(np.repeat(np.arange(len(batch)), np.diff(ends)) * len(rank) + terms, kind="stable")
            terms, often = terms[order], often[order]
            length = 25 + 75 * batch.column("n").to_numpy() * all_docs // all_terms
            keys, low = batch.column("key").to_pylist(), 0
            while low < len(batch):
                high = max(low + 1, int(np.searchsorted(ends, ends[low] + TREE_ENTRIES, "right")) - 1)
                a, b = ends[low], ends[high]
                tree = DocumentTree(ends[low:high + 1] - a, terms[a:b], often[a:b], length[low:high])
                best = [tree.search(*s, keys[low:high], found, k) for s, found in zip(searches, best)]
                low = high
        rows = [(i, key, -score) for i, found in enumerate(best) for score, _, key in found]
        if rows:
            number, names, scores = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(names, kind), pa.array(scores, pa.int64())],
                                             ["number", "key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    each = vectors.where(F.size("terms") > 0).mapInArrow(search, f"number int, key {kind}, score long")
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    top = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    queries = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(asked)], f"number int, query {query_type}")
    return top.join(F.broadcast(queries), "number").select("query", "rank", "key", "score")
