"""Packing by best-fit decreasing: every piece goes into the open sequence where it leaves the least room.

Texts are encoded, and those longer than a sequence are first cut into full sequences and a
rest. Pieces are then placed from the longest to the shortest. Pieces of one length are
alike, so the plan is made from the count of each length: at most as many numbers as a
sequence has tokens, however large the corpus is. Executors then number the pieces of each
length, and the number tells a piece's place.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.llm.common import stored

BLOCK_CHARS = 1 << 20
REMEMBERED_WORDS = 400_000
# Pieces of one length that one task numbers.
NUMBERED_ROWS = 1_000_000


class WordEncoder(dict):
    """Token ids of texts, for byte-pair tokenizers that end words with ``</w>`` and ignore case and space.

    What stands between two spaces is encoded once and remembered, as little-endian unsigned
    32-bit ids. Strings of special tokens in a text count as ordinary text.
    """

    # In Latin letters a word needs no normalisation but lower case, and its merges can be looked up as ranks.
    _LATIN = re.compile("[!-~\u00a1-\u012f\u0131-\u024f]+")
    _LETTERS, _DIGITS = "a-zªµºß-öø-ɏ", "0-9²³¹¼-¾"
    _PARTS = re.compile(rf"'(?:[stmd]|re|ve|ll)|[{_LETTERS}]+|[{_DIGITS}]|[^\s{_LETTERS}{_DIGITS}]+")
    # Stands for the end of a word. Latin words as defined above never hold it.
    _END = "\x01"

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        # The vocabulary writes each byte as one character.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        byte_of = {}
        for char in map(chr, range(0x250)):
            byte_of |= zip(level.pre_tokenize_str(char)[0][0], char.encode())
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            stem = token.removesuffix("</w>")
            if all(c in byte_of for c in stem):
                ranks[bytes(byte_of[c] for c in stem) + (self._END.encode() if stem != token else b"")] = rank
        self.merges = tiktoken.Encoding("words", pat_str=f"[^{self._END}]+{self._END}", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        if self._LATIN.fullmatch(word):
            ids = self.merges.encode_ordinary(self._END.join(self._PARTS.findall(word.lower())) + self._END)
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        self[word] = found = array("I", ids).tobytes()
        return found

    def blocks(self, text: str) -> Iterator[bytes]:
        """The ids of a text in order, a block at a time, so that a long text needs little memory."""
        at = 0
        while at < len(text):
            end = text.find(" ", at + BLOCK_CHARS)
            end = len(text) if end < 0 else end
            if len(self) > REMEMBERED_WORDS:
                self.clear()
            yield b"".join(map(self.__getitem__, text[at:end].replace("\n", " ").split(" ")))
            at = end


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for each worker process, so that it remembers words from batch to batch."""
    return WordEncoder(tokenizer_file)


def cut(blocks: Iterator[bytes], capacity: int) -> Iterator[tuple[int, bytes]]:
    """(start, ids) of full sequences and a rest, from ids that come in blocks."""
    start, held = 0, b""
    for block in blocks:
        held += block
        full = max(0, len(held) - 1) // (4 * capacity)
        for i in range(full):
            yield start + i * capacity, held[4 * i * capacity:4 * (i + 1) * capacity]
        start, held = start + full * capacity, held[4 * full * capacity:]
    if held:
        yield start, held


def encoded_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2, key: str = "doc_id",
                   text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than ``capacity``.

    One row per piece: key, start (ids of the document before it), length, ids_crc32,
    doc_tokens (all ids of the document) and, if asked for, ids. A null or empty text gives
    one piece with only ``end_id``; repeated rows give repeated pieces; an empty table none.
    """
    columns = ["key", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * keep_ids]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, start long, length long, ids_crc32 long, doc_tokens long" + ", ids array<int>" * keep_ids
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = encoder(tokenizer_file)

        def blocks(t: str | None) -> Iterator[bytes]:
            yield from words.blocks(t or "")
            yield end

        for batch in batches:
            rows = []
            for k, t in zip(batch["key"].astype(object), batch["text"]):
                pieces = [(k, start, len(ids) // 4, zlib.crc32(ids), *[np.frombuffer(ids, "<i4")] * keep_ids)
                          for start, ids in cut(blocks(t), capacity)]
                total = pieces[-1][1] + pieces[-1][2]
                rows += [(*p[:4], total, *p[4:]) for p in pieces]
            yield pd.DataFrame(rows, columns=columns)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(encode, schema) \
        .withColumnRenamed("key", key)


class OpenSequences:
    """Sequences with room left, as (first number, how many) by their room.

    A segment tree over the rooms counts the entries below each node and finds the smallest
    room that is large enough.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.entries = [0] * (2 * self.leaves)
        self.by_room: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.entries[node] += change
            node //= 2

    def add(self, room: int, first: int, many: int) -> None:
        if room and many:
            self.by_room[room].append((first, many))
            self._count(room, 1)

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length`` that a sequence has."""
        node = length + self.leaves
        if not self.entries[node]:
            while node > 1 and (node % 2 or not self.entries[node + 1]):
                node //= 2
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node + (not self.entries[2 * node])
        return node - self.leaves

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.by_room[room].pop()


def best_fit_plan(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Where pieces go, given how many there are of each length.

    Rows of (length, number, sequence, each, offset): from the piece with this number on,
    within its length, every ``each`` pieces lie side by side from ``offset`` in one sequence,
    and the next ones in the sequence after it.
    """
    open_, plan, sequences = OpenSequences(capacity), [], 0
    for length in map(int, np.flatnonzero(counts)[::-1]):
        left, number = int(counts[length]), 0
        while left:
            room = open_.tightest(length)
            if room is None:
                room, first, many = capacity, sequences, max(1, left // (capacity // length))
                sequences += many
            else:
                first, many = open_.take(room)
            # The tightest room stays the tightest until no further piece of this length fits.
            each = min(room // length, left)
            used = min(many, left // each)
            plan.append((length, number, first, each, capacity - room))
            open_.add(room - each * length, first, used)
            open_.add(room, first + used, many - used)
            left, number = left - each * used, number + each * used
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_best_fit(pieces: DataFrame, capacity: int = 4096, numbered_rows: int = NUMBERED_ROWS) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; all columns of ``pieces`` stay.

    ``pieces`` needs a column ``length`` between 1 and ``capacity``. Pieces lie without gaps
    from offset 0. Only counts reach the Spark driver: one for each length, and one more for
    every ``numbered_rows`` pieces of a length, which are the most that one task numbers.
    """
    rows = stored(pieces.select(F.struct("*").alias("row"), F.col("length").alias("length"), F.monotonically_increasing_id().alias("id")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in rows.groupBy("length").count().collect():
        counts[length] = n
    parts = 1 + counts // numbered_rows
    first_part = np.cumsum(parts) - parts
    spread = F.element_at(F.lit([int(p) for p in parts]), (F.col("length") + 1).cast("int"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("id"), spread))
    sizes = np.zeros(int(parts.sum()), np.int64)
    for length, part, n in rows.groupBy("length", "part").count().collect():
        sizes[first_part[length] + part] = n
    # Pieces of the same length in earlier parts.
    before = np.cumsum(sizes) - sizes
    before -= np.repeat(before[first_part], parts)
    plan = best_fit_plan(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    steps = plan[:, 0] << 44 | plan[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, part: pd.Series, number: pd.Series) -> pd.DataFrame:
        length = length.to_numpy()
        number = before[first_part[length] + part.to_numpy()] + number.to_numpy() - 1
        step = plan[np.searchsorted(steps, length << 44 | number, "right") - 1]
        side = number - step[:, 1]
        return pd.DataFrame({"sequence_id": step[:, 2] + side // step[:, 3], "offset": step[:, 4] + side % step[:, 3] * length})

    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("id"))
    placed = rows.withColumn("number", number).select("row", place("length", "part", "number").alias("place"))
    return placed.select(*[F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")],
                         "place.sequence_id", "place.offset")
