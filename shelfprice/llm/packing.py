"""Packing documents into training sequences of fixed length.

Documents become token ids and longer ones are cut into pieces. Only the number of pieces
of each length matters for packing, so the packer works on that histogram, which has at
most as many rows as a sequence has tokens however large the corpus is. It fills one
sequence at a time around the longest piece left and repeats a filling as often as the
histogram allows. Pieces are then numbered within their length on the executors, and each
number falls into the repeats of one filling.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfprice.llm.common import in_blocks, stored

# Splits text as the vocabulary's own tokenizer does: contractions, words, numbers, symbols, space.
SPLIT = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


@lru_cache(maxsize=2)
def tokenizer(ranks_file: str):
    """Byte-pair encoder for a file of ``base64-token rank`` lines."""
    import tiktoken
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def completions(room: int, stock: np.ndarray, tries: int) -> list[tuple[int, ...]]:
    """Fillings of ``room`` tokens from the lengths in stock, least waste first.

    Longer pieces are tried first, so the first filling is the best fit. Only fillings that
    take no further piece, waste less than those before, and are undominated count: none of
    their pieces could be swapped for a longer one in stock. ``tries`` bounds the search.
    """
    lengths = [int(x) for x in np.flatnonzero(stock[:room + 1])]
    found: list[tuple[int, ...]] = []
    waste = room + 1
    chosen: list[int] = []
    taken = dict.fromkeys(lengths, 0)
    # The next length to try as first piece, second piece and so on. A sequence may hold thousands of pieces.
    following = [len(lengths) - 1]
    left, full = room, True
    tries -= 1
    while True:
        at = following.pop()
        while at >= 0 and taken[lengths[at]] == stock[lengths[at]]:
            at -= 1
        if at >= 0:
            size = lengths[at]
            chosen.append(size)
            taken[size] += 1
            left -= size
            following += [at - 1, bisect_right(lengths, min(left, size)) - 1]
            full = True
            tries -= 1
            continue
        if full and left < waste and not any(
                stock[longer] > taken[longer] for size in set(chosen)
                for longer in lengths[bisect_right(lengths, size):bisect_right(lengths, size + left)]):
            waste = left
            found.append(tuple(chosen))
        if not chosen or tries <= 0 or waste == 0:
            break
        size = chosen.pop()
        taken[size] -= 1
        left += size
        full = False
    return found[::-1] or [()]


def fill_sequences(counts: np.ndarray, capacity: int, tries: int = 100, branches: int = 20) \
        -> list[tuple[tuple[int, ...], int]]:
    """(lengths of the pieces in a sequence, number of such sequences) for a histogram of lengths.

    Branch and bound over the fillings around the longest piece left. The first descent
    takes the filling of least waste each time and becomes the incumbent. Later ones start
    from a second-best filling, and end once their waste shows that they cannot need fewer
    sequences. The search ends when the incumbent needs no more sequences than the tokens
    do, or after ``branches`` further descents.
    """
    tokens = int(np.arange(len(counts)) @ counts)
    best: list[tuple[tuple[int, ...], int]] = []
    fewest = None
    # Each branch: the filling to begin with, the stock, and the plan, sequences and waste so far.
    waiting = deque([((), counts.astype(np.int64), [], 0, 0)], maxlen=max(1, branches))
    for _ in range(1 + branches):
        if not waiting or fewest == -(-tokens // capacity):
            break
        filling, stock, plan, used, waste = waiting.pop()
        while stock.any():
            if fewest is not None and -(-(tokens + waste) // capacity) >= fewest:
                break
            if not filling:
                longest = int(np.flatnonzero(stock)[-1])
                stock[longest] -= 1
                options = completions(capacity - longest, stock, tries)
                stock[longest] += 1
                if len(options) > 1:
                    waiting.append(((longest, *options[1]), stock.copy(), plan.copy(), used, waste))
                filling = (longest, *options[0])
            need = np.bincount(filling, minlength=len(stock))
            times = int((stock[need > 0] // need[need > 0]).min())
            stock -= need * times
            plan.append((filling, times))
            used, waste, filling = used + times, waste + times * (capacity - sum(filling)), ()
        else:
            if fewest is None or used < fewest:
                best, fewest = plan, used
    return best


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, key: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Encode whole texts, append ``end_id`` and cut what is longer than ``capacity``.

    Returns one row per piece: key, piece, start, length, ids_crc32 and, if asked for, ids.
    When a document is cut, its first piece takes the remainder. A null text is empty and
    gives one piece holding only ``end_id``.
    """
    columns = ["key", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    kind = docs.schema[key].dataType.simpleString()
    schema = f"key {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = tokenizer(ranks_file)
        for batch in batches:
            keys, texts = batch["key"].tolist(), batch["text"].tolist()
            # Ids take several times the room of their text, so only those of some texts are held at once.
            for some in in_blocks(texts):
                out = []
                for k, t in zip(keys[some], texts[some]):
                    ids = np.array([*encoder.encode_ordinary(t or ""), end_id], "<u4")
                    start = 0
                    for piece in range(-(-len(ids) // capacity)):
                        end = start + ((len(ids) - 1) % capacity + 1 if piece == 0 else capacity)
                        part = ids[start:end]
                        out.append((k, piece, start, len(part), zlib.crc32(part.tobytes()), *[part] * keep_ids))
                        start = end
                yield pd.DataFrame(out, columns=columns)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(encode, schema) \
        .withColumnRenamed("key", key)


def pack(pieces: DataFrame, capacity: int = 2048, salts: int = 64) -> DataFrame:
    """Give every piece a ``sequence_id`` and its ``offset`` there; other columns stay.

    ``pieces`` needs a column ``length`` between 1 and ``capacity``. Pieces lie without
    gaps from offset 0. A length that very many pieces share is numbered in ``salts``
    parts. Only counts by length and part reach the Spark driver.
    """
    rows = stored(pieces.withColumns({"_id": F.monotonically_increasing_id(), "_salt": (F.rand(17) * salts).cast("int")}))
    counts = np.zeros((capacity + 1, salts), np.int64)
    for length, salt, n in rows.groupBy("length", "_salt").count().collect():
        counts[length, salt] = n
    before = np.cumsum(counts, axis=1) - counts
    plan = fill_sequences(counts.sum(axis=1), capacity)
    taken, runs, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            runs.append((length << 44 | int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    runs = np.array(sorted(runs), np.int64).reshape(-1, 3)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, salt: pd.Series, number: pd.Series) -> pd.DataFrame:
        length = length.to_numpy()
        at = length << 44 | before[length, salt.to_numpy()] + number.to_numpy() - 1
        run = runs[np.searchsorted(runs[:, 0], at, "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 1] + at - run[:, 0], "offset": run[:, 2]})

    number = F.row_number().over(Window.partitionBy("length", "_salt").orderBy("_id"))
    placed = rows.withColumn("_place", place("length", "_salt", number))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")
