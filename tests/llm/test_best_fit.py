"""Best-fit packing on small made-up texts, against the tokenizer itself and a plain packer."""

from __future__ import annotations

import bisect
import os
import random
import zlib

import numpy as np
import pytest

from shelfprice.llm import best_fit

ODD = ["", " ", "a\x1cb c", "It's  DON'T 12 ½ x\ty\r\nz", "naïve façade straße Σας ΟΔΟΣ é é", "<|endoftext|> end", "น้ำดื่ม 😀 éa b",
       "x" * 5000, "one two\nthree\n\n four. " * 400]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_words_are_encoded_as_the_tokenizer_does(vocabulary, monkeypatch):
    words = best_fit.WordEncoder(vocabulary)
    rng = random.Random(5)
    mixed = ["".join(rng.choices("abcdeinorst'1é.-& \nßÜ", k=rng.randint(1, 60))) for _ in range(3000)]
    monkeypatch.setattr(best_fit, "BLOCK_CHARS", 40)
    for text in ODD + mixed:
        want = words.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(b"".join(words.blocks(text)), "<u4").tolist() == want, text[:60]


def test_plan_equals_one_piece_at_a_time():
    rng = np.random.default_rng(2)
    for _ in range(30):
        counts = np.bincount(rng.integers(1, 101, rng.integers(0, 500)), minlength=101)
        rooms, used = [], 0
        for length in np.repeat(np.arange(101), counts)[::-1]:
            at = bisect.bisect_left(rooms, length)
            used += at == len(rooms)
            room = (100 if at == len(rooms) else rooms.pop(at)) - length
            if room:
                bisect.insort(rooms, room)
        assert sequences_used(counts, 100) == used


def sequences_used(counts, capacity):
    """How many sequences a plan fills, after checking that pieces neither overlap nor leave gaps."""
    plan = best_fit.best_fit_plan(counts, capacity)
    filled = {}
    for length, number, first, each, offset in plan:
        after = [p[1] for p in plan if p[0] == length and p[1] > number]
        for n in range(min(after, default=counts[length]) - number):
            filled.setdefault(first + n // each, []).append((offset + n % each * length, length))
    for pieces in filled.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    assert sum(map(len, filled.values())) == counts.sum()
    return len(filled)


def test_pieces_round_trip(spark, vocabulary):
    whole = best_fit.WordEncoder(vocabulary).tokenizer
    rows = [(i, t) for i, t in enumerate([None, *ODD, *ODD[-2:]])] + [(3, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as length", "1 as row", "2 as id")
    pieces = best_fit.encoded_pieces(docs, vocabulary, 64, keep_ids=True)
    placed = best_fit.pack_best_fit(pieces, 64, numbered_rows=5).collect()
    for key, text in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((p for p in placed if p.doc_id == key and p.doc_tokens == len(ids)), key=lambda p: p.start)
        assert [i for p in own for i in p.ids] == ids and [p.start for p in own] == list(range(0, len(ids), 64))
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) and p.length == len(p.ids) for p in own)
    ends = {}
    for p in sorted(placed, key=lambda p: p.offset):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 64 and len(ends) <= -(-sum(p.length for p in placed) // 64) + 1
    assert best_fit.pack_best_fit(best_fit.encoded_pieces(docs.where("false"), vocabulary)).count() == 0
