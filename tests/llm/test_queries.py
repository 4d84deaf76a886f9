"""Corpus queries over small made-up tables, each column recomputed in plain Python."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest

from shelfprice.llm import pii, queries
from tests.llm.test_corpus import PATTERNS, prose


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Texts with groups of copies that fill nearly half a shard, ids near the largest, and odd rows."""
    root = str(tmp_path_factory.mktemp("corpus"))
    # Invented addresses, numbers and cards among plain words.
    bits = ["a.b@c.de", "10.1.2.3", "256.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-0199", "word", "é", "x1", "\n"]
    rng = random.Random(7)
    texts = [prose(i % 32, 60) for i in range(800)] + [" ".join(rng.choices(bits, k=rng.randint(0, 20))) for _ in range(300)] + [None, "", " "]
    rows = [(2**60 + 3 * i, t) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{root}/documents.parquet")
    urls = ["http://a b.com/x", "http://a b.com/en/", "http://x.example.com/en/q?y", "https://www.example.com/en/", "ftp://net/es/", "http://n\ned.net/fr/1",
            "http://com", "com/", None, "http://my casino.org/", "http://org/casino/"]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{root}/pages.parquet")
    return root, dict(rows), dict(enumerate(urls))


def test_personal_data(spark, tables):
    root, texts, _ = tables

    def spans(text):
        for kind, pattern in enumerate(PATTERNS):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 10 <= len(digits) <= 15
                        or kind == 2 and 14 <= len(digits) <= 19 and pii.luhn(digits)):
                    yield m.start(), kind, m.end()

    rows = queries.document_personal_data(spark, root).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = sorted(spans(texts[r.doc_id] or ""))
        placed = [f"{pii.KINDS[k]}:{a}:{b}" for a, k, b in own]
        assert r.base_sha256 == hashlib.sha256(",".join(placed).encode()).hexdigest() and set(placed) <= set(r.spans.split(",")) | {""}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == i for _, k, _ in own) for i in range(4)]


def test_contexts_are_whole_words_at_any_distance():
    found = pii.mentions("member " + "p" * 60 + " phone" + " " * 100 + "12345 and " + "9" * 300 + "1 and " + "9" * 300 + "2")
    assert found[0]["pattern"] == "p" * 60 + " phone" and found[1]["pattern"] == "phone and" and found[1]["value"] != found[2]["value"]


def test_fingerprints_of_edited_texts(spark, tables):
    root, texts, _ = tables
    following = dict(zip(sorted(texts, reverse=True), [*sorted(texts, reverse=True)[1:], max(texts)]))
    rows = queries.document_fingerprints(spark, root).collect()
    assert len(rows) == len(texts)
    prints = {r.doc_id: r.fingerprint for r in rows}
    for r in rows:
        text, after = texts[r.doc_id] or "", texts[following[r.doc_id]] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (r.near_edited == 1) >= (edited == text) and (r.near_next == 1) == (prints[r.doc_id] == prints[following[r.doc_id]])


def test_shards_keep_equal_texts_together(spark, tables):
    root, texts, _ = tables
    rows = queries.document_shards(spark, root).collect()
    assert len(rows) == len(texts) and {r.law for r in rows} == {"bytes"} and {r.grown_shard for r in rows} == {None}
    homes, sizes, slots = {}, {}, {}
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        homes.setdefault(raw, set()).add(r.shard)
        sizes[r.shard] = sizes.get(r.shard, 0) + r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(len(h) == 1 for h in homes.values()) and set(sizes) == set(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) < 1.1 * min(sizes.values())


def test_judged_pages(spark, tables):
    root, _, urls = tables
    places = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    for r in queries.judged_pages(spark, root).collect():
        rest = (urls[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host):])[0]
        fit = [p for p in places if ("." + host.lower()).endswith("." + p.split("/")[0]) and path.startswith("/" + p.split("/", 1)[1])]
        rule = max(fit, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host.lower(), path, rule), urls[r.page_id]
        assert r.verdict == (places[rule] if rule else "block" if "casino" in host else "allow")
