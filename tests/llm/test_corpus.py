"""Corpus operations on small made-up rows, odd ones included, against plain Python."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfprice.llm import decontaminate, fingerprints, languages, packing, pii, quality, secrets, sharding, similar, urls
from shelfprice.llm.text import shingles, word_hashes

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ter", "su") for b in ("na", "ro", "vel", "di") for c in ("", "s", "ng", "t")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, nulls, blanks, repeated keys and a clashing column."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(1, base), (2, base), (3, near), (4, prose(2, 80)), (5, None), (6, ""), (7, "  \n "), (8, "one two"),
            (9, "one two"), (10, prose(3, 30_000)), (11, prose(2, 79)), (11, prose(4, 50)), (None, prose(5, 40)), (4, prose(2, 80))]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit(1), "key": F.lit("k"), "_part": F.lit(0)})


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def grams(text, n=5):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_word_hashes_do_not_depend_on_the_batch():
    texts = ["Alpha beta, gamma", None, "", "beta" * 3, "alpha  BETA\ngamma", "x" * 3_000_000 + " beta", "ß é beta"]
    hashes, first = word_hashes(texts)
    each = [hashes[a:b] for a, b in zip(first[:-1], first[1:])]
    assert [len(e) for e in each] == [3, 0, 0, 1, 3, 2, 3]
    assert (each[0] == each[4]).all() and each[0][1] == each[5][1] == each[6][2]
    assert len(shingles(each[0], 5)) == 1 and len(shingles(each[1], 5)) == 0


def test_similar_documents_match_brute_force(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    texts = {r.text for r in rows if grams(r.text)}
    alike = lambda a, b: len(grams(a) & grams(b)) >= 0.8 * len(grams(a) | grams(b))
    got = {}
    for r in similar.similar_documents(docs).collect():
        got.setdefault(r.doc_id, set()).add((r.class_id, r.links, r.copies))
    for r in rows:
        links = sum(t != r.text and alike(t, r.text) for t in texts) if r.text in texts else 0
        copies = sum(o.text == r.text for o in rows) if r.text in texts else 1
        assert any(x[1:] == (links, copies) for x in got[r.doc_id]), r.doc_id
    assert {x[0] for k in (1, 2, 3) for x in got[k]} == {1} and {x[0] for x in got[9]} == {8} and {x[0] for x in got[7]} == {7}
    kept = similar.one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11]
    assert similar.similar_documents(empty).count() == 0 == similar.one_per_class(empty).count()


def test_large_neighbourhoods_in_blocks_lose_no_link(spark, monkeypatch):
    base = prose(9, 200).split()
    rows = [(i, " ".join([*base[:i * 4], f"edit{i}", *base[i * 4 + 1:]])) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(similar, "_BLOCK_TEXTS", 7)
    found = similar.similar_documents(table).collect()
    want = {i: sum(j != i and len(grams(t) & grams(u)) >= 0.8 * len(grams(t) | grams(u)) for j, u in rows) for i, t in rows}
    assert {r.doc_id: r.links for r in found} == want and {r.class_id for r in found} == {0}


def test_near_copies_without_an_id_are_linked(spark):
    text = prose(21, 120)
    table = spark.createDataFrame([(1, text), (None, text + " more"), (2, prose(22, 90))], "doc_id long, text string")
    assert {(r.doc_id, r.class_id, r.links) for r in similar.similar_documents(table).collect()} == {(1, None, 1), (None, None, 1), (2, 2, 0)}
    assert {r.doc_id for r in similar.one_per_class(table).collect()} == {None, 2}


def test_leaks_are_found_with_replaced_words(spark, docs, empty):
    items = [(i, prose(100 + i, 15 + i)) for i in range(20)]
    bench = spark.createDataFrame([*items, (90, None), (91, ""), (92, "two words")], "item_id long, text string")
    rows = [(50, prose(7, 30) + " " + items[3][1] + " " + prose(8, 10))]
    for i, text in items:
        words = text.split()
        for k in random.Random(i).sample(range(15), 3):
            words[k] = "replaced"
        rows.append((200 + i, prose(300 + i, 12) + " " + " ".join(words)))
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(table, bench).collect()}
    assert set(found) == {(50, 3), *((200 + i, i) for i, _ in items)}
    assert found[50, 3].first_word == 30 and found[50, 3].similarity == 1.0
    assert decontaminate.without_leaks(docs, bench).count() == docs.count()
    assert decontaminate.contaminated(empty, bench).count() == 0 == decontaminate.contaminated(table, bench.where("false")).count()


def test_short_items_are_found_inside_long_documents(spark):
    items = {n: " ".join(f"w{n}x{k}" for k in range(n)) for n in range(1, 15)}
    rows, want = [], set()
    for n, text in items.items():
        for gone in itertools.chain.from_iterable(itertools.combinations(range(n), r) for r in range(4)):
            words = ["other" if k in gone else w for k, w in enumerate(text.split())]
            rows.append((len(rows), f"{prose(n, 20)} {' '.join(words)} {prose(n + 50, 20)}"))
            want |= {(len(rows) - 1, n, 20)} if n - len(gone) >= 0.8 * n else set()
    # An item may begin before the document or go on after it.
    rows += [(9000, " ".join(items[10].split()[2:]) + " " + prose(1, 20)), (9001, prose(1, 20) + " " + " ".join(items[10].split()[:8]))]
    want |= {(9000, 10, -2), (9001, 10, 20)}
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontaminate.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench).collect()
    assert {(r.doc_id, r.item_id, r.first_word) for r in found} == want


def test_fingerprints_estimate_and_merge(spark, docs, empty):
    text = F.col("text")
    rows = docs.select("text", fingerprints.fingerprint(text).alias("p")).collect()
    assert len({tuple(r.p) for r in rows if r.text == rows[0].text}) == 1
    assert all(r.p == [] for r in rows if not grams(r.text))
    long = prose(3, 30_000)
    pair = spark.createDataFrame([(long[:120_000], long[60_000:])], "a string, b string").select(
        fingerprints.fingerprint(F.col("a")).alias("a"), fingerprints.fingerprint(F.col("b")).alias("b"))
    r = pair.select(fingerprints.resemblance(F.col("a"), F.col("b")).alias("same"), fingerprints.distinct_ngrams(F.col("a")).alias("n"),
                    fingerprints.containment(F.col("a"), F.col("b")).alias("part")).first()
    a, b = grams(long[:120_000]), grams(long[60_000:])
    assert abs(r.same - len(a & b) / len(a | b)) < 0.15 and abs(r.n / len(a) - 1) < 0.3 and abs(r.part - len(a & b) / len(a)) < 0.25
    parts = pair.select(F.lit("x").alias("g"), F.explode(F.array("a", "b")).alias("fingerprint"))
    assert fingerprints.merge_by(parts, "g").first().fingerprint == pair.select(fingerprints.merged(F.col("a"), F.col("b"))).first()[0]
    assert empty.select(fingerprints.fingerprint(text)).count() == 0


def test_next_row_by_descending_key(spark):
    keys = [5, 9, 1, 7, 7, 100, 3]
    table = spark.createDataFrame([(k, f"t{k}") for k in keys], "doc_id long, text string")
    for parts in (1, 3, 50):
        got = sorted((r.doc_id, r.next_text) for r in fingerprints.with_next(table, "doc_id", ["text"], parts).collect())
        assert got == [(1, "t100"), (3, "t1"), (5, "t3"), (7, "t5"), (7, "t7"), (9, "t7"), (100, "t9")]
    assert fingerprints.with_next(table.where("doc_id = 1"), "doc_id", ["text"]).first().next_text == "t1"


def test_shards_are_contiguous_and_balanced(spark, docs, empty):
    table = spark.createDataFrame([(i, prose(i % 150, 20 + i % 7) if i % 50 else None) for i in range(900)], "doc_id long, text string")
    rows = sharding.shard_documents(table, 8).collect()
    assert len(rows) == 900 and {r.shard for r in rows} == set(range(8))
    sizes = [sum(r.size for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) < 1.15 * min(sizes)
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    text = {r.doc_id: r.text or "" for r in table.collect()}
    assert all(r.size == len(text[r.doc_id].encode()) + 1 and r.text_crc32 == zlib.crc32(text[r.doc_id].encode()) for r in rows)
    shards = {}
    for r in rows:
        shards.setdefault(text[r.doc_id], set()).add(r.shard)
    assert all(len(s) == 1 for s in shards.values())
    assert sharding.shard_documents(docs, 3).count() == docs.count() and sharding.shard_documents(empty, 3).count() == 0


def test_large_groups_of_copies_do_not_unbalance_shards(spark):
    table = spark.createDataFrame([(i, prose(i % 9, 30)) for i in range(900)], "doc_id long, text string")
    sizes = [r.size for r in sharding.shard_documents(table, 4).groupBy("shard").agg(F.sum("size").alias("size")).collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)


def test_packing_is_gapless_and_close_to_the_bound():
    rng = np.random.default_rng(3)
    for case in range(20):
        counts = np.bincount(rng.integers(1, 101, rng.integers(1, 400)), minlength=101)
        plan = packing.fill_sequences(counts, 100)
        used = sum(n * np.bincount(p, minlength=101) for p, n in plan)
        assert (used == counts).all() and all(sum(p) <= 100 for p, _ in plan)
        assert sum(n for _, n in plan) <= -(-int(np.arange(101) @ counts) // 100) + max(2, counts[51:].sum())
    assert packing.fill_sequences(np.zeros(101, int), 100) == []


def test_packing_many_pieces_of_one_token():
    counts = np.zeros(2049, int)
    counts[[1, 700, 2048]] = 50_000, 10, 5
    plan = packing.fill_sequences(counts, 2048)
    assert (sum(n * np.bincount(p, minlength=2049) for p, n in plan) == counts).all() and all(sum(p) <= 2048 for p, _ in plan)
    assert sum(n for _, n in plan) == -(-int(np.arange(2049) @ counts) // 2048)


def test_packed_pieces_round_trip(docs, empty):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    whole = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    whole.encode_special_tokens = True
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    odd = docs.select("doc_id", "text").where("doc_id in (1, 5, 6, 7, 10)").unionByName(docs.sparkSession.createDataFrame(
        [(20, "it's  1234 \n\n <|endoftext|> naïve…  "), (21, "\t tabs and 😀 ")], "doc_id long, text string"))
    rows = packing.pack(packing.token_pieces(odd, ranks, 64, keep_ids=True), 64).collect()
    for d in odd.collect():
        pieces = sorted((r for r in rows if r.doc_id == d.doc_id), key=lambda r: r.piece)
        assert [i for p in pieces for i in p.ids] == [*whole.encode(d.text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 64 for p in pieces[1:]) and all(p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in pieces)
    by = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by.get(r.sequence_id, 0)
        by[r.sequence_id] = r.offset + r.length
    assert max(by.values()) <= 64
    assert packing.pack(packing.token_pieces(empty, ranks)).count() == 0


PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
            r"\+[0-9][\x20().0-9-]+[0-9]")


def test_fixed_personal_data_equals_plain_patterns():
    def plain(text):
        for kind, pattern in enumerate(PATTERNS):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split(".")) or kind == 3 and 10 <= len(digits) <= 15
                        or kind == 2 and 14 <= len(digits) <= 19 and pii.luhn(digits)):
                    yield m.start(), m.end(), kind
    rng = random.Random(4)
    # Invented fragments that look like addresses, cards and phone numbers.
    bits = ["a.b@c.de", "@", "x@y", "@z.com.", "1.2.3.4", "256.1.1.1", ".5", "4111 1111 1111 1111", "4111111111111111", "-7", "+1 (555) 010-", "0199",
            " ", "é", "+", "00012.3.4.5", "\n", "79927398713", "9"]
    for _ in range(3000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 9)))
        assert pii.fixed_spans(text) == sorted(plain(text)), text


def test_contexts_reveal_other_identifiers(spark, docs, empty):
    # Invented members with phone numbers, and one number in a form that no fixed pattern knows.
    rows = [(i, f"{prose(i, 5)} member phone +1 555 010 {1000 + i} {prose(i + 50, 5)}") for i in range(12)]
    rows += [(90, "please call member phone 5550102233 today"), (91, "order number 5550109999 shipped"), (92, None), (92, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in pii.personal_data(table).collect()}
    assert len(found[90].learned) == 1 and found[90].learned[0].kind == 3 and not found[91].learned
    clean = {r.doc_id: r.text for r in pii.redact(table.where("doc_id <> 92 or text is null")).collect()}
    assert clean[90] == "please call member phone [phone] today" and clean[91] == rows[13][1] and clean[92] is None
    assert pii.redact(docs).columns == docs.columns and pii.redact(docs).count() == docs.count() and pii.redact(empty).count() == 0


def test_languages_on_held_out_texts(spark, docs, empty):
    sounds = {"aa": ("ka", "lo", "mi"), "bb": ("sch", "ung", "eit"), "cc": ("eau", "oi", "que")}
    say = lambda lang, seed, n: " ".join("".join(random.Random(seed * 999 + i).choices(sounds[lang], k=3)) for i in range(n))
    train = spark.createDataFrame([(i, lang, say(lang, i, 5 + i)) for i in range(40) for lang in sounds], "doc_id long, lang string, text string")
    model = languages.fit_languages(train, clusters=2)
    tests = spark.createDataFrame([(lang, say(lang, 1000 + i, 20)) for i in range(20) for lang in sounds] + [("und", None), ("und", ""), ("und", "12 !")],
                                  "want string, text string").select("want", languages.language_of(model, F.col("text")).alias("got")).collect()
    assert all(r.got.lang == r.want and 0 <= r.got.score <= 1 and r.got.rejected == (r.want == "und") for r in tests)
    far = docs.sparkSession.createDataFrame([("жизнь и судьба народа " * 20,)], "text string")
    assert far.select(languages.language_of(model, F.col("text"))["rejected"]).first()[0]
    nothing = languages.fit_languages(empty.withColumn("lang", F.lit("aa")))
    assert {r[0] for r in docs.select(languages.language_of(nothing, F.col("text"))["lang"]).collect()} == {"und"}


def test_learned_identifiers_are_replaced_whole(spark):
    # Invented members and phone numbers.
    rows = [(i, f"{prose(i, 5)} member phone +1 555 010 {1000 + i} {prose(i + 50, 5)}") for i in range(40)]
    forms = ["555 010 2233", "(555) 010-2233", "(555)010-2233", "555 (010) 2233", "555-010 (2233)", "911", "5550102233"]
    rows += [(100 + i, f"call member phone {form} today") for i, form in enumerate(forms)]
    rows += [(200, "call member phone (555 010 2233) or 10.0.0.1"), (201, "call member phone 555 010 10.0.0.1 today"), (202, "order number 555 010 2233 shipped")]
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {clean[100 + i] for i in range(len(forms))} == {"call member phone [phone] today"}
    assert clean[200] == "call member phone ([phone]) or [ip]" and clean[201] == "call member phone [phone] [ip] today" and clean[202] == rows[-1][1]


def test_texts_in_a_language_left_out_are_rejected(spark):
    # Invented languages of different syllables in one alphabet; one text to learn from mixes them all.
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiou"]
    random.Random(1).shuffle(syllables)
    sounds = {lang: syllables[i * 17:i * 17 + 17] for i, lang in enumerate(("aa", "bb", "cc", "dd"))}

    def say(lang, seed, mixed=False):
        rng = random.Random(f"{lang}{seed}")
        return " ".join("".join(rng.choices(syllables if mixed else sounds[lang], k=3)) for _ in range(150))

    for out in ("aa", "dd"):
        train = [(i, lang, say(lang, i, (i, lang) == (0, "bb"))) for i in range(60) for lang in sounds if lang != out]
        model = languages.fit_languages(spark.createDataFrame(train, "doc_id long, lang string, text string"))
        tests = spark.createDataFrame([(lang, say(lang, 1000 + i)) for i in range(20) for lang in sounds], "lang string, text string")
        got = tests.select("lang", languages.language_of(model, F.col("text"))["rejected"].alias("rejected")).collect()
        assert all(r.rejected == (r.lang == out) for r in got), out


def test_quality_on_held_out_texts(spark, docs, empty):
    noisy = lambda seed: " ".join(w + "###" for w in prose(seed, 30).split())
    rows = spark.createDataFrame([(i, noisy(i) if i % 3 == 0 else prose(i, 30)) for i in range(600)], "doc_id long, text string")
    labels = rows.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(rows.where("doc_id < 400"), labels)
    scored = rows.where("doc_id >= 400").select("doc_id", quality.quality_of(model, F.col("text")).alias("s")).collect()
    assert np.mean([(r.s >= 0.7) == (r.doc_id % 3 != 0) for r in scored]) > 0.97
    assert all(0 <= r[0] <= 1 for r in docs.select(quality.quality_of(model, F.col("text"))).collect())
    untaught = quality.fit_quality(empty, labels.where("false"))
    assert {r[0] for r in docs.select(quality.quality_of(untaught, F.col("text"))).collect()} == {0.5}


def test_secrets_without_false_positives(spark, docs, empty):
    # Invented credentials and harmless lookalikes.
    make = lambda i: (hashlib.sha1(str(i).encode()).hexdigest(), prose(i, 6))
    true = [(1, f'{make(i)[1]} token = "{make(i)[0]}" {make(i)[1]}') for i in range(200)]
    false = [(0, f"{make(i)[1]} commit {make(i)[0]} {make(i)[1]}") for i in range(200)] + \
            [(0, f"{make(i)[1]} see {'-'.join(make(i)[1].split())}-{i} {make(i)[1]}") for i in range(100)]
    model = secrets.fit_findings(spark.createDataFrame(true + false, "label int, text string"), trees=20)
    table = spark.createDataFrame([(1, f'now token = "{make(999)[0]}" end'), (2, f"commit {make(998)[0]} end"), (3, None), (4, "")], "doc_id long, text string")
    assert [(r.doc_id, r.start, r.end) for r in secrets.secrets(table, model).collect()] == [(1, 13, 53)]
    assert secrets.secrets(docs, model).count() == 0 == secrets.secrets(empty, model).count()


def test_short_and_digit_free_secrets_reach_the_forest(spark):
    # Invented passwords, and plain words in their place.
    def password(i, n, letters="abcdefghjkmnpqrstuvwxyzABCDEFGHJKMNPQRSTUVWXYZ"):
        return "".join(random.Random(f"{i} {n}").choices(letters, k=n))

    true = [(1, f'{prose(i, 6)} password = "{password(i, 8 + i % 9)}" {prose(i + 1, 6)}') for i in range(200)]
    false = [(0, f"{prose(i, 6)} password {prose(i + 2, 1)} {prose(i + 2, 6)}") for i in range(200)]
    model = secrets.fit_findings(spark.createDataFrame(true + false, "label int, text string"), trees=20)
    values = [password(999, 8), password(999, 16), password(998, 6) + "7!" + password(997, 3)]
    rows = [(i, f'now password = "{v}" end') for i, v in enumerate(values)] + [(9, f"{prose(5, 9)} password {prose(5, 3)}")]
    found = secrets.secrets(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id, r.start, r.end) for r in found) == [(i, 16, 16 + len(v)) for i, v in enumerate(values)]
    assert [t[:2] for t in secrets.candidates("pwd=hunter2 and monkeys")] == [(4, 11)]


def test_place_rules_for_hosts_with_dashes(spark):
    pages = spark.createDataFrame([(1, "http://www.my-site.com/a"), (2, "http://site.com/my"), (3, "http://my-site.com/")], "page_id long, url string")
    got = urls.judge_urls(pages, (urls.place_rule("block", "my-site.com/"),)).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "allow", 3: "block"}


def test_url_rules_match_a_plain_reading(spark):
    places = [("allow", "com/"), ("block", "shop.com/a/"), ("allow", "www.shop.com/a/b"), ("block", "net/")]
    hosts, paths = ["shop.com", "WWW.shop.COM", "myshop.com", "x.net", "net", "com", "play-casino.org", ""], ["", "/", "/a/", "/a/bc?x=/a/", "/A/", "#/a/", "/a"]
    table = [(i, f"http://{h}{p}") for i, (h, p) in enumerate((h, p) for h in hosts for p in paths)] + [(900, None), (901, "shop.com/a/"), (901, "")]
    rules = (*(urls.place_rule(*p) for p in places), *urls.UNWANTED_HOSTS)
    got = urls.judge_urls(spark.createDataFrame(table, "page_id long, url string"), rules).collect()
    assert len(got) == len(table)
    given = dict(table)
    for r in got:
        rest = (given[r.page_id] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path, host = re.split("[?#]", rest[len(host):])[0], host.lower()
        fit = [(len(p), p, v) for v, p in places if ("." + host).endswith("." + p.split("/")[0]) and path.startswith("/" + p.split("/", 1)[1])]
        verdict = max(fit)[2] if fit else "block" if "casino" in host else "allow"
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, max(fit)[1] if fit else None, verdict), given[r.page_id]
