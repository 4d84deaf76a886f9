"""All stages of the corpus pipeline over small made-up rows."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

import corpus_pipeline
from shelfprice.llm import decontaminate
from shelfprice.llm.packing import tokenizer
from tests.llm.test_corpus import prose

COLUMNS = "doc_id long, text string, lang string, key string"


@pytest.fixture
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def test_each_stage_takes_effect_and_clean_documents_stay(spark, vocabulary, scratch):
    texts = {i: prose(i, 80) for i in range(40)}
    item = prose(900, 20)
    texts |= {50: texts[3], 51: texts[4].replace(texts[4].split()[40], "changed", 1), 52: f"{prose(52, 30)} {item} {prose(53, 30)}",
              53: "Привет мир, это другой язык. " * 9, 54: None, 55: "", 56: f"{prose(56, 40)} a.b@c.de {prose(57, 40)}", 57: prose(58, 4000)}
    rows = [(i, t, "en" if i < 40 else None, "k") for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[5]], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    # The common phrase of two words must not drop the documents that hold it.
    phrase = " ".join(texts[7].split()[:2])
    spark.createDataFrame([(1, item), (2, phrase), (3, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch).orderBy("doc_id", "piece").collect()
    assert {p.doc_id for p in pieces} == {*range(40), 56, 57}
    for key in {p.doc_id for p in pieces}:
        ids = [i for p in pieces if p.doc_id == key for i in p.ids]
        assert ids.pop() == 0 and vocabulary.decode(ids) == texts[key].replace("a.b@c.de", "[email]")
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and p.length == len(p.ids) <= 2048
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 2048


def test_an_empty_corpus_gives_an_empty_result(spark, vocabulary, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()


def test_short_items_are_reported_but_drop_nothing(spark):
    docs = spark.createDataFrame([(1, "Rain over Paris today"), (2, prose(1, 30))], "doc_id long, text string")
    items = spark.createDataFrame([(1, "Paris"), (2, " ".join(prose(1, 30).split()[5:10]))], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.contaminated(docs, items).collect()} == {(1, 1), (2, 2)}
    assert [r.doc_id for r in decontaminate.without_leaks(docs, items).collect()] == [1]
