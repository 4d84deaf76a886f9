"""Encoding holds the ids of a bounded part of the texts at once."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd

from shelfprice.llm import packing


def test_ids_of_a_large_batch_come_in_parts(spark, monkeypatch):
    # A made-up tokenizer: one id for each byte.
    monkeypatch.setattr(packing, "tokenizer", lambda _: SimpleNamespace(encode_ordinary=lambda t: [*t.encode()]))
    docs, kept = spark.createDataFrame([], "doc_id long, text string"), []
    monkeypatch.setattr(type(docs), "mapInPandas", lambda df, encode, schema: kept.append(encode) or df)
    packing.token_pieces(docs, "none", keep_ids=True)
    texts = ["a" * 1_000_000, None, "b" * 1_500_000, "", "c" * 3000]
    parts = list(kept[0](iter([pd.DataFrame({"key": range(5), "text": texts})])))
    assert len(parts) == 2 and max(p["length"].sum() for p in parts) < 2_000_000
    ids = pd.concat(parts).groupby("key")["ids"].agg(lambda x: b"".join(bytes(i.astype("u1")) for i in x))
    assert ids.tolist() == [(t or "").encode() + b"\0" for t in texts]
