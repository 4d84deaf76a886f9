"""Corpus queries over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm import (best_fit, decontaminate, fingerprints, languages, lexical, packing, pii, quality, sharding, similar,
                            urls)
from shelfprice.llm.common import documents, remainder_of


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; held_out marks the others."""
    docs = documents(spark, root)
    held_out = remainder_of(F.col("doc_id"), 3) == 1
    model = languages.fit_languages(docs.where(~held_out))
    found = languages.language_of(model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters; held_out marks the others."""
    docs = documents(spark, root)
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    held_out = remainder_of(F.col("doc_id"), 4) == 2
    model = quality.fit_quality(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of personal data in every document; places are kind:start:end in characters."""
    found = pii.personal_data(documents(spark, root))
    names = F.array(*[F.lit(k) for k in pii.KINDS])

    def places(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.kind, s.end)))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(number: int, kind: str):
        return F.size(F.filter("fixed", lambda s: s.kind == number)).cast("long").alias(f"n_{kind}")

    counts = [count(i, k) for i, k in enumerate(pii.KINDS)]
    return found.select("doc_id", *counts, F.sha2(places(F.col("fixed")), 256).alias("base_sha256"),
                        places(F.concat("fixed", "learned")).alias("spans"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes when the corpus is packed into sequences of 2048 tokens.

    The vocabulary is ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.token_pieces(documents(spark, root), ranks))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class, number of similar texts and number of copies of every document."""
    return similar.similar_documents(documents(spark, root))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold passages of benchmark items, also with some words replaced."""
    return decontaminate.contaminated(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Whether to keep each page, by rules for places on the web and for unwanted words in host names."""
    places = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
              ("block", "net/es/"), ("block", "net/fr/"))
    rules = (*(urls.place_rule(*p) for p in places), *urls.UNWANTED_HOSTS)
    return urls.judge_urls(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"), rules)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, with their likeness.

    The edited version has its second half replaced by the beginning of the next document,
    by descending id.
    """
    docs = documents(spark, root).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = fingerprints.with_next(docs.withColumn("print", fingerprints.fingerprint(F.col("text"))), "doc_id", ["text", "print"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print") \
        .withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.resemblance(F.col("print"), F.col("next_print")).alias("near_next"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in sixteen shards of nearly equal bytes."""
    placed = sharding.shard_documents(documents(spark, root), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def best_fit_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes when the corpus is packed, best fit first, into sequences of 4096 tokens.

    The vocabulary is ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    words = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return best_fit.pack_best_fit(best_fit.encoded_pieces(documents(spark, root), words))


def documents_for_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that rank highest for the text of each benchmark item."""
    return lexical.best_documents(documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))
