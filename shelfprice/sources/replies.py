"""A store of model replies, so that no prompt is paid for twice."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.operators.prompts import complete_prompts
from shelfprice.session import checkpoint_root, path_exists
from shelfprice.sources.store import path

_REPLIES = "prompt_hash string, reply string, error string"


def stored_replies(spark: SparkSession, root: str, prompts: DataFrame, client: Callable[[str], str], retries: int = 1,
                   partitions: int = 64, wave: int = 10_000) -> DataFrame:
    """``prompts`` with ``reply`` and ``error``, like :func:`complete_prompts`, asking only what has no stored reply.

    Replies are kept under ``replies/`` by a hash of the prompt, and equal prompts are asked
    once. About ``wave`` prompts are asked at a time and stored before the next ones, so a
    run that was cut short goes on where it stopped and a lost task repeats only its own
    calls. Failed calls are tried again by the next run. A null prompt is not asked.
    """
    checkpoint_root(spark)
    log = path(root, "replies")
    asked = prompts.withColumn("prompt_hash", F.sha2("prompt", 256)).checkpoint()
    missing = asked.where(F.col("prompt").isNotNull()).groupBy("prompt_hash").agg(F.first("prompt").alias("prompt"))
    if path_exists(spark, log):
        held = spark.read.schema(_REPLIES).parquet(log).where(F.col("reply").isNotNull())
        missing = missing.join(held, "prompt_hash", "left_anti")
    missing = missing.select("prompt_hash", "prompt").checkpoint()
    run, waves = uuid.uuid4().hex, ceil(missing.count() / wave)
    for number in range(waves):
        part = missing.where(F.pmod(F.xxhash64("prompt_hash"), F.lit(waves)) == number)
        complete_prompts(part, client, retries, partitions).select("prompt_hash", "reply", "error") \
            .write.mode("append").parquet(path(log, f"run_id={run}"))
    if not path_exists(spark, log):
        return asked.drop("prompt_hash").withColumns({"reply": F.lit(None).cast("string"), "error": F.lit(None).cast("string")})
    replies = spark.read.schema(f"{_REPLIES}, run_id string").parquet(log).where(F.col("reply").isNotNull() | (F.col("run_id") == run)) \
        .groupBy("prompt_hash").agg(F.max("reply").alias("reply"), F.max("error").alias("error"))
    return asked.join(replies, "prompt_hash", "left").drop("prompt_hash")
