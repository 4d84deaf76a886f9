"""URL filtering with pattern rules that are indexed by their rarest word.

A rule is a regular expression together with words that every matching URL contains. The
rule is filed under the word that is rarest among the URLs at hand. A URL fetches the rules
filed under its own words, and only these run their expressions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfprice.llm.common import small_side, stored

_SPLIT = r"[^a-z0-9]+"


@dataclass(frozen=True)
class Rule:
    """A verdict for URLs whose host, a slash and the path match ``pattern`` and contain ``words``.

    A host holds no slash, so the first one in this text ends the host.

    Of several matching rules the one with the highest ``rank`` decides, then the smallest name.
    """

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int = 0
    place: bool = False


def place_rule(verdict: str, place: str) -> Rule:
    """A rule for a host, its subdomains and all paths that begin as given: ``example.com/en/``."""
    host, slash, path = place.partition("/")
    # A path may go on in the middle of its last word, so only the host's words are certain.
    words = tuple(w for w in re.split(_SPLIT, host.lower()) if w)
    quoted = host.lower().replace(".", r"\.")
    return Rule(place, verdict, rf"^(?:[^/]*\.)?{quoted}/\Q{slash}{path}\E", words, 1000 + len(place), True)


# Words in host names that mark gambling, drug shops, adult pages and advertising networks.
UNWANTED = ("casino", "poker", "bets", "betting", "jackpot", "pills", "viagra", "porn", "xxx", "ads", "adserver", "doubleclick")
UNWANTED_HOSTS = tuple(Rule(f"host word {w}", "block", rf"^[^/]*\b{w}\b[^/]*/", (w,)) for w in UNWANTED)


def host_of(url: Column) -> Column:
    """The host with A-Z in lower case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null URL or one without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?s:.*?)://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = UNWANTED_HOSTS, key: str = "page_id", url: str = "url",
               otherwise: str = "allow") -> DataFrame:
    """One row per input row: key, host, path, ``rule`` (name of the deciding place rule) and verdict.

    A URL that no rule matches gets the verdict ``otherwise``. ``rule`` is null if another
    kind of rule, or none, decided. Rows with the same key and URL share one judgement.
    """
    spark: SparkSession = pages.sparkSession
    rows = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    places = stored(rows.select("host", "path").distinct().withColumn("id", F.monotonically_increasing_id()))
    words = places.select("id", "host", "path", F.explode(F.array_distinct(
        F.split(F.lower(F.concat_ws(" ", "host", "path")), _SPLIT))).alias("word"))
    table = spark.createDataFrame([(r.name, r.verdict, r.pattern, list(r.words), r.rank, r.place) for r in rules],
                                  "name string, verdict string, pattern string, words array<string>, rank int, place boolean")
    wanted = table.select(F.explode("words").alias("word")).distinct()
    seen = words.join(F.broadcast(wanted), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("urls"))
    # A rule with a word that no URL has cannot match and is filed under that word all the same.
    filed = table.withColumn("word", F.explode("words")).join(seen, "word", "left") \
        .groupBy("name", "verdict", "pattern", "rank", "place") \
        .agg(F.min_by("word", F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("word"))
    matched = words.join(small_side(stored(filed)), "word") \
        .where(F.expr("concat(host, '/', path) rlike pattern"))
    best = matched.groupBy("id").agg(F.min(F.struct(-F.col("rank"), "name", "verdict", "place")).alias("best"))
    judged = places.join(best, "id", "left").select(
        "host", "path", F.when(F.col("best.place"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
    return rows.join(judged, ["host", "path"]).select(F.col("key").alias(key), "host", "path", "rule", "verdict")
