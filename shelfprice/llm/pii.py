"""Personal data: fixed patterns, and identifiers learned from the words around them.

E-mail addresses, IP addresses, payment cards and phone numbers are found by their form.
They also serve as seeds. The two words before a seed are a lexical pattern; a pattern
that leads to many different seeds of one kind, and to little else, vouches for the other
identifiers that follow it. Confidence passes between patterns and identifiers over their
graph for a few rounds, and well-supported identifiers are reported wherever they stand
behind a trusted pattern.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfprice.llm.common import small_side, stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A match can only begin where a run of digits begins, so long runs are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Other things that may be an identifier: a token with a digit, and groups of digits that go on from it.
_TOKEN = re.compile(r"(?<![\w@.+-])[\w@.+-]*[0-9][\w@.+-]*")
_GROUPS = re.compile(r"(?:(?<=[0-9])[ ()-]{1,4}+[0-9]++(?:[.-][0-9]++)*+(?![\w@+]))*+")
_WORD = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the checksum of payment cards."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            done = m.end()


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, number of the kind) of all personal data recognisable by its form, in order.

    Offsets count characters. Spans of one kind do not overlap; those of different kinds may.
    """
    spans = [(a, b, 0) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        if 14 <= m.end() - m.start() and 14 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
            spans.append((m.start(), m.end(), 2))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), m.end(), 3))
    return sorted(spans)


class _WordsBefore:
    """The two words before a position of a text, lower-cased; None if there are fewer."""

    def __init__(self, text: str):
        self.text, self.spans = text, None

    def __call__(self, at: int) -> str | None:
        if self.spans is None:
            self.spans = [m.span() for m in _WORD.finditer(self.text)]
        known = bisect_left(self.spans, (at,))
        if known < 2:
            return None
        return " ".join(self.text[a:min(b, at)] for a, b in self.spans[known - 2:known]).lower()


def _value(text: str) -> str:
    """What tells values apart: the value in lower case, or a checksum of a long one."""
    return text.lower() if len(text) <= 64 else hashlib.sha256(text.lower().encode("utf-8", "replace")).hexdigest()


def _whole_number(text: str, start: int, end: int, limit: int) -> tuple[int, int]:
    """Extend a token by the groups of digits after it, up to ``limit``, and by brackets that would stay half open."""
    end = _GROUPS.match(text, end, limit).end()
    depth = text.count("(", start, end) - text.count(")", start, end)
    if depth < 0 and text[start - 1:start] == "(":
        start -= 1
    elif depth > 0 and text[end:end + 1] == ")":
        end += 1
    return start, end


def mentions(text: str) -> list[dict]:
    """All fixed spans, and other tokens and numbers with a digit (kind -1), with the pattern before each."""
    spans, pattern = fixed_spans(text), _WordsBefore(text)
    found = [{"start": a, "end": b, "kind": k, "pattern": pattern(a), "value": _value(text[a:b])}
             for a, b, k in spans]
    at = done = 0
    while m := _TOKEN.search(text, done):
        start, done = m.span()
        while at < len(spans) and spans[at][1] <= start:
            at += 1
        if any(a < done and b > start for a, b, _ in spans[max(0, at - 2):at + 4]):
            continue
        start, done = _whole_number(text, start, done, min((a for a, _, _ in spans[at:at + 4] if a >= done), default=len(text)))
        if before := pattern(start):
            found.append({"start": start, "end": done, "kind": -1, "pattern": before, "value": _value(text[start:done])})
    return found


_MENTION = "array<struct<start:long,end:long,kind:int,pattern:string,value:string>>"


def trusted_patterns(found: DataFrame, seeds: int = 5, confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """(pattern, kind) of the patterns that lead to personal data of one kind.

    ``found`` has one row per mention: pattern, value, kind. A pattern needs at least
    ``seeds`` different values of the kind, weighted by confidence, and these must be the
    share ``confidence`` of all different values behind it. A value's confidence is that
    of at least one of its patterns being right.
    """
    edges = found.where(F.col("pattern").isNotNull()).groupBy("pattern", F.xxhash64("value").alias("value")) \
        .agg(F.max("kind").alias("kind"))
    # A pattern with fewer different values than the minimum can never be trusted.
    busy = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("values")).where(F.col("values") >= seeds)
    edges = stored(edges.join(busy, "pattern"))
    known = edges.where("kind >= 0").select("pattern", "value", "values", "kind", F.lit(1.0).alias("weight"))
    unknown = edges.where("kind < 0").select("pattern", "value", "values")
    trusted, weighted = None, known
    for _ in range(rounds):
        trusted = weighted.groupBy("pattern", "kind").agg(F.sum("weight").alias("mass"), F.first("values").alias("values")) \
            .select("pattern", "kind", "mass", (F.col("mass") / F.col("values")).alias("share")) \
            .where((F.col("mass") >= seeds) & (F.col("share") >= confidence))
        trusted = stored(trusted)
        doubt = F.sum(F.log(F.greatest(1 - F.col("share"), F.lit(1e-6))))
        belief = unknown.join(trusted, "pattern").groupBy("value", "kind").agg((1 - F.exp(doubt)).alias("weight"))
        weighted = known.unionByName(unknown.join(belief, "value"))
    return trusted.select("pattern", "kind")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text", seeds: int = 5,
                  confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """One row per input row: its key, ``row_key``, and its fixed and learned spans.

    ``fixed`` and ``learned`` are arrays of (start, end, kind number), ordered by start.
    ``row_key`` is a hash of key and text. A null text counts as empty and has no spans.
    A learned span never overlaps a fixed one.
    """

    @F.pandas_udf(_MENTION)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: mentions(t or ""))

    rows = stored(docs.select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("row_key"),
                              find(F.col(text)).alias("found")))
    each = rows.select("row_key", F.explode("found").alias("m")).select("row_key", "m.*")
    trusted = trusted_patterns(each, seeds, confidence, rounds)
    extra = each.where("kind < 0").drop("kind").join(small_side(trusted), "pattern") \
        .groupBy("row_key").agg(F.sort_array(F.collect_set(F.struct("start", "end", "kind"))).alias("learned"))
    fixed = F.transform(F.filter("found", lambda m: m.kind >= 0),
                        lambda m: F.struct(m.start.alias("start"), m.end.alias("end"), m.kind.alias("kind")))
    none = F.array().cast("array<struct<start:long,end:long,kind:int>>")
    return rows.select("key", "row_key", fixed.alias("fixed")).join(small_side(stored(extra)), "row_key", "left") \
        .select(F.col("key").alias(key), "row_key", "fixed", F.coalesce("learned", none).alias("learned"))


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The same rows and columns, with each piece of personal data replaced by its kind, as in ``[email]``.

    Overlapping spans are replaced as one, named for the first. Null texts stay null.
    """
    found = personal_data(docs, key, text)
    spans = found.select("row_key", F.concat("fixed", "learned").alias("spans")).where(F.size("spans") > 0) \
        .dropDuplicates(["row_key"])

    @F.pandas_udf("string")
    def replace(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or s is None else _replaced(t, s) for t, s in zip(texts, spans)], dtype=object)

    named = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col(key), F.col(text)).alias("row_key")) \
        .join(small_side(stored(spans)), "row_key", "left")
    clean = replace(F.col("row")[text], F.col("spans"))
    return named.select(*[clean.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def _replaced(text: str, spans) -> str:
    out, at = [], 0
    for s in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if s[0] >= at:
            out += [text[at:s[0]], f"[{KINDS[s[2]]}]"]
        at = max(at, s[1])
    return "".join(out) + text[at:]
