"""Reading loosely typed JSON fields out of a VARIANT product document.

Feeds are probed one field at a time with fallbacks. A fallback is taken when a field
is *falsy*: absent, JSON null, the number 0, false, the empty string, or an empty array
or object. The text ``"0"`` is truthy, so its type matters and plain ``coalesce`` is
not enough. Prices may be numbers or numeric text; other text gives null.

Fields are read in two projections: :func:`probe_fields` first extracts each field
once and records its kind, text, number and length as plain columns; the fallback
rules (:func:`truthy`, :func:`number`, ...) then combine those columns. Keeping the
steps apart keeps each generated method small enough for whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Numeric text as a float parser accepts it: sign, digits with optional '_' groups,
# fraction, exponent, surrounding white space; also inf, infinity and nan.
NUMERIC_TEXT = (
    r"^\s*[+-]?(((\d(_?\d)*)(\.(\d(_?\d)*)?)?|\.\d(_?\d)*)([eE][+-]?\d(_?\d)*)?"
    r"|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])\s*$"
)


def field(doc: Column, path: str) -> Column:
    """The sub-document at ``path`` (``$.a.b[0]``); SQL NULL when the path is absent."""
    return F.try_variant_get(doc, path, "variant")


class Probe:
    """Columns describing one probed field, named ``{name}__{part}``."""

    def __init__(self, name: str):
        self.name = name

    def _c(self, part: str) -> Column:
        return F.col(f"{self.name}__{part}")

    absent = property(lambda self: self._c("absent"))
    is_null = property(lambda self: self._c("null"))
    kind = property(lambda self: self._c("kind"))
    text = property(lambda self: self._c("text"))
    num = property(lambda self: self._c("num"))
    length = property(lambda self: self._c("len"))


def probe_fields(df: DataFrame, doc: Column, paths: dict[str, str], keep: list[str]) -> DataFrame:
    """Extract each field of ``paths`` from ``doc`` and describe it; keep ``keep`` columns."""
    extracted = df.select(*keep, *[field(doc, p).alias(f"_{n}") for n, p in paths.items()])
    cols = []
    for n in paths:
        v = F.col(f"_{n}")
        cols += [
            v.isNull().alias(f"{n}__absent"),
            F.coalesce(F.is_variant_null(v), F.lit(False)).alias(f"{n}__null"),
            F.schema_of_variant(v).alias(f"{n}__kind"),
            F.try_variant_get(v, "$", "string").alias(f"{n}__text"),
            F.try_variant_get(v, "$", "double").alias(f"{n}__num"),
            F.size(F.try_variant_get(v, "$", "array<variant>")).alias(f"{n}__len"),
        ]
    return extracted.select(*keep, *cols)


def truthy(f: Probe) -> Column:
    """Whether a field counts as set: not absent, null, 0, false, '' or empty."""
    return (
        F.when(f.absent | f.is_null, F.lit(False))
        .when(f.kind == "STRING", f.text != "")
        .when(f.kind.startswith("ARRAY"), f.length > 0)
        .when(f.kind.startswith("OBJECT"), f.kind != "OBJECT<>")
        .otherwise(F.coalesce(f.num != 0, F.lit(True)))
    )


def number(f: Probe) -> Column:
    """A field as a double: numbers and booleans directly, numeric text parsed, else null."""
    parsed = F.when(f.text.rlike(NUMERIC_TEXT), F.regexp_replace(F.trim(f.text), "_", "").try_cast("double"))
    return (
        F.when(f.kind == "STRING", parsed)
        .when(f.kind.startswith("ARRAY") | f.kind.startswith("OBJECT"), F.lit(None).cast("double"))
        .otherwise(f.num)
    )


def first_price(candidates: list[Probe], default: Column) -> Column:
    """The first truthy field as a number, else ``default``.

    The choice is made on truthiness alone: a truthy field that is not numeric gives
    null rather than falling through to the next candidate.
    """
    out = default
    for f in reversed(candidates):
        out = F.when(truthy(f), number(f)).otherwise(out)
    return out


def text_field(f: Probe, absent: str = "") -> Column:
    """A field as text: ``absent`` when the key is missing, null when it is JSON null."""
    return F.when(f.absent, F.lit(absent)).when(f.is_null, F.lit(None).cast("string")).otherwise(f.text)


def id_text(f: Probe) -> Column:
    """An id as the feed's text form: '' when absent, 'None' when null, else its text."""
    return F.when(f.absent, F.lit("")).when(f.is_null, F.lit("None")).otherwise(f.text)


def first_text(candidates: list[Probe], last_absent: str = "") -> Column:
    """The first truthy field as text, else the last candidate read as :func:`text_field`."""
    out = text_field(candidates[-1], last_absent)
    for f in reversed(candidates[:-1]):
        out = F.when(truthy(f), f.text).otherwise(out)
    return out


def parse_single_json(text: Column) -> Column:
    """Parse text holding exactly one complete JSON value (nothing after it); else null.

    ``try_parse_json`` alone accepts trailing content, so the text is parsed inside
    ``[<text>, "<end mark>"]``: only a single complete value leaves two elements of which
    the second is the end mark. The mark is the text's own checksum, which the text cannot
    hold itself. NaN, Infinity and repeated object keys are invalid.
    """
    mark = F.md5(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), mark, F.lit('"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    ended = F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == mark
    return F.when((F.size(items) == 2) & ended, F.get(items, F.lit(0)))
