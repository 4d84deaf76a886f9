"""Which fields the feeds' products carry, and when that changes."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from shelfprice.sources.payloads import extract_api_products, extract_page_products

_TYPES = {dict: "object", list: "array", str: "string", int: "number", float: "number", bool: "boolean", type(None): "null"}


def json_fields(document: str) -> list[tuple[str, str]]:
    """Each (field, type) that occurs in a JSON object, sorted: ``a.b`` is a key in an object, ``a[]`` an array's element."""
    found, waiting = set(), [("", json.loads(document))]
    while waiting:
        path, value = waiting.pop()
        if path:
            found.add((path, _TYPES[type(value)]))
        if isinstance(value, dict):
            waiting += [(f"{path}.{key}" if path else key, inner) for key, inner in value.items()]
        elif isinstance(value, list):
            waiting += [(f"{path}[]", inner) for inner in value]
    return sorted(found)


_FIELDS = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("json_type", T.StringType())]))


@F.pandas_udf(_FIELDS)
def fields_of(documents: pd.Series) -> pd.Series:
    return documents.map(lambda d: [{"field": f, "json_type": t} for f, t in json_fields(d)])


def feed_schema_changes(payloads: DataFrame, home: str = "home", rival: str = "rival") -> DataFrame:
    """Per day and retailer, the fields and types that the products carry, and what appeared or vanished.

    ``share`` is the part of the day's products with that field and type. ``status`` compares
    with the retailer's previous day that has products: new, kept or gone; it is null on the
    first day. Products are counted by their set of fields first, since few sets occur.
    Payloads of unknown capture time belong to no day.
    """
    products = extract_api_products(payloads, home).unionByName(extract_page_products(payloads, rival))
    objects = products.where(F.schema_of_variant("product").startswith("OBJECT") & F.col("captured_at").isNotNull())
    day = ["source", "capture_date"]
    shapes = objects.select("source", F.to_date("captured_at").alias("capture_date"), fields_of(F.to_json("product")).alias("fields")) \
        .groupBy(*day, "fields").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    order = Window.partitionBy("source").orderBy("capture_date")
    days = shapes.groupBy(*day).agg(F.sum("n").alias("total")).select(
        *day, "total", F.lag("capture_date").over(order).alias("previous"), F.lead("capture_date").over(order).alias("next"))
    counts = shapes.select(*day, "n", F.inline("fields")).groupBy(*day, "field", "json_type").agg(F.sum("n").alias("products"))
    # Every field tells its own day that it occurs, and the next day that it did.
    told = counts.join(days.select(*day, "next"), day)
    before = told.where("next is not null").select("source", F.col("next").alias("capture_date"), "field", "json_type", F.lit(True).alias("before"))
    both = counts.join(before, [*day, "field", "json_type"], "full").join(days, day)
    status = F.when(F.col("products").isNull(), "gone").when(F.col("before"), "kept").when(F.col("previous").isNotNull(), "new")
    products = F.coalesce("products", F.lit(0))
    return both.select("capture_date", "source", "field", "json_type", products.cast("long").alias("products"),
                       (products / F.col("total")).alias("share"), status.alias("status"))
