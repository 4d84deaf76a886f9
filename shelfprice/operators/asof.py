"""As-of lookup: what was known at each moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def as_of(moments: DataFrame, facts: DataFrame, by: list[str], every: str = "month") -> DataFrame:
    """For each distinct (``by``, at) of ``moments``, the ``value`` of the newest fact with the same ``by`` up to then.

    ``facts`` has the columns ``by``, at and value; of equal times the largest value counts,
    and facts without time or value don't. Time is cut into ranges (``every``: week, month,
    quarter or year). Each task walks one range of one key, and what a range ends with is
    handed on to the later ones. So a key with a long past is spread over many tasks.
    Moments before the first fact get null; those with a null key or time get no row.
    """
    known = facts.where(F.col("value").isNotNull() & F.col("at").isNotNull())
    asked = moments.select(*by, "at", F.lit(True).alias("asked")).distinct()
    line = known.select(*by, "at", F.lit(False).alias("asked"), "value").unionByName(asked, allowMissingColumns=True) \
        .withColumn("range", F.trunc(F.col("at").cast("date"), every))
    so_far = Window.partitionBy(*by, "range").orderBy("at", "asked", "value")
    within = line.withColumn("last", F.last("value", ignorenulls=True).over(so_far.rowsBetween(Window.unboundedPreceding, 0)))
    ends = line.groupBy(*by, "range").agg(F.max_by("value", F.when(~F.col("asked"), F.struct("at", "value"))).alias("end"))
    before = Window.partitionBy(*by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    handed = ends.select(*by, "range", F.last("end", ignorenulls=True).over(before).alias("handed"))
    return within.where("asked").join(handed, [*by, "range"]).select(*by, "at", F.coalesce("last", "handed").alias("value"))
