"""Rounding that matches the two conventions in the data.

Feed-side figures (discount percent, gap percent, KPI labels) are rounded the way a
binary double is rounded to ``places`` decimals on its exact value with ties to even:
3.125 gives 3.12 and 2.675 gives 2.67. Neither ``round`` nor ``bround`` does that on
doubles, so :func:`py_round` detects exact ties with an error-free product (Dekker's
split of the double) and falls back to ``rint`` otherwise.

Stored money is rounded half away from zero on the shortest decimal that reads back
as the same double (2.675 gives 2.68), which is what a cast to decimal does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def py_round(x: Column, places: int) -> Column:
    """Round a double to ``places`` decimals on its exact binary value, ties to even."""
    x = x.cast("double")
    m = float(10 ** places)
    p = x * F.lit(m)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    # p + err is exactly x * m; only the sign of err matters.
    err = (hi * F.lit(m) - p) + (x - hi) * F.lit(m)
    r = F.rint(p)
    tie = F.abs(p - r) == F.lit(0.5)
    lower = F.when(r < p, r).otherwise(r - F.lit(1.0))
    rounded = (
        F.when(tie & (err > 0), lower + F.lit(1.0))
        .when(tie & (err < 0), lower)
        .otherwise(r)
    )
    return rounded / F.lit(m)


def half_up(x: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to a decimal(precision, scale); null when it does not fit."""
    return x.try_cast(T.DecimalType(precision, scale))
