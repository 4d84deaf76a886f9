"""Price, gap, position and label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.rounding import py_round

# Default tolerance, in currency units, below which two prices count as similar.
POSITION_TOLERANCE = 2
# Stock texts meaning "unavailable" in either retailer's vocabulary: 'OUT' in any case, or 'หมด'.
OUT_OF_STOCK_PATTERN = "(?i)OUT|หมด"

HOME_DEARER = "home_dearer"
HOME_CHEAPER = "home_cheaper"
SIMILAR = "similar"


def discount_percent(regular: Column, final: Column) -> Column:
    """(regular - final) / regular x 100 to two places when regular > 0, else 0 (doubles)."""
    return F.when(regular > 0, py_round((regular - final) / regular * F.lit(100.0), 2)).otherwise(F.lit(0.0))


def price_gap(home_price: Column, rival_price: Column) -> Column:
    """Home price minus rival price, exact in decimal; positive means home is dearer."""
    return (home_price - rival_price).cast("decimal(11,2)")


def price_position(gap: Column, tolerance: float = POSITION_TOLERANCE) -> Column:
    """'home_dearer' above the tolerance, 'home_cheaper' below minus it, else 'similar'."""
    return (
        F.when(gap > F.lit(tolerance), F.lit(HOME_DEARER))
        .when(gap < F.lit(-tolerance), F.lit(HOME_CHEAPER))
        .otherwise(F.lit(SIMILAR))
    )


def diff_pct(price_diff: Column, rival_final: Column) -> Column:
    """The gap over the rival price x 100 to one place (binary, ties to even); 0 if the rival price is 0."""
    d = price_diff.cast("double")
    r = rival_final.cast("double")
    return F.when(r == 0, F.lit(0.0)).otherwise(py_round(d / r * F.lit(100.0), 1))


def is_out_of_stock(stock_status: Column, pattern: str = OUT_OF_STOCK_PATTERN) -> Column:
    """Substring test for an unavailable status; a null status is not out of stock."""
    return F.coalesce(stock_status.rlike(pattern), F.lit(False))


def name_key(name: Column, n: int = 10) -> Column:
    """The first ``n`` code points of a name, untrimmed and case-sensitive."""
    return F.substring(name, 1, n)


def short_label(name: Column, n: int = 30) -> Column:
    """The first ``n`` code points of a name, for chart labels."""
    return F.substring(name, 1, n)


def money_text(x: Column) -> Column:
    """A decimal amount with its two places ('45.00'), or 'None' when null."""
    return F.coalesce(x.cast("string"), F.lit("None"))
