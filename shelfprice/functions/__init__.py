"""Column builders shared by the operators. All are JVM-side expressions, no Python UDFs."""

from shelfprice.functions.rounding import half_up, py_round
from shelfprice.functions.pricing import (
    diff_pct,
    discount_percent,
    is_out_of_stock,
    name_key,
    price_gap,
    price_position,
    short_label,
)
from shelfprice.functions.variants import first_price, text_field, truthy

__all__ = [
    "half_up", "py_round", "diff_pct", "discount_percent", "is_out_of_stock", "name_key",
    "price_gap", "price_position", "short_label", "first_price", "text_field", "truthy",
]
