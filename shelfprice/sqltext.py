"""Helpers for the plain-SQL statements of results that accompany the operators.

The statements are written for DuckDB. :func:`py_round_sql` states in SQL the same
rounding as :func:`shelfprice.functions.rounding.py_round`: a double rounded on its
exact binary value with ties to even.
"""


def py_round_sql(expr: str, places: int) -> str:
    m = f"{float(10 ** places)!r}"
    x = f"CAST(({expr}) AS DOUBLE)"
    p = f"({x} * {m})"
    c = f"({x} * 134217729.0)"
    hi = f"({c} - ({c} - {x}))"
    err = f"(({hi} * {m} - {p}) + ({x} - {hi}) * {m})"
    r = f"round_even({p}, 0)"
    lower = f"(CASE WHEN {r} < {p} THEN {r} ELSE {r} - 1.0 END)"
    tie = f"(abs({p} - {r}) = 0.5)"
    return (f"((CASE WHEN {tie} AND {err} > 0 THEN {lower} + 1.0 WHEN {tie} AND {err} < 0 THEN {lower} "
            f"ELSE {r} END) / {m})")
