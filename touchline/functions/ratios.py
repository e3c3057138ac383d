"""Exact rounding of integer ratios, half away from zero.

Floating point rounding gets ties wrong (1001/2000 is 0.50049999... as a double),
and an average of decimals is rounded to six places before it can be rounded
again. Ratios are therefore rounded from the integer numerator and denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """numerator / denominator rounded half away from zero to `places` decimals.

    Both inputs are integers; the result is a double, NULL when the denominator
    is NULL or zero.
    """
    scale = 10 ** places
    n = numerator.cast("long")
    d = F.when(denominator.cast("long") != 0, denominator.cast("long"))
    top = F.abs(n) * (2 * scale) + F.abs(d)
    bottom = F.abs(d) * 2
    quotient = (top - F.pmod(top, bottom)) / bottom
    sign = F.signum(n) * F.signum(d)
    return F.when(d.isNotNull() & n.isNotNull(),
                  F.when(sign < 0, -quotient).otherwise(quotient) / scale)


def sql_rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    """DuckDB text for rounded_ratio."""
    scale = 10 ** places
    n, d = f"CAST({numerator} AS BIGINT)", f"NULLIF(CAST({denominator} AS BIGINT), 0)"
    q = f"((abs({n}) * {2 * scale} + abs({d})) // (2 * abs({d})))"
    return f"(CAST(sign({n}) * sign({d}) * {q} AS DOUBLE) / {scale})"
