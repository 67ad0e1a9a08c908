"""Exact duration and rounding expressions.

Reports round ratios half up. Rounding a double such as 1.005 is not exact, so
ratios of whole numbers are rounded in integer arithmetic and only the result
becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; NULL if either is NULL."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds between two instants over 60, rounded half up to 2 decimals.

    A whole number of seconds over 60 never lies exactly halfway at the third
    decimal, so rounding the double is exact here.
    """
    return F.round(seconds_between(start, end) / F.lit(60.0), 2)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds between two instants over 3600, unrounded."""
    return seconds_between(start, end) / F.lit(3600.0)


def round_ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly.

    Both inputs are whole numbers (counts, sums of whole seconds). The result
    is a double; NULL when the denominator is 0 or NULL.
    """
    scale = 10**digits
    n = numerator.cast("decimal(25,0)")
    d = denominator.cast("decimal(25,0)")
    x = F.abs(n) * F.lit(2 * scale) + F.abs(d)
    y = F.abs(d) * F.lit(2)
    # x less its remainder is a multiple of y, so the decimal division is exact at any size.
    rounded = ((x - F.pmod(x, y)) / F.nullif(y, F.lit(0))).cast("decimal(38,0)")
    signed = F.when((n < 0) != (d < 0), -rounded).otherwise(rounded)
    return F.when(d != 0, signed.cast("double") / F.lit(float(scale)))


def percentage(part: Column, whole: Column, digits: int = 2) -> Column:
    """100 * part / whole, rounded half up to ``digits`` decimals."""
    return round_ratio(part.cast("decimal(22,0)") * F.lit(100), whole, digits)
