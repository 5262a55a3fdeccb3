"""Exact integer arithmetic for money means and rates.

Means of cents are rounded half away from zero with integer division, so the
result never depends on an intermediate decimal scale or on floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncated toward zero; NULL when ``b`` is 0 or NULL."""
    return F.call_function("div", a.cast("bigint"), F.nullif(b.cast("bigint"), F.lit(0)))


def cents(col: Column) -> Column:
    """A two-place decimal as whole cents (bigint)."""
    return (col * F.lit(100)).cast("bigint")


def rounded_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` of two integers, rounded half away from zero."""
    s = numerator.cast("bigint")
    n = denominator.cast("bigint")
    return F.signum(s).cast("bigint") * int_div(F.abs(s) * 2 + n, n * 2)


def mean_to_cents(total_cents: Column, count: Column) -> Column:
    """The exact mean of values given in cents, rounded half-up to a decimal(10,2).

    NULL when there are no values or the mean does not fit.
    """
    return (rounded_ratio(total_cents, count).cast("decimal(20,0)") / F.lit(100)).try_cast("decimal(10,2)")
