"""Rounding helpers.

Money, distances and rates in this model carry at most two decimals, so
means and shares can be computed exactly in integer units (cents, hundredths)
and rounded half away from zero once. Integer sums are also independent of
partitioning and task order, which double sums are not: a re-run on a
different cluster layout gives the same last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_units(col: Column, scale: int = 2) -> Column:
    """A decimal value as a whole number of 10^-scale units (cents for scale 2).

    ``rint`` is exact here: the scaled value lies within rounding noise of a
    whole number, never near a half.
    """
    return F.rint(F.nanvl(col.cast("double"), F.lit(None).cast("double")) * (10**scale)).cast("long")


def rounded_ratio(num: Column, den: Column, dp: int) -> Column:
    """Exact ``num / den`` of two long columns, rounded half away from zero to ``dp`` decimals.

    Integer arithmetic only: |q| = (2|n| + |d|) div 2|d|, with the sign of n/d.
    NULL when either side is NULL or the denominator is 0.
    """
    n = num.cast("long") * (10**dp)
    d = den.cast("long")
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.nullif(F.abs(d), F.lit(0)) * 2)
    return (q * F.signum(n) * F.signum(d)) / F.lit(float(10**dp))


def mean_rounded(col: Column, dp: int, scale: int = 2) -> Column:
    """Aggregate: mean of ``col`` (values with at most ``scale`` decimals), NULLs skipped,
    rounded half away from zero to ``dp`` decimals; NULL for an empty group."""
    units = to_units(col, scale)
    return rounded_ratio(F.sum(units), F.count(units) * (10**scale), dp)


def sum_money(col: Column, scale: int = 2) -> Column:
    """Aggregate: exact sum of a value with at most ``scale`` decimals, as a double."""
    return F.sum(to_units(col, scale)) / F.lit(float(10**scale))


def pct_rounded(part: Column, whole: Column, dp: int = 2) -> Column:
    """``100 * part / whole`` for counts, rounded half away from zero; NULL when whole is 0."""
    return rounded_ratio(part.cast("long") * 100, whole, dp)
