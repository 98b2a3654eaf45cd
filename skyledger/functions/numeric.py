"""Numeric helpers shared by every model.

Money columns carry two decimals.  Sums of money are taken in whole cents as
64-bit integers: exact, independent of partitioning and summation order, and
still a fixed-width aggregation buffer that stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(c: Column) -> Column:
    """Money value in whole cents (bigint)."""
    return F.round(c * 100).cast("bigint")


def money_sum(c: Column) -> Column:
    """Exact sum of a two-decimal money column; NULL when every value is NULL."""
    return (F.sum(cents(c)) / 100.0).cast("double")


def money_avg(c: Column) -> Column:
    """Mean of a two-decimal money column, from the exact cent sum."""
    n = F.count(c)
    return F.when(n > 0, F.sum(cents(c)) / 100.0 / n)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL unless den > 0."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as double, 0 unless den > 0 (load factor convention)."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def ratio_nonzero(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL (any sign allowed)."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def round_half_up(c: Column, digits: int = 0) -> Column:
    """Round half away from zero at ``digits`` decimals, as double.

    Spark rounds a double through its shortest decimal representation with
    HALF_UP, so 2.675 becomes 2.68 at two digits.
    """
    return F.round(c.cast("double"), digits).cast("double")


def pct(c: Column, digits: int = 1) -> Column:
    """100 × fraction, rounded half away from zero."""
    return round_half_up(c * 100.0, digits)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, as bigint (0 when none)."""
    return F.count(F.when(cond, 1))


def trunc_to_long(c: Column) -> Column:
    """Truncate toward zero to a whole number (bigint)."""
    return c.cast("bigint")
