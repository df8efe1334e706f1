"""Aggregate measures of the marts.

Money is summed exactly as decimal and only the total is turned into a double, so a sum
never depends on the order in which Spark combines partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_sum(c: str | Column) -> Column:
    """Exact decimal sum (NULL when every input is NULL); cast to double by `as_double`."""
    return F.sum(_c(c))


def money_total(c: str | Column) -> Column:
    """Exact sum of a decimal column as double; NULL when all inputs are NULL."""
    return F.sum(_c(c)).cast("double")


def units_total(c: str | Column) -> Column:
    """Sum of an integer column as bigint; NULL when all inputs are NULL."""
    return F.sum(_c(c).cast("long"))


def distinct_count(c: str | Column) -> Column:
    """Exact number of distinct non-NULL values."""
    return F.count_distinct(_c(c))


def mean(c: str | Column) -> Column:
    """Mean of the non-NULL values as double, from an exact sum; NULL when there are none."""
    return F.try_divide(F.sum(_c(c)).cast("double"), F.count(_c(c)))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as double; NULL when either is NULL or the denominator is 0."""
    return F.try_divide(_c(numerator).cast("double"), _c(denominator))
