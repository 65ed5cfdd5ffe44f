"""Arithmetic and aggregation helpers shared by the cleaned tables and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

#: Tolerance within which monetary amounts are considered equal.
HALF_CENT = 0.005


def zero_if_null(column: Column | str) -> Column:
    """Replace nulls in ``column`` with 0."""
    return coalesce(column, lit(0))


def sum_or_zero(column: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return zero_if_null(F.sum(column))


def sum_where(condition: Column, column: Column | str) -> Column:
    """Return the sum of ``column`` over rows matching ``condition``, or 0 if there are none."""
    return sum_or_zero(
        when(condition, col(column) if isinstance(column, str) else column)
    )


def weighted_mean(value: str, weight: str) -> Column:
    """Return the mean of ``value`` weighted by ``weight``, or null if the weights sum to 0."""
    return try_divide(F.sum(col(value) * col(weight)), F.sum(weight))


def prorate(amount: str, part: str, whole: str) -> Column:
    """Prorate ``amount`` by ``part / whole``, returning null if ``whole`` is 0."""
    return col(amount) * try_divide(part, whole)
