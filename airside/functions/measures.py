"""Ratios and aggregates shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null on division by zero.

    Dividing last gives equal fractions identical results, preserving ties and expected rounding.
    """
    return F.try_divide(F.try_multiply(numerator, F.lit(100.0)), denominator)


def zero_if_null(column: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(column, F.lit(0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return zero_if_null(F.sum(column))


def row_count(alias: str) -> Column:
    """Return the row count as a column named ``alias``."""
    return F.count("*").alias(alias)
