"""Casualty, age and ratio metric definitions shared by all reports."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    lit,
    nullif,
    when,
    year,
)

MAX_AGE = 120
MIN_MODEL_YEAR = 1900


def zero_if_null(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def total(number: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return zero_if_null(F.sum(number))


def totals(*column_names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def percent(count: Column, total_count: Column) -> Column:
    """Return ``count`` as a percentage of ``total_count``, or null if ``total_count`` is 0.

    Rounds to two decimals using integer arithmetic, so ties always round away from zero.
    """
    divisor = nullif(total_count * 2, lit(0))
    basis_points = call_function("div", F.abs(count) * 20_000 + total_count, divisor)
    return when(count < 0, -basis_points).otherwise(basis_points) / 100


def meets_min_share(
    count: Column, total_count: Column | int, min_share: Fraction
) -> Column:
    """Return whether ``count`` is at least ``min_share`` of the total, using exact integer arithmetic."""
    return count * min_share.denominator >= total_count * min_share.numerator


def is_harmful() -> Column:
    """Return whether a crash row reports anyone injured or killed. Never null."""
    return (zero_if_null("injured") > 0) | (zero_if_null("killed") > 0)


def casualty_count() -> Column:
    """Return ``injured`` plus ``killed`` for a crash row, treating null or negative values as 0."""
    return greatest("injured", lit(0)).cast("bigint") + greatest("killed", lit(0))


def is_casualty() -> Column:
    """Return whether the person was injured or killed."""
    return col("person_inj").isin("Injured", "Killed")


def known_age() -> Column:
    """Return the person's age, or null if it is missing or out of range."""
    return when(col("age").between(0, MAX_AGE), col("age"))


def has_plausible_model_year() -> Column:
    """Return whether the model year fits the crash date, allowing next year's models sold early."""
    return col("vhc_year").between(MIN_MODEL_YEAR, year("crash_date") + 1)
