"""Normalisation of free-text fields in collision reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

# The normalised placeholder that officers enter when they report no contributing factor.
UNSPECIFIED_FACTOR = "unspecified"

VEHICLE_TYPE_COLUMNS = tuple(f"vhc_{slot}_code" for slot in range(1, 5))
FACTOR_COLUMNS = tuple(f"contr_f_vhc_{slot}" for slot in range(1, 5))


def tidy(text: Column | str) -> Column:
    """Lowercase, trim and collapse repeated spaces. Return null if the result is empty."""
    trimmed = trim(text)
    # Few values contain repeated spaces, so most rows skip the regex.
    collapsed = when(trimmed.contains("  "), regexp_replace(trimmed, " +", " "))
    return lower(collapsed.when(trimmed != "", trimmed))


def listed_vehicle_count() -> Column:
    """Count the non-null values in a crash row's four vehicle type columns."""
    return sum(isnotnull(name).cast("int") for name in VEHICLE_TYPE_COLUMNS)


def named_factor(factor: Column | str) -> Column:
    """Return the normalised contributing factor, or null if it is missing or unspecified."""
    return nullif(tidy(factor), lit(UNSPECIFIED_FACTOR))
