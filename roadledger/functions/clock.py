"""Column expressions for times of day, timestamps and calendar fields.

All calculations use days and seconds since the Unix epoch, so results are in UTC regardless of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    floor,
    month,
    substring,
    unix_date,
    unix_seconds,
    weekday,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MONTHS_PER_YEAR = 12

_STORED_TIME_PATTERN = r"\A(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def crash_hour() -> Column:
    """Return the hour of ``crash_time``, or null if it is not a valid ``HH:mm:ss``."""
    return when(has_valid_time(), _parse_time_component(1))


def part_of_day() -> Column:
    """Return ``night``, ``rush hour`` or ``day``. Invalid times default to day, the most common."""
    hour = crash_hour()
    is_rush_hour = hour.between(7, 9) | hour.between(16, 18)
    return (
        when(~hour.between(5, 21), "night")
        .when(is_rush_hour, "rush hour")
        .otherwise("day")
    )


def is_weekend() -> Column:
    """Return whether ``crash_date`` is a Saturday or a Sunday."""
    return weekday("crash_date") >= 5


def crash_month_index() -> Column:
    """Return the month of ``crash_date`` as an index that is consecutive across years."""
    return year("crash_date") * MONTHS_PER_YEAR + month("crash_date") - 1


def crash_epoch_seconds() -> Column:
    """Return ``crash_date`` plus ``crash_time`` in epoch seconds, or null without a valid time."""
    midnight_epoch = unix_date("crash_date").cast("bigint") * SECONDS_PER_DAY
    seconds = (
        _parse_time_component(1) * 3600
        + _parse_time_component(4) * 60
        + _parse_time_component(7)
    )
    return when(has_valid_time(), midnight_epoch + seconds)


def has_valid_time() -> Column:
    """Return whether ``crash_time`` exactly matches ``HH:mm:ss``, from 00:00:00 to 23:59:59."""
    return col("crash_time").rlike(_STORED_TIME_PATTERN)


def utc_epoch_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as days since the Unix epoch."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_DAY)


def reporting_delay_days() -> Column:
    """Return the days from ``crash_date`` to the UTC date of ``received_at``; may be negative."""
    return (utc_epoch_day("received_at") - unix_date("crash_date")).cast("int")


def _parse_time_component(position: int) -> Column:
    return substring("crash_time", position, 2).try_cast("int")
