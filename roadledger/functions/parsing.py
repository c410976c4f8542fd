"""Parse the raw string columns of a download into typed values.

Every parser returns null for invalid input. Values are validated with a regex before each cast,
because Spark's casts accept formats that are invalid in a download (``1d``, ``Infinity``, a bare
year) and because a failing ``try_cast`` incurs the cost of an exception per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    concat_ws,
    lit,
    lpad,
    replace,
    rint,
    substring_index,
    trim,
    when,
)

# Strings that spreadsheet and DataFrame exports use for missing values in CSV files.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)? *\z"
_PLAIN_ID_PATTERN = r"\A\d{1,18}\z"
_MONTH_FIRST_DATE_PATTERN = r"\A *\d\d?/\d\d?/(?!0000)\d{4} *\z"
_ISO_DATE_PATTERN = r"\A *(?!0000)\d{4}-\d\d-\d\d(?:T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{3})?)? *\z"
_HOUR_MINUTE_PATTERN = r"\A(?:[01]?\d|2[0-3]):[0-5]?\d\z"


def parse_text(raw: Column) -> Column:
    """Convert null markers to null, preserving the case and whitespace of other values."""
    return when(~raw.isin(*NULL_MARKERS), raw)


def parse_date(raw: Column) -> Column:
    """Parse a date in ``M/d/yyyy`` or ISO format. ISO values may include a time."""
    hyphenated = replace(trim(raw), lit("/"), lit("-"))
    year = substring_index(hyphenated, "-", -1)
    month_and_day = substring_index(hyphenated, "-", 2)
    year_first = concat_ws("-", year, month_and_day)
    iso_date = when(raw.rlike(_MONTH_FIRST_DATE_PATTERN), year_first).when(
        raw.rlike(_ISO_DATE_PATTERN), raw
    )
    return iso_date.try_cast("date")


def parse_time(raw: Column) -> Column:
    """Normalise an ``H:M`` time of day to the storage format ``HH:mm:ss``."""
    hour = lpad(substring_index(raw, ":", 1), 2, "0")
    minute = lpad(substring_index(raw, ":", -1), 2, "0")
    return when(
        raw.rlike(_HOUR_MINUTE_PATTERN), concat_ws(":", hour, minute, lit("00"))
    )


def parse_decimal(raw: Column) -> Column:
    """Parse a finite decimal number as a double."""
    number = _as_double(raw)
    return when(F.abs(number) < float("inf"), number)


def parse_whole(raw: Column) -> Column:
    """Parse a decimal as a 32-bit integer, rounding half to even. Exports write 1 as ``1.0``."""
    return rint(_as_double(raw)).try_cast("int")


def parse_id(raw: Column) -> Column:
    """Parse and round a decimal to a 64-bit integer. Avoids doubles, where large ids would collide."""
    rounded = bround(raw.try_cast("decimal(38,18)")).try_cast("bigint")
    return when(raw.rlike(_PLAIN_ID_PATTERN), raw.try_cast("bigint")).when(
        raw.rlike(_DECIMAL_PATTERN), rounded
    )


def _as_double(raw: Column) -> Column:
    return when(raw.rlike(_DECIMAL_PATTERN), raw.try_cast("double"))
