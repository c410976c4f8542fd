"""Parse CSV text stored in a string column.

Spark's CSV source requires all files to share one header, and neither it nor ``from_csv`` reports
a record's field count. Each landed file has its own header, so these files are parsed here.
The patterns use possessive quantifiers, so they run in linear time and constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    when,
)

# A field with an escaped (doubled) quote is matched as two adjacent quoted segments.
_FIELD_PATTERN = r'(?:"[^"]*+")*+[^,\r\n]*+'
_STRICT_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,\r\n]*+)'
# A record cannot start at a line terminator or at the leading byte order mark.
_RECORD_PATTERN = rf"(?!\A\uFEFF)(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def csv_records(text: Column) -> Column:
    """Split CSV text into records, including the header. Empty lines are skipped."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def csv_header(text: Column) -> Column:
    """Return the first record's fields, or null if there is none, without scanning the rest."""
    return csv_fields(regexp_substr(text, lit(_RECORD_PATTERN)))


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def is_well_formed(text: Column) -> Column:
    """Return whether a file has no unclosed quote, text after a closing quote or unquoted bare CR."""
    return text.rlike(
        rf"\A\uFEFF?+{_STRICT_FIELD_PATTERN}(?:(?:,|\r?\n){_STRICT_FIELD_PATTERN})*+\z"
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)
