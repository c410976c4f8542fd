"""Data quality audits of the rows a load drops and the values it fails to parse."""

from __future__ import annotations

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from roadledger.functions.parsing import parse_date, parse_id, parse_text, parse_time
from roadledger.loading.ingest import get_loadable_rows
from roadledger.operators.columns import with_column_no_inline
from roadledger.operators.years import filter_by_years
from roadledger.sources.datasets import (
    DECIMAL,
    REPORTING_YEARS,
    TIME,
    INTEGER,
    Dataset,
    Field,
)
from roadledger.sources.tables import Records

BAD_DATE = "bad_date"
OUT_OF_RANGE = "out_of_range"


def with_drop_reason(raw: DataFrame, years: Collection[int]) -> DataFrame:
    """Add ``drop_reason``: why a load of ``years`` drops the row, or null if it keeps it."""
    year = col("parsed_year")
    reason = when(year.isNull(), BAD_DATE).when(~year.isin(*years), OUT_OF_RANGE)
    return (
        with_column_no_inline(raw, "parsed_year", F.year(parse_date(col("crash_date"))))
        .withColumn("drop_reason", reason)
        .drop("parsed_year")
    )


def audit_downloads(
    downloads: Records, years: Collection[int] = REPORTING_YEARS
) -> DataFrame:
    """Return reconciliation counts for the downloaded rows, one row per dataset.

    ``rows_read`` is the sum of ``bad_date``, ``out_of_range`` and ``loaded``. Of the loaded rows,
    ``bad_time`` have a missing or invalid time, and ``bad_int`` have an unparseable integer.
    """

    def audit_dataset(dataset: Dataset, raw: DataFrame) -> DataFrame:
        reason = col("drop_reason")
        is_loaded = reason.isNull()
        has_bad_int = reduce(
            operator.or_, map(_is_unparseable, dataset.fields_of(INTEGER))
        )
        return with_drop_reason(raw, years).agg(
            count("*").alias("rows_read"),
            count_if(reason == BAD_DATE).alias("bad_date"),
            count_if(reason == OUT_OF_RANGE).alias("out_of_range"),
            count_if(is_loaded).alias("loaded"),
            count_if(is_loaded & parse_time(col("crash_time")).isNull()).alias(
                "bad_time"
            ),
            count_if(is_loaded & has_bad_int).alias("bad_int"),
        )

    return downloads.stack(audit_dataset)


def find_rejected_values(
    downloads: Records, years: Collection[int] = REPORTING_YEARS
) -> DataFrame:
    """Return one row per rejected value, with its raw text so that it can be repaired.

    A row dropped for its date is listed once, for that date. A loaded row is listed for each time
    or number that is present but cannot be parsed.
    """

    def find_rejections(dataset: Dataset, raw: DataFrame) -> DataFrame:
        is_dropped = col("drop_reason").isNotNull()
        checks = [_rejection_struct("crash_date", col("drop_reason"))]
        for field in dataset.fields_of(TIME, INTEGER, DECIMAL):
            reason = "bad_time" if field.type is TIME else "bad_number"
            checks.append(
                _rejection_struct(
                    field.raw_name, when(~is_dropped & _is_unparseable(field), reason)
                )
            )
        ids = (_id_or_null(dataset, name) for name in ("collision_id", "unique_id"))
        return (
            with_drop_reason(raw, years)
            .select(*ids, inline(array(*checks)), is_dropped.alias("row_dropped"))
            .filter(col("reason").isNotNull())
        )

    return downloads.stack(find_rejections)


def compute_reload_impact(
    stored: Records, downloads: Records, years: Collection[int] = REPORTING_YEARS
) -> DataFrame:
    """Compare stored row counts with those a reload would produce, per dataset and year.

    A load overwrites whole year partitions, so an incomplete download causes data loss. ``effect``
    shows in advance whether a year would be ``emptied``, ``shrunk``, ``filled`` or ``replaced``.
    """

    def count_stored_rows(_: Dataset, df: DataFrame) -> DataFrame:
        return (
            filter_by_years(df, years)
            .groupBy("year")
            .agg(count("*").alias("stored_rows"))
        )

    def count_download_rows(dataset: Dataset, raw: DataFrame) -> DataFrame:
        per_year = get_loadable_rows(dataset, raw, years).groupBy("year")
        return per_year.agg(count("*").alias("download_rows"))

    before = col("stored_rows")
    after = col("download_rows")
    effect = (
        when(after == 0, "emptied")
        .when(before == 0, "filled")
        .when(after < before, "shrunk")
        .otherwise("replaced")
    )
    return (
        stored.stack(count_stored_rows)
        .join(downloads.stack(count_download_rows), ["kind", "year"], "full")
        .fillna(0)
        .withColumn("effect", effect)
    )


def _is_unparseable(field: Field) -> Column:
    return field.parsed.isNull() & parse_text(col(field.raw_name)).isNotNull()


def _rejection_struct(raw_name: str, reason: Column) -> Column:
    return struct(
        lit(raw_name).alias("column_name"),
        col(raw_name).alias("raw_value"),
        reason.alias("reason"),
    )


def _id_or_null(dataset: Dataset, name: str) -> Column:
    value = col(name) if name in dataset.columns else lit(None)
    return parse_id(value.cast("string")).alias(name)
