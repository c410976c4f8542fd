"""Post-load check of row counts per dataset and year."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_number, format_string, lit, when

from roadledger.functions.measures import total
from roadledger.operators.years import filter_by_years
from roadledger.session import create_small_dataframe
from roadledger.sources.datasets import REPORTING_YEARS
from roadledger.sources.tables import Records

# Report column headings by dataset kind, and the line format: four right-aligned fields.
HEADINGS = {"C": "Crashes", "V": "Vehicles", "P": "Person"}
LINE_FORMAT = "%11s" * 4


def count_rows(records: Records, years: Collection[int] = REPORTING_YEARS) -> DataFrame:
    """Return row counts per year and a grand total (null year), each with a formatted ``line``.

    A year or dataset that was never loaded has a count of 0.
    """
    record_years = records.stack(
        lambda _, df: filter_by_years(df, years).select("year")
    )
    year_spine = create_small_dataframe(
        record_years.sparkSession, [(year,) for year in years], "year int"
    )
    counts_by_kind = (
        total(when(col("kind") == kind, col("count"))).alias(heading)
        for kind, heading in HEADINGS.items()
    )
    line = format_string(
        LINE_FORMAT,
        coalesce(col("year").cast("string"), lit("total")),
        *(format_number(heading, 0) for heading in HEADINGS.values()),
    )
    return (
        record_years.groupBy("kind", "year")
        .count()
        .unionByName(year_spine, allowMissingColumns=True)
        .rollup("year")
        .agg(*counts_by_kind)
        .withColumn("line", line)
    )


def render_report(report: DataFrame) -> str:
    """Render the output of :func:`count_rows` as text: header, years in order, then the total."""
    rows = sorted(report.collect(), key=lambda row: (row.year is None, row.year))
    header = LINE_FORMAT % ("year", *HEADINGS.values())
    return "\n".join((header, *(row.line for row in rows)))
