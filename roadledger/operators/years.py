"""Year filters that support partition pruning and predicate pushdown."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, month, year


def with_year(df: DataFrame) -> DataFrame:
    """Add a ``year`` column derived from ``crash_date``, unless it already exists."""
    return df if "year" in df.columns else df.withColumn("year", year("crash_date"))


def filter_by_years(df: DataFrame, years: Collection[int]) -> DataFrame:
    """Return the rows dated in ``years``, including a ``year`` column.

    Tables partitioned by year use partition pruning. Other tables also get a range predicate on
    ``crash_date``, so Parquet can skip row groups using their statistics.
    """
    if "year" not in df.columns and years:
        start_date = datetime.date(min(years), 1, 1)
        end_date = datetime.date(max(years), 12, 31)
        df = df.filter(col("crash_date").between(start_date, end_date))
    return with_year(df).filter(col("year").isin(*years))


def collect_distinct_months(df: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct (year, month) pairs of ``crash_date``. The date range bounds the size."""
    months = df.select(year("crash_date"), month("crash_date")).dropna().distinct()
    return list(map(tuple, months.collect()))
