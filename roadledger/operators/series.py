"""Time series operators for counts. The length of each series is bounded by its calendar."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], period_col: str, periods: range
) -> DataFrame:
    """Zero-fill each series so that it has a row for every period in ``periods``.

    ``counts`` must be unique on ``keys`` and ``period_col``, and its other columns must be numeric.
    Each row generates the missing periods before it; the last row also generates those after it.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    start = coalesce(lag(period_col).over(window) + 1, lit(periods[0]))
    end = when(lead(period_col).over(window).isNull(), periods[-1]).otherwise(
        col(period_col)
    )
    measures = (
        when(col("filled") == col(period_col), col(name)).otherwise(0).alias(name)
        for name in counts.columns
        if name not in (*keys, period_col)
    )
    return (
        counts.withColumn("stretch", sequence(start, end))
        .withColumn("filled", explode("stretch"))
        .select(*keys, col("filled").alias(period_col), *measures)
    )


def assign_run_ids(
    intervals: DataFrame, keys: Sequence[str], max_gap: int
) -> DataFrame:
    """Sessionize each series, starting a new ``run`` after any gap greater than ``max_gap``.

    Each interval extends from ``first`` to ``last``. Intervals may overlap.
    """
    window = Window.partitionBy(*keys).orderBy("first")
    max_previous_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn("after_pause", col("first") - max_previous_end > max_gap)
        .withColumn("run", count_if("after_pause").over(window))
        .drop("after_pause")
    )
