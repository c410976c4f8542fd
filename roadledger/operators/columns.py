"""Helpers for adding columns that are expensive to compute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent the optimizer from inlining its expression.

    Predicate pushdown would otherwise re-evaluate an expensive expression for each reference in a
    filter. Spark cannot inline generator output, so this explodes a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))
