"""Crash table transformations shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least

from roadledger.functions.measures import zero_if_null
from roadledger.functions.text import tidy
from roadledger.operators.columns import with_column_no_inline

CRASH_KEYS = ("collision_id",)
INTERSECTION_KEYS = ("street_a", "street_b")


def drop_null_collision_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``collision_id``."""
    return df.filter(col("collision_id").isNotNull())


def with_normalized_borough(crashes: DataFrame) -> DataFrame:
    """Normalize ``borough`` so that its variants group together. Nulls remain their own group."""
    return crashes.withColumn("borough", tidy("borough"))


def filter_intersection_crashes(crashes: DataFrame) -> DataFrame:
    """Keep rows with two different street names, adding them as ``street_a`` and ``street_b``.

    Names are normalized and sorted, so an intersection has the same key in either street order.
    """
    street_cols = ("on_street_name", "cross_street_name")
    for name in street_cols:
        crashes = with_column_no_inline(
            crashes.filter(isnotnull(name)), name, tidy(name)
        )
    return crashes.filter(col(street_cols[0]) != col(street_cols[1])).withColumns(
        {"street_a": least(*street_cols), "street_b": greatest(*street_cols)}
    )


def aggregate_crash_reports(crashes: DataFrame) -> DataFrame:
    """Return the latest date and the maximum injured and killed counts for each collision id."""
    return (
        drop_null_collision_ids(crashes)
        .groupBy("collision_id")
        .agg(
            F.max("crash_date").alias("crash_date"),
            F.max(zero_if_null("injured")).alias("injured"),
            F.max(zero_if_null("killed")).alias("killed"),
        )
    )
