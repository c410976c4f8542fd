"""Spelling correction and year-over-year distribution drift for free-text vehicle types."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    levenshtein,
    sequence,
    some,
    struct,
    when,
)

from roadledger.functions.measures import meets_min_share, totals
from roadledger.functions.text import tidy
from roadledger.operators.columns import with_column_no_inline
from roadledger.operators.years import with_year

MIN_COMMON_TYPE_SHARE = Fraction(2, 1000)


def build_spelling_map(vehicles: DataFrame, max_edits: int = 2) -> DataFrame:
    """Map each normalised type to the closest common type within ``max_edits`` edits, if any.

    Ties go to the more frequent type. A label is compared only with those of similar length.
    """
    label_counts = _count_labels(vehicles)
    total_rows = label_counts.agg(F.sum("row_count")).scalar()
    length = F.length("label")
    common_labels = label_counts.filter(
        meets_min_share(col("row_count"), total_rows, MIN_COMMON_TYPE_SHARE)
    ).select(
        col("label").alias("canonical"),
        (-col("row_count")).alias("rarity"),
        explode(sequence(length - max_edits, length + max_edits)).alias("length"),
    )
    edit_distance = levenshtein("label", "canonical", max_edits)
    candidate = when(col("edits") >= 0, struct("edits", "rarity", "canonical"))
    # Safe to broadcast: at most 500 labels can meet MIN_COMMON_TYPE_SHARE.
    return (
        label_counts.withColumn("length", length)
        .join(broadcast(common_labels), "length", "left")
        .withColumn("edits", edit_distance)
        .groupBy("label", "row_count")
        .agg(F.min(candidate).alias("best"))
        .select("label", "row_count", "best.canonical", "best.edits")
    )


def compute_yearly_drift(vehicles: DataFrame) -> DataFrame:
    """Compare each year's vehicle type distribution with the previous year's.

    ``drift`` is the total variation distance between the two distributions: 0 if they are
    identical, 1 if they are disjoint. A spike indicates a change in report forms or spelling.
    """
    label_counts = _count_labels(with_year(vehicles), "year")
    yearly_totals = label_counts.groupBy("year").agg(
        F.sum("row_count").alias("year_rows")
    )
    current_share = col("now")
    previous_share = col("before")
    # Safe to broadcast: one row per year.
    return (
        label_counts.join(broadcast(yearly_totals), "year")
        .withColumn("share", col("row_count") / col("year_rows"))
        .selectExpr(
            "label",
            "stack(2, year, share, NULL, year + 1, NULL, share) AS (year, now, before)",
        )
        .groupBy("year", "label")
        .agg(*totals("now", "before"))
        .groupBy("year")
        .agg(
            count_if(current_share > 0).alias("labels"),
            count_if(previous_share == 0).alias("new_labels"),
            count_if(current_share == 0).alias("gone_labels"),
            (F.sum(F.abs(current_share - previous_share)) / 2).alias("drift"),
            (some(current_share > 0) & some(previous_share > 0)).alias(
                "has_both_years"
            ),
        )
        .filter("has_both_years")
        .drop("has_both_years")
    )


def _count_labels(vehicles: DataFrame, *group_keys: str) -> DataFrame:
    return (
        with_column_no_inline(vehicles, "label", tidy("vhc_type"))
        .filter(isnotnull("label"))
        .groupBy(*group_keys, "label")
        .agg(count("*").alias("row_count"))
    )
