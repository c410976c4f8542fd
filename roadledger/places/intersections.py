"""Intersection rankings by casualties, yearly trends and change points."""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lit,
    log,
    max_by,
    struct,
    try_divide,
)

from roadledger.functions.measures import zero_if_null, total, totals
from roadledger.operators.crashes import (
    INTERSECTION_KEYS,
    filter_intersection_crashes,
    with_normalized_borough,
)
from roadledger.operators.ranking import top_n_per_group
from roadledger.operators.years import filter_by_years
from roadledger.sources.datasets import REPORTING_YEARS
from roadledger.sources.scratch import materialize_with_metrics


def rank_intersections_by_borough(crashes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` intersections per borough, ranked by casualties, then crash count."""
    counts = (
        filter_intersection_crashes(with_normalized_borough(crashes))
        .groupBy("borough", *INTERSECTION_KEYS)
        .agg(F.count("*").alias("crash_count"), *totals("injured", "killed"))
    )
    order_by = [
        (col("injured") + col("killed")).desc(),
        desc("crash_count"),
        *INTERSECTION_KEYS,
    ]
    return top_n_per_group(counts, ["borough"], order_by, top_n).select(
        "borough", "place", *INTERSECTION_KEYS, "crash_count", "injured", "killed"
    )


def compute_trends(
    crashes: DataFrame, years: range = REPORTING_YEARS, min_crashes: int = 12
) -> DataFrame:
    """Compute each intersection's least-squares slope of yearly crash counts and its peak year.

    Intersections with fewer than ``min_crashes`` crashes are excluded. With years centred on their
    mean, the slope is a weighted sum of the counts. Years without crashes contribute nothing, so
    they do not need to be zero-filled.
    """
    mean_year = fmean(years)
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    count = col("count")
    peak_sort_key = count * len(years) - col("year")
    return (
        filter_intersection_crashes(filter_by_years(crashes, years))
        .groupBy(*INTERSECTION_KEYS, "year")
        .count()
        .groupBy(*INTERSECTION_KEYS)
        .agg(
            F.sum(count).alias("crash_count"),
            F.round(F.sum((col("year") - mean_year) * count) / sum_of_squares, 4).alias(
                "slope"
            ),
            max_by("year", peak_sort_key).alias("peak_year"),
            F.count("*").cast("int").alias("active_years"),
        )
        .filter(col("crash_count") >= min_crashes)
    )


def detect_change_points(
    crashes: DataFrame,
    years: range = REPORTING_YEARS,
    min_crashes: int = 12,
    min_evidence: float = 15,
) -> DataFrame:
    """Detect intersections with a step change in yearly crash rate, e.g. after a redesign.

    Changes are measured against the citywide baseline, so a citywide decline is not flagged.
    ``evidence`` is the likelihood ratio statistic; a threshold of 15 gives about one false positive
    per thousand intersections.
    """
    before_columns = {year: f"before_{year}" for year in years[1:]}
    counts, city_totals = materialize_with_metrics(
        filter_intersection_crashes(filter_by_years(crashes, years))
        .groupBy(*INTERSECTION_KEYS)
        .agg(
            F.count("*").alias("whole"),
            *(
                count_if(col("year") < year).alias(name)
                for year, name in before_columns.items()
            ),
        ),
        **{name: total(name) for name in ("whole", *before_columns.values())},
    )
    splits = (
        struct(
            lit(year).alias("change_year"),
            col(name).alias("crashes_before"),
            lit(city_totals[name] / max(city_totals["whole"], 1)).alias("usual_share"),
        )
        for year, name in before_columns.items()
    )
    n_total = col("whole")
    n_before = col("crashes_before")
    baseline_share = col("usual_share")
    n_after = n_total - n_before
    evidence = _deviance(n_before, n_total * baseline_share) + _deviance(
        n_after, n_total * (1 - baseline_share)
    )
    candidates = (
        counts.filter(n_total >= min_crashes)
        .select(*INTERSECTION_KEYS, n_total, inline(array(*splits)))
        .select(
            *INTERSECTION_KEYS,
            "change_year",
            n_before,
            n_after.alias("crashes_since"),
            try_divide(n_after * baseline_share, n_before * (1 - baseline_share)).alias(
                "rate_ratio"
            ),
            evidence.alias("evidence"),
        )
        .filter(col("evidence") >= min_evidence)
    )
    return top_n_per_group(
        candidates, INTERSECTION_KEYS, [desc("evidence"), "change_year"], 1
    ).drop("place")


def _deviance(observed: Column, expected: Column) -> Column:
    return zero_if_null(2 * observed * log(try_divide(observed, expected)))
