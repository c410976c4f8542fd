"""Single-pass distinct counts, quantiles, frequent items and set overlaps.

Each task aggregates its own rows into sketches, so only the sketches are shuffled. With a million
tasks even those get large, so they are merged in two stages: by salt bucket, then across buckets.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    month,
    spark_partition_id,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from roadledger.functions.measures import known_age, meets_min_share, totals
from roadledger.functions.text import tidy
from roadledger.operators.crashes import INTERSECTION_KEYS, filter_intersection_crashes
from roadledger.sources.datasets import Dataset
from roadledger.sources.tables import Records

MERGE_SALT_BUCKETS = 256

# Log2 of the sketch sizes. The relative standard errors are 0.8% (HLL) and 0.3% (Theta).
HLL_PRECISION = 14
THETA_PRECISION = 17

# The error in a frequent street's count is at most 3.5 / MAX_TRACKED_STREETS of the total rows.
MAX_TRACKED_STREETS = 4096
MIN_FREQUENT_SHARE = Fraction(1, 200)

AGE_QUANTILES = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "p90": Fraction(9, 10)}


def distinct_crashes(records: Records) -> DataFrame:
    """Estimate the distinct crash id count per dataset, by year and overall (null year)."""
    year = F.year("crash_date").alias("year")
    return (
        records.stack(lambda _, df: df.select(year, "collision_id", _salt_bucket()))
        .groupBy("kind", "year", "lane")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("collision_id", HLL_PRECISION).alias("sketch"),
        )
        .groupingSets([["kind", "year"], ["kind"]], "kind", "year")
        .agg(*totals("row_count"), _hll_union_estimate().alias("distinct_estimate"))
    )


def build_monthly_intersection_sketches(crashes: DataFrame) -> DataFrame:
    """Return each month's intersection crash count and an HLL sketch of those intersections."""
    return (
        filter_intersection_crashes(crashes)
        .select(
            F.year("crash_date").alias("year"),
            month("crash_date").alias("month"),
            xxhash64(*INTERSECTION_KEYS).alias("intersection"),
            _salt_bucket(),
        )
        .groupBy("year", "month", "lane")
        .agg(
            count("*").alias("crash_count"),
            hll_sketch_agg("intersection", HLL_PRECISION).alias("sketch"),
        )
        .groupBy("year", "month")
        .agg(*totals("crash_count"), hll_union_agg("sketch").alias("sketch"))
    )


def roll_up_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct intersections per month, per year and in total from monthly sketches."""
    grain = (
        when(isnull("year"), "total").when(isnull("month"), "year").otherwise("month")
    )
    return (
        monthly_sketches.rollup("year", "month")
        .agg(
            *totals("crash_count"),
            _hll_union_estimate().alias("intersections_estimate"),
        )
        .select(grain.alias("grain"), "*")
    )


def compute_age_quantiles(persons: DataFrame) -> DataFrame:
    """Compute age quantiles by year, road user type and injury outcome.

    With only 121 possible ages, a histogram is smaller than a quantile sketch, is equally
    mergeable, and has no rank error.
    """
    group_keys = ["year", "person_type", "person_inj"]
    window = Window.partitionBy(*group_keys)
    cumulative_count = col("reached")
    total_count = col("person_count")
    return (
        persons.filter(known_age().isNotNull())
        .withColumn("year", F.year("crash_date"))
        .groupBy(*group_keys, "age")
        .count()
        .withColumn("reached", F.sum("count").over(window.orderBy("age")))
        .withColumn("person_count", F.sum("count").over(window))
        .groupBy(*group_keys, "person_count")
        .agg(
            *(
                F.min(
                    when(
                        meets_min_share(cumulative_count, total_count, quantile),
                        col("age"),
                    )
                ).alias(name)
                for name, quantile in AGE_QUANTILES.items()
            )
        )
    )


def frequent_streets(crashes: DataFrame) -> DataFrame:
    """Return the streets that account for about 0.5% or more of crashes with a street name.

    The sketch never undercounts, so there are no false negatives.
    """
    top_k = int(2 / MIN_FREQUENT_SHARE)
    return (
        crashes.select(tidy("on_street_name").alias("street"), _salt_bucket())
        .filter(isnotnull("street"))
        .groupBy("lane")
        .agg(
            count("*").alias("total_rows"),
            expr(f"approx_top_k_accumulate(street, {MAX_TRACKED_STREETS})").alias(
                "sketch"
            ),
        )
        # Spark cannot combine zero sketches. Group by a constant so empty input yields no groups.
        .groupBy(lit("all lanes"))
        .agg(
            *totals("total_rows"),
            expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_STREETS})").alias(
                "sketch"
            ),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (street, crashes_estimate)",
            "total_rows",
        )
        .filter(
            meets_min_share(
                col("crashes_estimate"), col("total_rows"), MIN_FREQUENT_SHARE
            )
        )
    )


def download_overlap(stored: Records, downloads: Records) -> DataFrame:
    """Estimate each dataset's distinct record id count in the stored table, download and both."""

    def build_id_sketch(dataset: Dataset, df: DataFrame) -> DataFrame:
        return (
            df.select(
                col(dataset.record_id).try_cast("bigint").alias("id"), _salt_bucket()
            )
            .groupBy("lane")
            .agg(theta_sketch_agg("id", THETA_PRECISION).alias("sketch"))
            .agg(theta_union_agg("sketch", THETA_PRECISION).alias("sketch"))
        )

    sketches_df = stored.stack(build_id_sketch).toDF("kind", "stored")
    sketches_df = sketches_df.join(
        downloads.stack(build_id_sketch).toDF("kind", "download"), "kind"
    )
    distinct_counts = [theta_sketch_estimate(name) for name in ("stored", "download")]
    overlap_count = theta_sketch_estimate(theta_intersection("stored", "download"))
    return sketches_df.select(
        "kind", *distinct_counts, least(overlap_count, *distinct_counts)
    ).toDF("kind", "stored_estimate", "download_estimate", "shared_estimate")


def _salt_bucket() -> Column:
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")


def _hll_union_estimate() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
