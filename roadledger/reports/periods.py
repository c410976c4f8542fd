"""Crash time series by year, month, day and hour of the week.

Each report first aggregates crashes to counts per period, so window partition sizes are bounded
by the number of periods regardless of the number of crashes.
"""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    count_if,
    expr,
    floor,
    inline,
    lag,
    lit,
    month,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from roadledger.functions.clock import (
    MONTHS_PER_YEAR,
    crash_hour,
    crash_month_index,
    has_valid_time,
)
from roadledger.functions.measures import is_harmful, zero_if_null, totals
from roadledger.operators.crashes import with_normalized_borough
from roadledger.operators.id_counts import count_set_bits, id_bitmask, id_word
from roadledger.operators.series import fill_gaps
from roadledger.operators.years import filter_by_years, with_year
from roadledger.sources.datasets import REPORTING_YEARS

# Maps each dimension of the joint counts mart to its source column in the crashes table.
DIMENSIONS = {
    "injured": "injured",
    "killed": "killed",
    "borough": "borough",
    "vhc_type": "vhc_1_code",
    "contr_f": "contr_f_vhc_1",
}

GRAINS = {
    "borough_month": ("borough", "year", "month"),
    "borough_year": ("borough", "year"),
    "borough": ("borough",),
    "month": ("year", "month"),
    "year": ("year",),
    "total": (),
}

MIN_SPIKE_CRASHES = 3
SPIKE_DEVIATIONS = 3
# Floating-point tolerance, so that a count equal to the threshold is not flagged as a spike.
SPIKE_MARGIN = 1e-6


def compute_marginal_counts(
    crashes: DataFrame, years: Collection[int] = REPORTING_YEARS
) -> DataFrame:
    """Count crashes per year, dimension and value, with their share of the yearly total."""
    filtered_crashes = filter_by_years(crashes, years)
    dimension_columns = (
        col(column).cast("string").alias(name) for name, column in DIMENSIONS.items()
    )
    yearly_totals = filtered_crashes.groupBy("year").count()
    # Safe to broadcast: the totals have only one row per year.
    return (
        filtered_crashes.select("year", *dimension_columns)
        .unpivot("year", None, "dimension", "value")
        .groupBy("year", "dimension", "value")
        .agg(F.count("*").alias("amount"))
        .join(broadcast(yearly_totals), "year")
        .withColumn("share", col("amount") / col("count"))
        .drop("count")
    )


def build_period_rollup(crashes: DataFrame) -> DataFrame:
    """Roll up rows, distinct crashes and casualties by borough, year and month, with subtotals.

    Crashes are shuffled once, at the finest grain. All subtotals, including exact distinct
    counts, are merged from those partial aggregates.
    """
    levels = GRAINS["borough_month"]
    sum_exprs = totals("crash_rows", "injured", "killed")
    grouping_sets = (
        struct(
            lit(grain).alias("grain"),
            *(
                when(lit(level in grain_levels), col(level)).alias(level)
                for level in levels
            ),
        )
        for grain, grain_levels in GRAINS.items()
    )
    return (
        with_year(with_normalized_borough(crashes))
        .withColumns({"month": month("crash_date"), "crash_rows": lit(1)})
        .groupBy(*levels, id_word("collision_id"))
        .agg(bit_or(id_bitmask("collision_id")).alias("ids"), *sum_exprs)
        .select(
            inline(array(*grouping_sets)),
            "id_word",
            "ids",
            "crash_rows",
            "injured",
            "killed",
        )
        .groupBy("grain", *levels, "id_word")
        .agg(bit_or("ids").alias("ids"), *sum_exprs)
        .groupBy("grain", *levels)
        .agg(count_set_bits("ids").alias("distinct_crashes"), *sum_exprs)
        .select("grain", *levels, "crash_rows", "distinct_crashes", "injured", "killed")
    )


def build_hour_of_week_profile(crashes: DataFrame) -> DataFrame:
    """Compute crash counts and injury rates per borough for all 168 weekly hours (Monday = 1)."""
    hour_of_week = (weekday("crash_date") * 24 + crash_hour()).alias("hour_of_week")
    hourly_counts = (
        with_normalized_borough(crashes.filter(has_valid_time()))
        .groupBy("borough", hour_of_week)
        .agg(
            F.count("*").alias("crash_count"),
            count_if(is_harmful()).alias("injury_crashes"),
        )
    )
    borough_total = F.sum("crash_count").over(Window.partitionBy("borough"))
    return fill_gaps(hourly_counts, ["borough"], "hour_of_week", range(7 * 24)).select(
        "borough",
        expr("int(hour_of_week div 24) + 1").alias("weekday"),
        (col("hour_of_week") % 24).alias("hour"),
        "crash_count",
        "injury_crashes",
        try_divide("injury_crashes", "crash_count").alias("injury_rate"),
        (col("crash_count") / borough_total).alias("week_share"),
    )


def count_monthly_crashes(
    crashes: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Return ``crash_count`` per borough, ``year`` and ``month``, zero-filling missing months."""
    monthly_counts = (
        with_normalized_borough(filter_by_years(crashes, years))
        .groupBy("borough", crash_month_index().alias("period"))
        .agg(F.count("*").alias("crash_count"))
    )
    month_range = range(years.start * MONTHS_PER_YEAR, years.stop * MONTHS_PER_YEAR)
    return fill_gaps(monthly_counts, ["borough"], "period", month_range).select(
        "borough",
        floor(col("period") / MONTHS_PER_YEAR).cast("int").alias("year"),
        (col("period") % MONTHS_PER_YEAR + 1).alias("month"),
        "crash_count",
    )


def compare_year_over_year(
    crashes: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Compare monthly counts per borough year over year, with YTD and trailing 12-month totals."""
    borough_window = Window.partitionBy("borough").orderBy("year", "month")
    trailing_window = borough_window.rowsBetween(1 - MONTHS_PER_YEAR, 0)
    has_full_window = F.count("*").over(trailing_window) == MONTHS_PER_YEAR
    ytd_window = Window.partitionBy("borough", "year").orderBy("month")
    return (
        count_monthly_crashes(crashes, years)
        .withColumn(
            "previous_year", lag("crash_count", MONTHS_PER_YEAR).over(borough_window)
        )
        .select(
            "*",
            try_divide("crash_count", "previous_year").alias("ratio"),
            F.sum("crash_count").over(ytd_window).alias("year_to_date"),
            when(has_full_window, F.sum("crash_count").over(trailing_window)).alias(
                "trailing_12"
            ),
        )
    )


def detect_daily_spikes(
    crashes: DataFrame, years: range = REPORTING_YEARS, baseline_days: int = 28
) -> DataFrame:
    """Detect spikes in each borough's daily crash count against the preceding ``baseline_days``.

    Days without crashes count as zeros in the baseline. They do not affect its sums, so no gap
    filling is needed. The sums are exact, so a constant baseline has a standard deviation of
    exactly 0.
    """
    baseline_window = (
        Window.partitionBy("borough")
        .orderBy(unix_date("crash_date"))
        .rangeBetween(-baseline_days, -1)
    )
    count = col("crash_count")
    mean = col("baseline_mean")
    stddev = col("baseline_sd")
    decimal_count = count.cast("decimal(13,0)")
    baseline_sum = zero_if_null(F.sum(decimal_count).over(baseline_window))
    sum_of_squares = zero_if_null(
        F.sum(decimal_count * decimal_count).over(baseline_window)
    )
    variance_numerator = (
        sum_of_squares * baseline_days - baseline_sum * baseline_sum
    ).cast("double")
    start_date = datetime.date(years.start, 1, 1) + datetime.timedelta(baseline_days)
    return (
        with_normalized_borough(filter_by_years(crashes, years))
        .groupBy("borough", "crash_date")
        .agg(F.count("*").alias("crash_count"))
        .select(
            "*",
            (baseline_sum.cast("double") / baseline_days).alias("baseline_mean"),
            sqrt(variance_numerator / (baseline_days * (baseline_days - 1))).alias(
                "baseline_sd"
            ),
        )
        .filter((col("crash_date") >= start_date) & (count >= MIN_SPIKE_CRASHES))
        .filter(count > mean + SPIKE_DEVIATIONS * stddev + SPIKE_MARGIN)
        .withColumn("z_score", try_divide(count - mean, stddev))
    )
