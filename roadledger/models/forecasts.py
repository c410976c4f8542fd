"""Forecasts of a year's crashes from earlier years, alongside the actual counts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    lit,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    try_divide,
    when,
)

from roadledger.functions.measures import total
from roadledger.operators.crashes import INTERSECTION_KEYS, filter_intersection_crashes
from roadledger.operators.years import filter_by_years
from roadledger.reports.periods import count_monthly_crashes
from roadledger.sources.datasets import REPORTING_YEARS
from roadledger.sources.scratch import materialize_with_metrics

# With this many crashes on record, a borough's seasonal pattern is about half noise.
HALF_CREDIBILITY_CRASHES = 1200

# Candidate weights for a year relative to the following year. A backtest selects one.
DECAY_FACTORS = (0.05, 0.2, 0.4, 0.6, 0.8, 1.0)
# Forecast floor: any past crash at an intersection, however old, implies a nonzero risk.
MIN_EXPECTED_CRASHES = 0.001


def monthly_forecast(crashes: DataFrame, years: range = REPORTING_YEARS) -> DataFrame:
    """Forecast monthly crashes per borough in the last of ``years``, as level * seasonal index.

    The level is the previous year's monthly mean. The seasonal index is a month's ratio to its
    year's mean, taking the median over all earlier years to be robust to an outlier year. The
    fewer crashes it is based on, the more it is shrunk toward 1.
    """
    target_year = years[-1]
    year, count = col("year"), col("crash_count")
    prev_year_column = f"same_month_{target_year - 1}"
    by_borough = Window.partitionBy("borough")
    year_mean = avg(count).over(Window.partitionBy("borough", "year"))

    history = F.sum("history").over(by_borough)
    raw_index = coalesce(try_divide("ratio", avg("ratio").over(by_borough)), lit(1.0))
    seasonal_index = 1 + (raw_index - 1) * history / (
        history + HALF_CREDIBILITY_CRASHES
    )
    level = avg(prev_year_column).over(by_borough)
    return (
        count_monthly_crashes(crashes, years)
        .withColumn("ratio", when(year < target_year, try_divide(count, year_mean)))
        .groupBy("borough", "month")
        .agg(
            total(when(year == target_year, count)).alias("actual"),
            total(when(year == target_year - 1, count)).alias(prev_year_column),
            total(when(year < target_year, count)).alias("history"),
            median("ratio").alias("ratio"),
        )
        .withColumn("forecast", when(history > 0, level * seasonal_index))
        .filter(isnotnull("forecast"))
        .drop("history", "ratio")
    )


class CredibilityModel(NamedTuple):
    """Linear model that predicts next year's share of citywide crashes from the past share."""

    decay: float = 0.8
    slope: float = 1.0
    floor: float = 0.0


def intersection_forecast(
    crashes: DataFrame, years: range = REPORTING_YEARS
) -> DataFrame:
    """Forecast the crashes at each intersection in the last of ``years``.

    Yearly counts are noisy, so an intersection's share of all crashes is averaged over the years
    and shrunk toward the overall mean. The decay and shrinkage are fitted by predicting the latest
    training year from the years before it. The citywide total is assumed to stay the same as in
    that year.
    """
    *training_years, target_year = years
    counts, metrics = materialize_with_metrics(
        filter_intersection_crashes(filter_by_years(crashes, years))
        .groupBy(*INTERSECTION_KEYS)
        .agg(*(expr(f"count_if(year = {year}) AS crashes_{year}") for year in years)),
        **{f"crashes_{year}": total(f"crashes_{year}") for year in training_years},
    )
    city_totals = {
        year: metrics[f"crashes_{year}"]
        for year in training_years
        if metrics[f"crashes_{year}"]
    }
    expected = lit(None).cast("double")
    if city_totals:
        model = _fit_credibility_model(counts, city_totals)
        share = model.floor + model.slope * _decay_weighted_share(
            city_totals, model.decay
        )
        expected = greatest(
            share * city_totals[max(city_totals)], lit(MIN_EXPECTED_CRASHES)
        )
    return counts.select(
        *INTERSECTION_KEYS,
        expr(" + ".join(f"crashes_{year}" for year in training_years)).alias("history"),
        f"crashes_{target_year - 1}",
        f"crashes_{target_year}",
        expected.alias(f"expected_{target_year}"),
    ).filter(col("history") > 0)


def _decay_weighted_share(city_totals: Mapping[int, int], decay: float) -> Column:
    """Return an intersection's share of citywide crashes, exponentially weighted by recency."""
    weights = {year: decay ** (max(city_totals) - year) for year in city_totals}
    weighted_count = expr(
        " + ".join(f"crashes_{year} * {weight!r}D" for year, weight in weights.items())
    )
    return weighted_count / sum(
        weight * city_totals[year] for year, weight in weights.items()
    )


def _fit_credibility_model(
    counts: DataFrame, city_totals: Mapping[int, int]
) -> CredibilityModel:
    """Regress the latest year's shares on earlier ones for each decay, and select by R-squared."""
    latest_year = max(city_totals)
    prior_totals = {
        year: crashes for year, crashes in city_totals.items() if year < latest_year
    }
    if not prior_totals:
        return CredibilityModel()
    latest_share = col(f"crashes_{latest_year}") / city_totals[latest_year]

    def fit_regression(decay: float) -> Column:
        prior_share = _decay_weighted_share(prior_totals, decay)
        return struct(
            regr_r2(latest_share, prior_share).alias("quality"),
            lit(decay).alias("decay"),
            regr_slope(latest_share, prior_share).alias("slope"),
            regr_intercept(latest_share, prior_share).alias("floor"),
        )

    fits = (
        counts.filter(_decay_weighted_share(prior_totals, 1.0) > 0)
        .agg(*map(fit_regression, DECAY_FACTORS))
        .first()
    )
    best = max(
        (fit for fit in fits if fit.quality and fit.slope > 0),
        default=CredibilityModel(),
    )
    return CredibilityModel(best.decay, best.slope, max(best.floor, 0.0))
