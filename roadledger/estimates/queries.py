"""Approximate queries that run over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.estimates import sketches
from roadledger.sources.tables import (
    read_crashes,
    read_persons,
    read_raw_records,
    read_records,
)
from roadledger.sources.warehouse import Warehouse


def approx_distinct_crashes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct crash count of each dataset, by year and overall."""
    return sketches.distinct_crashes(read_records(spark, sf_dir))


def approx_intersection_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write monthly intersection sketches and roll them up without rescanning the crashes."""
    monthly_sketches = sketches.build_monthly_intersection_sketches(
        read_crashes(spark, sf_dir)
    )
    stored_sketches = Warehouse.scratch(spark).save(
        "intersection_sketches", monthly_sketches
    )
    return sketches.roll_up_sketches(stored_sketches)


def approx_age_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute age quantiles of people in crashes, by year, road user type and injury outcome."""
    return sketches.compute_age_quantiles(read_persons(spark, sf_dir))


def approx_frequent_streets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the streets that account for a large share of all crashes, using bounded memory."""
    return sketches.frequent_streets(read_crashes(spark, sf_dir))


def approx_download_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how many records in each download are already stored."""
    return sketches.download_overlap(
        read_records(spark, sf_dir), read_raw_records(spark, sf_dir)
    )
