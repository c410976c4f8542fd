"""Entry points that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.quality import consistency, profile
from roadledger.quality.sampling import stratified_sample
from roadledger.sources.tables import read_crashes, read_persons, read_records


def yearly_dataset_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rows and distinct crashes per dataset and year."""
    return profile.compute_yearly_stats(read_records(spark, sf_dir))


def column_completeness_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nulls, blanks and distinct values of every column, per dataset and year."""
    return profile.profile_columns(read_records(spark, sf_dir))


def implausible_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count correctly typed but implausible values per year."""
    return profile.count_implausible_values(read_records(spark, sf_dir))


def default_time_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find likely default time values, which distort the hourly mart."""
    return profile.detect_default_times(read_crashes(spark, sf_dir))


def reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find date ranges in which a dataset has few or no rows."""
    return profile.find_low_volume_periods(read_records(spark, sf_dir))


def collision_coverage_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List collision IDs that are missing from one or two of the datasets."""
    return consistency.find_coverage_gaps(read_records(spark, sf_dir))


def placeholder_collision_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find placeholder collision IDs, which appear on many distinct dates."""
    return consistency.find_placeholder_ids(read_records(spark, sf_dir))


def casualty_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List crashes whose injured or killed counts differ from their person records."""
    return consistency.find_casualty_mismatches(
        read_crashes(spark, sf_dir), read_persons(spark, sf_dir)
    )


def child_timestamp_mismatches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List vehicle and person rows whose date or time does not match their parent crash."""
    return consistency.find_timestamp_mismatches(read_records(spark, sf_dir))


def repeated_key_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List duplicate record IDs with their version counts."""
    return consistency.find_duplicate_keys(read_records(spark, sf_dir))


def audit_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a reproducible sample of 20 crashes per year and borough."""
    return stratified_sample(read_crashes(spark, sf_dir))
