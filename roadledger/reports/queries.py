"""Entry points that run the reports on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.operators.years import with_year
from roadledger.reports import factors, people, periods, vehicles
from roadledger.reports.facts import crash_facts
from roadledger.sources.tables import (
    read_crashes,
    read_persons,
    read_records,
    read_vehicles,
)
from roadledger.sources.warehouse import YEAR_PARTITION_COLUMNS, Warehouse


def crash_fact_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the crash fact table from all three datasets and write it partitioned by year."""
    facts = with_year(crash_facts(read_records(spark, sf_dir)))
    return (
        Warehouse.scratch(spark)
        .save("crash_facts", facts, YEAR_PARTITION_COLUMNS)
        .drop("year")
    )


def marginal_counts_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each year's crashes separately by injured, killed, borough, vehicle and factor."""
    return periods.compute_marginal_counts(read_crashes(spark, sf_dir))


def borough_period_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count crashes and casualties by borough, year and month, with all subtotals."""
    return periods.build_period_rollup(read_crashes(spark, sf_dir))


def weekday_hour_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each borough's crash count and injury rate for every hour of the week."""
    return periods.build_hour_of_week_profile(read_crashes(spark, sf_dir))


def monthly_year_over_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each borough's monthly crash counts with the previous year."""
    return periods.compare_year_over_year(read_crashes(spark, sf_dir))


def daily_crash_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect spikes in each borough's daily crash count against the preceding four weeks."""
    return periods.detect_daily_spikes(read_crashes(spark, sf_dir))


def top_factors_per_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the top five contributing factors per borough and year."""
    return factors.rank_top_factors(read_crashes(spark, sf_dir))


def factor_association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent vehicle type and factor itemsets and their association with casualties."""
    return factors.mine_casualty_itemsets(read_crashes(spark, sf_dir))


def injury_rate_by_safety_equipment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare occupant casualty rates by safety equipment and ejection status."""
    return people.compute_injury_rates_by_equipment(read_persons(spark, sf_dir))


def casualties_by_age_and_sex(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count casualties by year, road user type, age band and sex."""
    return people.count_casualties_by_age(read_persons(spark, sf_dir))


def vehicle_type_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count total crashes and crashes with casualties for each pair of vehicle types."""
    return vehicles.count_vehicle_type_pairs(
        read_vehicles(spark, sf_dir), read_crashes(spark, sf_dir)
    )


def collision_manner_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare casualty rates by collision manner (head-on, rear-end, etc.) inferred from damage."""
    return vehicles.compute_injury_rates_by_manner(
        read_vehicles(spark, sf_dir), read_crashes(spark, sf_dir)
    )


def vulnerable_casualties_by_vehicle_type(
    spark: SparkSession, sf_dir: str
) -> DataFrame:
    """Compute pedestrian and cyclist casualties per 1,000 crashes by vehicle type."""
    return vehicles.count_vulnerable_casualties(
        read_vehicles(spark, sf_dir), read_persons(spark, sf_dir)
    )


def license_status_severity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize crash severity by driver license status and sex."""
    return vehicles.compute_severity_by_license(
        read_vehicles(spark, sf_dir), read_crashes(spark, sf_dir)
    )


def vehicle_age_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact vehicle age percentiles by crash year and vehicle type."""
    return vehicles.compute_age_distribution(read_vehicles(spark, sf_dir))
