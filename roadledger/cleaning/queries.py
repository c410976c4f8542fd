"""Data cleaning jobs that run on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadledger.cleaning import (
    duplicates,
    locations,
    relinking,
    street_names,
    vehicle_types,
)
from roadledger.sources.datasets import PERSONS
from roadledger.sources.tables import (
    read_crashes,
    read_persons,
    read_records,
    read_vehicles,
)
from roadledger.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Warehouse,
    repartition_outlier_years,
)


def dedupe_persons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write deduplicated person records with duplicate counts, partitioned by year."""
    deduplicated = repartition_outlier_years(
        duplicates.deduplicate_records(PERSONS, read_persons(spark, sf_dir))
    )
    return (
        Warehouse.scratch(spark)
        .save("unique_persons", deduplicated, YEAR_PARTITION_COLUMNS)
        .drop("year")
    )


def duplicate_report_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group reports that have different ids but probably describe the same crash."""
    return duplicates.group_duplicate_reports(read_crashes(spark, sf_dir))


def vehicle_type_spelling_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map misspelled vehicle types to the most likely common type."""
    return vehicle_types.build_spelling_map(read_vehicles(spark, sf_dir))


def vehicle_type_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure year-over-year drift in the vocabulary and distribution of vehicle types."""
    return vehicle_types.compute_yearly_drift(read_vehicles(spark, sf_dir))


def fill_location_from_intersection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing or invalid crash coordinates with the intersection's median position."""
    return locations.impute_location_from_intersection(read_crashes(spark, sf_dir))


def nearest_borough_fill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing boroughs from the nearest crash within 300 metres that has one."""
    return locations.impute_borough_from_nearest_crash(read_crashes(spark, sf_dir))


def street_name_resolution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each street name variant (padded, abbreviated or misspelled) to its canonical name."""
    return street_names.resolve_street_names(read_crashes(spark, sf_dir))


def resolved_intersection_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count crashes per canonical intersection across all spellings of its street names."""
    return street_names.aggregate_resolved_intersections(read_crashes(spark, sf_dir))


def relink_unmatched_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match vehicles and persons without a valid crash id to crashes by date, time and details."""
    return relinking.relink_records(read_records(spark, sf_dir))
