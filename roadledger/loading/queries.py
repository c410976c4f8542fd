"""Loading jobs that read a directory of input tables and write to a scratch warehouse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from roadledger.loading import audit, landed
from roadledger.loading.ingest import load
from roadledger.loading.progress import LoadProgress
from roadledger.operators.years import filter_by_years
from roadledger.session import run_concurrently
from roadledger.sources.datasets import CRASHES, DATASETS, VEHICLES, Dataset
from roadledger.sources.tables import (
    read_landed_files,
    read_raw,
    read_raw_records,
    read_records,
    read_vehicles,
)
from roadledger.sources.warehouse import Warehouse

SELECTED_YEARS = (2012, 2016, 2020, 2030)


def ingest_crash_csv_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the landed crash files, quarantining invalid files and records with extra fields."""
    return landed.load_files(
        Warehouse.scratch(spark), CRASHES, read_landed_files(spark, sf_dir)
    )


def validate_landed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate each landed file and count its records."""
    return landed.validate_files(read_landed_files(spark, sf_dir))


def resent_landed_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the landed files that duplicate an earlier file and would load its rows again."""
    return landed.find_duplicate_files(read_landed_files(spark, sf_dir))


def reload_impact_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview which year partitions a load would empty, shrink, fill or replace."""
    return audit.compute_reload_impact(
        read_records(spark, sf_dir), read_raw_records(spark, sf_dir)
    )


def load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the downloaded rows that a load keeps, drops or only partially parses."""
    return audit.audit_downloads(read_raw_records(spark, sf_dir))


def quarantine_raw_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every value that a load rejects to the quarantine table."""
    rejected = audit.find_rejected_values(read_raw_records(spark, sf_dir))
    return Warehouse.scratch(spark).save("quarantine", rejected)


def year_slice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the vehicles partitioned by year, and read selected years with partition pruning."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(VEHICLES, read_vehicles(spark, sf_dir))
    return filter_by_years(warehouse.dataset(VEHICLES).read(), SELECTED_YEARS)


def load_progress_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the three downloads while printing progress, and return the progress reports."""
    warehouse = Warehouse.scratch(spark)

    def load_with_progress(dataset: Dataset) -> DataFrame:
        progress = LoadProgress(spark, dataset, print)
        load(warehouse, dataset, read_raw(spark, sf_dir, dataset), progress=progress)
        return progress.reports()

    return reduce(
        DataFrame.union, run_concurrently(spark, load_with_progress, DATASETS)
    )
