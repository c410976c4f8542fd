"""Readers for a folder of input tables, each stored as ``<name>.parquet``.

Schemas are explicit, so opening a table triggers no Spark job. Tables partitioned by year also
include their ``year`` partition column.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadledger.session import run_concurrently
from roadledger.sources.datasets import (
    CRASHES,
    DATASETS,
    PERSONS,
    UPDATE_SCHEMA,
    VEHICLES,
    Dataset,
)

LANDED_FILE_SCHEMA = "file_id bigint, kind string, landed_at timestamp, body string"
LOAD_REQUEST_SCHEMA = (
    "request_id bigint, requested_at timestamp, data_type string, load_years array<int>"
)


class Records(NamedTuple):
    """One DataFrame for each of the three datasets."""

    crashes: DataFrame
    vehicles: DataFrame
    persons: DataFrame

    def stack(self, transform: Callable[[Dataset, DataFrame], DataFrame]) -> DataFrame:
        """Transform the datasets to a common schema and union them with a leading ``kind`` column."""

        def transform_and_label(pair: tuple[Dataset, DataFrame]) -> DataFrame:
            return transform(*pair).select(lit(pair[0].kind).alias("kind"), "*")

        # Transforms may trigger independent Spark jobs, so run them concurrently.
        labeled_dfs = run_concurrently(
            self.crashes.sparkSession, transform_and_label, list(zip(DATASETS, self))
        )
        return reduce(DataFrame.unionByName, labeled_dfs)


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, whether it is one file or many."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_crashes(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed crash reports. Rows and ids may be duplicated, and ids may be null."""
    return _read_table(spark, folder, CRASHES.name, CRASHES.schema)


def read_vehicles(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed records of the vehicles involved in crashes."""
    return _read_table(spark, folder, VEHICLES.name, VEHICLES.schema)


def read_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed records of the people involved in crashes."""
    return _read_table(spark, folder, PERSONS.name, PERSONS.schema)


def read_records(spark: SparkSession, folder: str) -> Records:
    """Read all three typed tables."""
    return Records(
        *(
            _read_table(spark, folder, dataset.name, dataset.schema)
            for dataset in DATASETS
        )
    )


def read_raw(spark: SparkSession, folder: str, dataset: Dataset) -> DataFrame:
    """Read a download's unparsed fields. The schema is inferred, as there may be extra columns."""
    return spark.read.parquet(table_path(folder, f"raw_{dataset.name}"))


def read_raw_records(spark: SparkSession, folder: str) -> Records:
    """Read the unparsed fields of all three downloads."""
    return Records(*(read_raw(spark, folder, dataset) for dataset in DATASETS))


def read_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of new and corrected crash reports, delivered at least once in any order."""
    return _read_table(spark, folder, "crash_updates", UPDATE_SCHEMA)


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read small CSV downloads, stored as one whole file per row."""
    return _read_table(spark, folder, "landed_files", LANDED_FILE_SCHEMA)


def read_load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read the load requests queued for the request entry point."""
    return _read_table(spark, folder, "load_requests", LOAD_REQUEST_SCHEMA)


def _read_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(folder, name))
