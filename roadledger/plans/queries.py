"""Reporting jobs that read a directory of input tables and write to a scratch warehouse."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from roadledger.loading.landed import append_files
from roadledger.plans import cards, marts, requests, row_counts
from roadledger.sources.datasets import CRASHES
from roadledger.sources.mart_store import MartStore
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import (
    read_crashes,
    read_landed_files,
    read_load_requests,
    read_persons,
    read_raw,
    read_records,
    read_vehicles,
)
from roadledger.sources.warehouse import Warehouse

RELOADED_YEARS = (2013, 2022, 2023)


def mart_dataset_overview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the yearly size and completeness mart, and return it with ``_%`` renamed ``_pct``."""
    overview = marts.dataset_overview(read_records(spark, sf_dir))
    return _format_overview_report(_publish_scratch_mart("dataset_overview", overview))


def mart_crashes_per_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the mart of crashes and casualties by year, month and hour of day."""
    hourly = marts.crashes_per_hour(read_crashes(spark, sf_dir))
    published = _publish_scratch_mart("crashes_per_hour", hourly)
    return published.orderBy("year", "month", asc_nulls_last("hour"))


def mart_sum_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the mart of joint counts by year, injured, borough, vehicle type and factor."""
    counts = marts.compute_joint_counts(read_crashes(spark, sf_dir))
    return _publish_scratch_mart("sum_all", counts)


def mart_dangerous_intersections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the mart of the ten street pairs with the most crashes."""
    top_intersections = marts.dangerous_intersections(read_crashes(spark, sf_dir))
    return _publish_scratch_mart("dangerous_intersections", top_intersections)


def rebuild_all_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all four marts to one namespace and return their control totals."""
    published = marts.rebuild_marts(
        Warehouse.scratch(spark), read_records(spark, sf_dir)
    )
    return marts.compute_control_totals(published)


def intersection_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count crashes for every street pair, without the top-ten limit."""
    return marts.count_street_pairs(read_crashes(spark, sf_dir))


def stats_crashes_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the yearly crash counts used to compute the overview percentages."""
    return marts.compute_crash_completeness(read_crashes(spark, sf_dir))


def stats_vehicles_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the yearly vehicle counts used to compute the overview percentages."""
    return marts.compute_vehicle_completeness(read_vehicles(spark, sf_dir))


def stats_persons_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the yearly person counts used to compute the overview percentages."""
    return marts.compute_person_completeness(read_persons(spark, sf_dir))


def card_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sum the crash, vehicle and person counts from the overview mart."""
    return cards.TOTALS_CARD.answer(marts.dataset_overview(read_records(spark, sf_dir)))


def card_vehicle_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count crashes by category of the first vehicle, from the joint counts mart."""
    return cards.VEHICLE_TYPES_CARD.answer(
        marts.compute_joint_counts(read_crashes(spark, sf_dir))
    )


def card_top_factors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the top ten contributing factors for the first vehicle, from the joint counts mart."""
    return cards.TOP_FACTORS_CARD.answer(
        marts.compute_joint_counts(read_crashes(spark, sf_dir))
    )


def card_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count crashes and injured people per month for 2016 to 2022, from the hourly mart."""
    return cards.BY_MONTH_CARD.answer(
        marts.crashes_per_hour(read_crashes(spark, sf_dir))
    )


def card_vehicle_types_collapsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pie chart slices by first vehicle type, merging slices under 5% into Other."""
    counts = marts.compute_joint_counts(read_crashes(spark, sf_dir))
    return cards.collapse_small_slices(cards.build_vehicle_type_slices(counts))


def row_count_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Print and return row counts per year and dataset, with totals."""
    report = materialize(row_counts.count_rows(read_records(spark, sf_dir)))
    print(row_counts.render_report(report))
    return report


def reload_crash_years(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed the crashes table, then overwrite three years from the raw download."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(CRASHES, read_crashes(spark, sf_dir))
    requests.run_request(
        warehouse, partial(read_raw, spark, sf_dir), "C reload", RELOADED_YEARS
    )
    return warehouse.dataset(CRASHES).read()


def run_load_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed the three tables, then process the request queue."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt_all(read_records(spark, sf_dir))
    open_download = cache(partial(read_raw, spark, sf_dir))
    return requests.run_queue(
        warehouse, open_download, read_load_requests(spark, sf_dir)
    )


def landed_files_to_marts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seed the three tables, append each landed file once, and return the rebuilt overview mart."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt_all(read_records(spark, sf_dir))
    append_files(warehouse, read_landed_files(spark, sf_dir))
    return _format_overview_report(
        marts.rebuild_marts(warehouse, warehouse.records())["dataset_overview"]
    )


def _publish_scratch_mart(name: str, mart: DataFrame) -> DataFrame:
    return MartStore(Warehouse.scratch(mart.sparkSession)).publish({name: mart})[name]


def _format_overview_report(overview: DataFrame) -> DataFrame:
    return overview.toDF(
        *(name.replace("_%", "_pct") for name in overview.columns)
    ).orderBy("year")
