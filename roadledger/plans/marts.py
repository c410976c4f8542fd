"""The four data marts that the dashboard reads.

Marts aggregate rows as stored, without deduplication or text normalization.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    format_string,
    isnotnull,
    isnull,
    lit,
    lpad,
    month,
)

from roadledger.functions.clock import crash_hour
from roadledger.functions.measures import zero_if_null, percent, total
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.operators.years import filter_by_years
from roadledger.sources.datasets import REPORTING_YEARS
from roadledger.sources.mart_store import MartStore
from roadledger.sources.tables import Records
from roadledger.sources.warehouse import Warehouse

Years = Collection[int]

HOURLY_METRICS = ("all_amount", "injured_am", "killed_am")


def compute_crash_completeness(
    crashes: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Count distinct crashes, rows with an id, and rows missing a borough or factor, per year."""
    missing_checks = {
        "no_borough_data": isnull("borough"),
        "no_contr_f_data": isnull("contr_f_vhc_1"),
    }
    return _compute_completeness(
        filter_by_years(crashes, years),
        "total_crashes_am",
        "total_records_c",
        missing_checks,
    )


def compute_vehicle_completeness(
    vehicles: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Count crashes with vehicles, rows with a crash id, and rows missing a type, per year."""
    missing_checks = {"no_vhc_type_data": isnull("vhc_type")}
    filtered = filter_by_years(vehicles, years)
    return _compute_completeness(
        filtered, "crashes_with_vehicles_am", "total_vhc_am", missing_checks
    )


def compute_person_completeness(
    persons: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Count crashes with persons, rows with a crash id, and rows missing age or sex, per year."""
    missing_checks = {
        "no_age_data": isnull("age"),
        "no_sex_data": coalesce("sex", lit("U")) == "U",
    }
    filtered = filter_by_years(persons, years)
    return _compute_completeness(
        filtered, "crashes_with_persons_am", "total_person_am", missing_checks
    )


def _compute_completeness(
    df: DataFrame,
    distinct_count_alias: str,
    row_count_alias: str,
    missing_checks: dict[str, Column],
) -> DataFrame:
    row_counts = {
        row_count_alias: F.count("collision_id"),
        **{name: count_if(is_missing) for name, is_missing in missing_checks.items()},
    }
    return count_distinct_ids(
        df, ["year"], "collision_id", {distinct_count_alias: True}, row_counts
    )


def dataset_overview(records: Records, years: Years = REPORTING_YEARS) -> DataFrame:
    """Return each dataset's size and missing-data metrics for every year with crashes.

    Datasets are compared by yearly counts, not row by row, so the count of crashes "without
    vehicles" can be negative. Rows without an id count toward missing values but not record totals,
    so a percentage can exceed 100. A year without vehicles or persons reports 0% missing values
    for that dataset's columns.
    """
    # Safe to broadcast: each side of the joins has one row per requested year.
    yearly = (
        compute_crash_completeness(records.crashes, years)
        .join(
            broadcast(compute_vehicle_completeness(records.vehicles, years)),
            "year",
            "left",
        )
        .join(
            broadcast(compute_person_completeness(records.persons, years)),
            "year",
            "left",
        )
        .fillna(0)
    )
    total_crashes = col("total_crashes_am")

    def build_unmatched_metrics(
        name: str, matched_column: str
    ) -> tuple[Column, Column]:
        count = total_crashes - col(matched_column)
        return count.alias(f"{name}_am"), percent(count, total_crashes).alias(
            f"{name}_%"
        )

    def build_crash_missing_metrics(name: str) -> tuple[str, Column]:
        return name, percent(col(name), col("total_records_c")).alias(f"{name}_%")

    def build_detail_missing_metrics(
        name: str, total_column: str
    ) -> tuple[str, Column]:
        return name, zero_if_null(percent(col(name), col(total_column))).alias(
            f"{name}_%"
        )

    return yearly.select(
        "year",
        "total_crashes_am",
        "total_vhc_am",
        "total_person_am",
        *build_unmatched_metrics("no_vhc_data", "crashes_with_vehicles_am"),
        *build_unmatched_metrics("no_person_data", "crashes_with_persons_am"),
        *build_crash_missing_metrics("no_borough_data"),
        *build_crash_missing_metrics("no_contr_f_data"),
        *build_detail_missing_metrics("no_vhc_type_data", "total_vhc_am"),
        *build_detail_missing_metrics("no_age_data", "total_person_am"),
        *build_detail_missing_metrics("no_sex_data", "total_person_am"),
    )


def crashes_per_hour(crashes: DataFrame, years: Years = REPORTING_YEARS) -> DataFrame:
    """Count crashes, injuries and fatalities by year, month and hour of day.

    Supports batch and streaming input. Rows without a valid time are grouped under a null hour,
    whose label omits the hour digits.
    """
    padded_hour = coalesce(lpad(col("hour").cast("string"), 2, "0"), lit(""))
    label = format_string("%1$s:00 - %1$s:59", padded_hour).alias("time_interval")
    return (
        filter_by_years(crashes, years)
        .groupBy("year", month("crash_date").alias("month"), crash_hour().alias("hour"))
        .agg(
            F.count("*").alias("all_amount"),
            total("injured").alias("injured_am"),
            total("killed").alias("killed_am"),
        )
        .select("year", "month", "hour", label, "all_amount", "injured_am", "killed_am")
    )


def compute_joint_counts(
    crashes: DataFrame, years: Years = REPORTING_YEARS
) -> DataFrame:
    """Count crashes by year, number injured, borough, first vehicle type and first factor.

    Dashboards expect a count column beside each dimension, so the same count appears four times.
    They also expect ``killed`` and ``killed_am``, which are null as ``killed`` is not a dimension.
    """
    count = col("count")
    return (
        filter_by_years(crashes, years)
        .groupBy("year", "injured", "borough", "vhc_1_code", "contr_f_vhc_1")
        .count()
        .select(
            "year",
            "injured",
            count.alias("inj_am"),
            lit(None).cast("int").alias("killed"),
            lit(None).cast("bigint").alias("killed_am"),
            "borough",
            count.alias("borough_am"),
            col("vhc_1_code").alias("vhc_type"),
            count.alias("vhc_type_am"),
            col("contr_f_vhc_1").alias("contr_f"),
            count.alias("contr_f_am"),
        )
    )


def count_street_pairs(crashes: DataFrame, years: Years = REPORTING_YEARS) -> DataFrame:
    """Count crashes with coordinates per street pair, without normalizing the street names."""
    return (
        filter_by_years(crashes, years)
        .filter(isnotnull("latitude") & isnotnull("longitude"))
        .filter(isnotnull("on_street_name") & isnotnull("cross_street_name"))
        .groupBy("on_street_name", "cross_street_name")
        .agg(F.count("*").alias("number_of_crashes"))
    )


def dangerous_intersections(
    crashes: DataFrame, years: Years = REPORTING_YEARS, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` street pairs by crash count, breaking ties by name for determinism."""
    return (
        count_street_pairs(crashes, years)
        .toDF("primary_street", "secondary_street", "number_of_crashes")
        .orderBy(desc("number_of_crashes"), "primary_street", "secondary_street")
        .limit(top_n)
    )


MARTS: dict[str, Callable[[Records, Years], DataFrame]] = {
    "dataset_overview": dataset_overview,
    "crashes_per_hour": lambda records, years: crashes_per_hour(records.crashes, years),
    "sum_all": lambda records, years: compute_joint_counts(records.crashes, years),
    "dangerous_intersections": lambda records, years: dangerous_intersections(
        records.crashes, years
    ),
}

# The column of each mart whose sum can be reconciled against the source tables.
CONTROL_COLUMNS = {
    "dataset_overview": "total_crashes_am",
    "crashes_per_hour": "all_amount",
    "sum_all": "inj_am",
    "dangerous_intersections": "number_of_crashes",
}


def rebuild_marts(
    warehouse: Warehouse,
    records: Records,
    years: Years = REPORTING_YEARS,
    names: Collection[str] = tuple(MARTS),
) -> dict[str, DataFrame]:
    """Rebuild the marts and return the published tables. If any mart fails, none are updated."""
    return MartStore(warehouse).publish(
        {name: MARTS[name](records, years) for name in names}
    )


def compute_control_totals(marts: dict[str, DataFrame]) -> DataFrame:
    """Return one row per mart with its row count and the sum of its control column."""
    summaries = (
        df.select(
            lit(name).alias("mart"),
            F.count("*").alias("row_count"),
            total(CONTROL_COLUMNS[name]).alias("control_total"),
        )
        for name, df in marts.items()
    )
    return reduce(DataFrame.unionByName, summaries)
