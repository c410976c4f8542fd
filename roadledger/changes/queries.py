"""Correction jobs that read a directory of input tables and write to a scratch warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.changes import hourly
from roadledger.changes.corrections import apply_corrections, compare_dashboards
from roadledger.changes.delays import compute_first_report_delays
from roadledger.changes.download_diff import compare_download
from roadledger.changes.history import build_version_history
from roadledger.changes.merge import merge_updates, get_merged_crashes_table
from roadledger.plans.cards import run_card_queries
from roadledger.plans.marts import rebuild_marts
from roadledger.sources.datasets import CRASHES
from roadledger.sources.mart_store import HOURLY_MART, MartStore
from roadledger.sources.scratch import materialize
from roadledger.sources.tables import read_crashes, read_raw, read_records, read_updates
from roadledger.sources.warehouse import Warehouse


def upsert_crash_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the crashes, then upsert the latest report for each crash in the update feed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(CRASHES, read_crashes(spark, sf_dir))
    merge_updates(warehouse, read_updates(spark, sf_dir))
    return (
        get_merged_crashes_table(warehouse)
        .read()
        .select(*CRASHES.columns, "year", "update_id")
    )


def crash_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each report's version history, with validity intervals and changed columns."""
    history = build_version_history(read_updates(spark, sf_dir))
    return Warehouse.scratch(spark).save("crash_versions", history)


def first_report_delay_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative share of new crashes reported, by borough and delay in days."""
    return compute_first_report_delays(
        read_updates(spark, sf_dir), read_crashes(spark, sf_dir)
    )


def download_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each crash in the download as new, changed or unchanged."""
    return compare_download(
        read_raw(spark, sf_dir, CRASHES), read_crashes(spark, sf_dir)
    )


def refresh_hourly_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the hourly mart, then refresh only the months affected by the update feed."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt(CRASHES, read_crashes(spark, sf_dir))
    rebuild_marts(warehouse, warehouse.records(), names=[HOURLY_MART])
    months = apply_corrections(warehouse, read_updates(spark, sf_dir))
    is_refreshed = hourly.is_in_months(months, col("month"))
    return hourly.hourly_mart(warehouse).withColumn("refreshed", is_refreshed)


def corrections_to_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the feed to the crashes and marts, and compare the dashboard cards before and after."""
    warehouse = Warehouse.scratch(spark)
    warehouse.adopt_all(read_records(spark, sf_dir))
    before = materialize(
        run_card_queries(rebuild_marts(warehouse, warehouse.records()))
    )
    apply_corrections(warehouse, read_updates(spark, sf_dir))
    return compare_dashboards(before, run_card_queries(MartStore(warehouse).read()))
