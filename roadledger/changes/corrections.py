"""Propagate corrections from the update feed to the dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame

from roadledger.changes.hourly import StaleMonthTracker
from roadledger.changes.merge import merge_updates
from roadledger.plans.marts import rebuild_marts
from roadledger.sources.mart_store import HOURLY_MART, MartStore
from roadledger.sources.warehouse import Partition, Warehouse


def apply_corrections(warehouse: Warehouse, updates: DataFrame) -> list[Partition]:
    """Merge ``updates``, refresh all published marts and return the affected months.

    If a run fails between the merge and the refresh, the next call completes the pending refresh.
    """
    tracker = StaleMonthTracker(warehouse)
    months = merge_updates(warehouse, updates, tracker.add)
    tracker.settle()
    rebuild_non_hourly_marts(warehouse)
    return months


def rebuild_non_hourly_marts(warehouse: Warehouse) -> None:
    """Rebuild all published marts except the hourly mart, the only one refreshable by month."""
    if names := MartStore(warehouse).names() - {HOURLY_MART}:
        rebuild_marts(warehouse, warehouse.records(), names=names)


def compare_dashboards(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two dashboard snapshots on card and label. Metrics are null where a label is absent."""
    keys = ["card", "label"]
    return (
        before.toDF(*keys, "amount_before", "injured_before")
        .join(after.toDF(*keys, "amount_after", "injured_after"), keys, "full")
        .select(
            *keys, "amount_before", "amount_after", "injured_before", "injured_after"
        )
    )
