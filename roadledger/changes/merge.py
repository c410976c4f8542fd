"""Upsert new and corrected reports from the update feed into the crashes table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, max_by, struct

from roadledger.operators.crashes import CRASH_KEYS, drop_null_collision_ids
from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.operators.years import (
    filter_by_years,
    collect_distinct_months,
    with_year,
)
from roadledger.sources.datasets import (
    CRASHES,
    UPDATE_ORDER,
    UPDATE_SCHEMA,
    UPDATE_METADATA_SCHEMA,
)
from roadledger.sources.scratch import materialize
from roadledger.sources.warehouse import (
    YEAR_PARTITION_COLUMNS,
    Partition,
    Table,
    Warehouse,
)


def get_latest_reports(updates: DataFrame) -> DataFrame:
    """Return the last received report for each crash, breaking ties by highest ``update_id``."""
    report = struct(*(name for name in updates.columns if name != "collision_id"))
    return (
        drop_null_collision_ids(updates)
        .groupBy("collision_id")
        .agg(max_by(report, struct(*UPDATE_ORDER)).alias("report"))
        .select("collision_id", "report.*")
    )


def merge_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    pre_write_hook: Callable[[list[Partition]], object] = lambda months: None,
) -> list[Partition]:
    """Upsert each crash's latest report, replacing all its rows, and return the affected months.

    Only year partitions that gain or lose a row are rewritten. Merged rows keep their ``update_id``
    and ``received_at`` (null on bulk-loaded rows), so an older report never overwrites a newer one.
    The merge is therefore idempotent, and batches can be applied in any order.

    ``pre_write_hook`` is called with the affected months before any of their rows change.
    """
    _quarantine_updates(warehouse, updates.filter(isnull("collision_id")))
    table = get_merged_crashes_table(warehouse)
    stored = table.read()
    upserts = materialize(
        with_year(_drop_superseded_reports(get_latest_reports(updates), stored))
    )
    upsert_ids = upserts.select("collision_id")

    hot_keys = find_hot_keys(stored, CRASH_KEYS)
    key_date_cols = [*CRASH_KEYS, "crash_date"]
    replaced = salted_join(
        stored.select(key_date_cols), upsert_ids, CRASH_KEYS, "semi", hot_keys
    )
    months = collect_distinct_months(replaced.union(upserts.select(key_date_cols)))
    if years := {year for year, _ in months}:
        pre_write_hook(months)
        unchanged = salted_join(
            filter_by_years(stored, years), upsert_ids, CRASH_KEYS, "anti", hot_keys
        )
        table.replace(unchanged.unionByName(upserts), [(year,) for year in years])
    return months


def get_merged_crashes_table(warehouse: Warehouse) -> Table:
    """Return the crashes table, including the update metadata columns."""
    schema = f"{CRASHES.schema}, {UPDATE_METADATA_SCHEMA}, year int"
    return warehouse.table(CRASHES.name, schema, YEAR_PARTITION_COLUMNS)


def unapplied_updates(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated updates with no ``collision_id``, quarantined for review."""
    return warehouse.table("unapplied_updates", UPDATE_SCHEMA)


def _quarantine_updates(warehouse: Warehouse, updates: DataFrame) -> None:
    table = unapplied_updates(warehouse)
    table.append(
        updates.dropDuplicates(["update_id"]).join(table.read(), "update_id", "anti")
    )


def _drop_superseded_reports(reports: DataFrame, stored: DataFrame) -> DataFrame:
    applied_updates = stored.filter(isnotnull("update_id")).select(
        col("collision_id").alias("merged_id"),
        struct(*UPDATE_ORDER).alias("merged_stamp"),
    )
    is_same_crash = col("collision_id") == col("merged_id")
    is_older = struct(*UPDATE_ORDER) < col("merged_stamp")
    return reports.join(applied_updates, is_same_crash & is_older, "anti")
