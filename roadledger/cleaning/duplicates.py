"""Deduplicate stored records and detect crashes that were reported more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    expr,
    floor,
)

from roadledger.functions.clock import crash_epoch_seconds, has_valid_time
from roadledger.functions.measures import totals
from roadledger.operators.components import connected_components
from roadledger.operators.crashes import (
    INTERSECTION_KEYS,
    filter_intersection_crashes,
    drop_null_collision_ids,
)
from roadledger.operators.repeats import split_duplicates
from roadledger.operators.series import assign_run_ids
from roadledger.operators.skew import salted_join
from roadledger.sources.datasets import Dataset
from roadledger.sources.scratch import materialize

SLOTS_PER_PERIOD = 50_000


def deduplicate_records(dataset: Dataset, df: DataFrame) -> DataFrame:
    """Keep the latest-dated row for each record id, with counts of ``copies`` and ``versions``.

    Ties are broken column by column in ascending order with nulls last, so the result is
    deterministic regardless of input order.
    """
    record_id = dataset.record_id
    value_cols = [name for name in dataset.columns if name != record_id]
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in value_cols)
    sort_key = expr(f"struct(-unix_date(crash_date), {nulls_last})")
    unique_rows, versions = split_duplicates(dataset, df)
    deduplicated = (
        versions.groupBy(record_id)
        .agg(
            F.min(sort_key).alias("kept"),
            *totals("copies"),
            count("*").alias("versions"),
        )
        .select(
            record_id, *(f"kept.{name}" for name in value_cols), "copies", "versions"
        )
    )
    return unique_rows.selectExpr("*", "1L AS copies", "1L AS versions").unionByName(
        deduplicated
    )


def group_duplicate_reports(crashes: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Group crash ids reported at the same intersection within ``gap_seconds`` of each other.

    Groups are the connected components of these links, identified by their smallest id. To avoid
    pairwise comparisons, each id is linked to the smallest id of every session it belongs to.
    """
    slot_key = (*INTERSECTION_KEYS, "slot")
    reports = materialize(
        filter_intersection_crashes(
            drop_null_collision_ids(crashes).filter(has_valid_time())
        ).select(
            "collision_id", *INTERSECTION_KEYS, crash_epoch_seconds().alias("moment")
        )
    ).withColumn("slot", floor(col("moment") / gap_seconds))
    edges = salted_join(
        reports.drop("moment"),
        _find_multi_crash_sessions(reports, gap_seconds),
        slot_key,
    )
    members = connected_components(edges.select("collision_id", "leader").distinct())
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return salted_join(members, groups, ["component"]).select(
        col("node").alias("collision_id"), "group_id", "group_size"
    )


def _find_multi_crash_sessions(reports: DataFrame, gap_seconds: int) -> DataFrame:
    """Return the time slots of sessions with multiple crash ids, with the smallest as ``leader``.

    Reports in the same slot are always within the gap, so only slots need sorting. The sort is
    partitioned into periods that overlap by one slot, so sessions still connect across periods.
    """
    slots = reports.groupBy(*INTERSECTION_KEYS, "slot").agg(
        F.min("moment").alias("first"),
        F.max("moment").alias("last"),
        F.min("collision_id").alias("lowest"),
        F.max("collision_id").alias("highest"),
    )
    periods = (floor((col("slot") - offset) / SLOTS_PER_PERIOD) for offset in (0, 1))
    slots = slots.withColumn("period", explode(array_distinct(array(*periods))))
    window = Window.partitionBy(*INTERSECTION_KEYS, "period", "run")
    return (
        assign_run_ids(slots, [*INTERSECTION_KEYS, "period"], gap_seconds)
        .withColumns(
            {
                "leader": F.min("lowest").over(window),
                "highest": F.max("highest").over(window),
            }
        )
        .filter(col("leader") != col("highest"))
        .select(*INTERSECTION_KEYS, "slot", "leader")
    )
