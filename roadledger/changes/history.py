"""Build the version history (SCD Type 2) of crash reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnotnull, lit, struct, when

from roadledger.operators.crashes import drop_null_collision_ids
from roadledger.operators.sequences import Sequences
from roadledger.operators.skew import find_hot_keys
from roadledger.sources.datasets import CRASHES, UPDATE_ORDER


def build_version_history(updates: DataFrame) -> DataFrame:
    """Return one row per report version, with its validity interval and changed columns.

    No-op updates do not create a version. ``valid_to`` is null for the current version.
    """
    feed = drop_null_collision_ids(updates)
    per_crash = Sequences(["collision_id"], UPDATE_ORDER)
    ordered = per_crash.cut(feed.distinct(), find_hot_keys(feed, per_crash.keys))
    reports = ordered.withColumn("report", struct(*CRASHES.columns))

    diff_exprs = (
        expr(f"if(report.{name} <=> previous.{name}, NULL, '{name}')")
        for name in CRASHES.columns
    )
    changed_columns = when(isnotnull("previous"), concat_ws(",", *diff_exprs))
    versions = (
        per_crash.with_previous(reports, "report", "previous")
        .withColumn("changed_columns", changed_columns)
        .filter(~col("changed_columns").eqNullSafe(""))
    )
    numbered = per_crash.with_running_sum(versions, lit(1), "version")
    return per_crash.with_next(numbered, "received_at", "valid_to").select(
        "collision_id",
        col("version").cast("int"),
        "update_id",
        col("received_at").alias("valid_from"),
        "valid_to",
        "changed_columns",
        "injured",
        "killed",
    )
