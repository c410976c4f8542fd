"""Measure the delay between a crash and its first report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct

from roadledger.functions.clock import reporting_delay_days
from roadledger.operators.crashes import (
    drop_null_collision_ids,
    with_normalized_borough,
)
from roadledger.sources.datasets import UPDATE_ORDER


def compute_first_report_delays(updates: DataFrame, crashes: DataFrame) -> DataFrame:
    """Count new crashes by borough and first-report delay in days, with the cumulative share.

    ``reported_share`` indicates how complete the data for a recent day is. Updates to crashes that
    are already stored are corrections rather than first reports, so they are excluded.
    """
    report = struct("borough", reporting_delay_days().alias("delay_days"))
    borough_window = Window.partitionBy("borough")
    running_count = F.sum("crash_count").over(borough_window.orderBy("delay_days"))
    return (
        with_normalized_borough(drop_null_collision_ids(updates))
        .groupBy("collision_id")
        .agg(min_by(report, struct(*UPDATE_ORDER)).alias("first"))
        .join(crashes.select("collision_id").distinct(), "collision_id", "anti")
        .groupBy("first.borough", "first.delay_days")
        .agg(count("*").alias("crash_count"))
        .withColumn(
            "reported_share", running_count / F.sum("crash_count").over(borough_window)
        )
    )
