"""Deduplicate and monitor the update feed, which has at-least-once delivery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    timestamp_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.clock import (
    SECONDS_PER_DAY,
    reporting_delay_days,
    utc_epoch_day,
)
from roadledger.functions.measures import is_harmful, zero_if_null, totals
from roadledger.functions.text import tidy
from roadledger.operators.crashes import (
    CRASH_KEYS,
    drop_null_collision_ids,
    aggregate_crash_reports,
)
from roadledger.operators.skew import salted_join
from roadledger.sources.scratch import materialize
from roadledger.sources.warehouse import Table, Warehouse
from roadledger.streaming.sinks import BATCH_COLUMN, Streams, batch_table, cached

LATE_AFTER_DAYS = 30

SCHEMAS = {
    "unique_updates": (
        "update_id bigint, received_at timestamp, collision_id bigint, crash_date date,"
        " delay_days int, late boolean"
    ),
    "daily_updates": (
        "day timestamp, borough string, updates bigint, harmful_updates bigint, max_delay_days int"
    ),
    "amendment_alerts": (
        "update_id bigint, collision_id bigint, received_at timestamp,"
        " added_injured bigint, added_killed bigint, newly_fatal boolean"
    ),
}


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    batch_time = col("batch_time")
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def start_unique_updates(streams: Streams, updates: DataFrame) -> StreamingQuery:
    """Write deduplicated updates along with their reporting delay in days."""

    def add_delay_columns(batch_df: DataFrame) -> DataFrame:
        delay = reporting_delay_days()
        return batch_df.withColumns(
            {"delay_days": delay, "late": delay > LATE_AFTER_DAYS}
        )

    metadata_df = updates.select(
        "update_id", "received_at", "collision_id", "crash_date"
    )
    return _start_new_updates_sink(
        streams, "unique_updates", metadata_df, add_delay_columns
    )


def unique_updates(warehouse: Warehouse) -> DataFrame:
    """Return the updates written so far by :func:`start_unique_updates`."""
    return _table(warehouse, "unique_updates").read().drop(BATCH_COLUMN)


def start_feed_monitor(streams: Streams, updates: DataFrame) -> StreamingQuery:
    """Write the count and maximum delay of new updates by UTC arrival day and borough."""

    def aggregate_daily(batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("day", "borough").agg(
            count("*").alias("updates"),
            count_if("harmful").alias("harmful_updates"),
            F.max("delay_days").alias("max_delay_days"),
        )

    enriched_df = updates.select(
        "update_id",
        timestamp_seconds(utc_epoch_day("received_at") * SECONDS_PER_DAY).alias("day"),
        tidy("borough").alias("borough"),
        is_harmful().alias("harmful"),
        reporting_delay_days().alias("delay_days"),
    )
    return _start_new_updates_sink(
        streams, "daily_updates", enriched_df, aggregate_daily
    )


def aggregate_feed_windows(warehouse: Warehouse, days: int = 7) -> DataFrame:
    """Aggregate feed metrics over sliding windows of ``days`` starting at each UTC midnight."""
    return (
        _table(warehouse, "daily_updates")
        .read()
        .groupBy(window("day", f"{days} days", "1 day"), "borough")
        .agg(
            *totals("updates", "harmful_updates"),
            F.max("max_delay_days").alias("max_delay_days"),
        )
        .selectExpr("window.start AS window_start", "window.end AS window_end", "*")
        .drop("window")
    )


def start_amendment_alerts(
    streams: Streams, updates: DataFrame, crashes: DataFrame
) -> StreamingQuery:
    """Emit one alert for each update that reports more casualties than the stored crash.

    The stored counts are snapshotted once, when the stream starts.
    """
    baseline_df = materialize(
        aggregate_crash_reports(crashes).selectExpr(
            "collision_id", "injured AS stored_injured", "killed AS stored_killed"
        )
    )

    def build_alerts(batch_df: DataFrame) -> DataFrame:
        return (
            salted_join(batch_df, baseline_df, CRASH_KEYS)
            .selectExpr(
                "update_id",
                "collision_id",
                "received_at",
                "bigint(injured) - stored_injured AS added_injured",
                "bigint(killed) - stored_killed AS added_killed",
                "killed > 0 AND stored_killed <= 0 AS newly_fatal",
            )
            .filter("added_injured > 0 OR added_killed > 0")
        )

    casualty_counts_df = drop_null_collision_ids(updates).select(
        "update_id",
        "collision_id",
        "received_at",
        *(zero_if_null(name).alias(name) for name in ("injured", "killed")),
    )
    return _start_new_updates_sink(
        streams, "amendment_alerts", casualty_counts_df, build_alerts
    )


def amendment_alerts(warehouse: Warehouse) -> DataFrame:
    """Return the alerts written so far by :func:`start_amendment_alerts`."""
    return _table(warehouse, "amendment_alerts").read().drop(BATCH_COLUMN)


def _table(warehouse: Warehouse, name: str) -> Table:
    return batch_table(warehouse, name, SCHEMAS[name])


def _start_new_updates_sink(
    streams: Streams,
    name: str,
    updates: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Deduplicate updates, apply ``transform`` to each batch and write it to table ``name``."""
    table = _table(streams.warehouse, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            table.overwrite_partition((batch_id,), transform(cached_df))

    return streams.for_each_batch(
        name, deduplicate_stream(updates), "update", write_batch
    )
