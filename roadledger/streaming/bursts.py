"""Detect bursts of crashes that occur close together in time on the same street.

Session windows would store all sessions of the busiest street under one key and, without a
watermark, re-emit every session in every batch. Instead, the state store aggregates each street's
crashes into fixed time slots. A slot is as long as the session gap, so its crashes always belong
to the same session. A batch reads and writes only the slots it affects, however late its rows are.
On read, adjacent slots are merged within each day, then sessions are merged across midnight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    timestamp_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.clock import (
    SECONDS_PER_DAY,
    crash_epoch_seconds,
    has_valid_time,
)
from roadledger.functions.measures import totals
from roadledger.functions.text import tidy
from roadledger.operators.series import assign_run_ids
from roadledger.sources.warehouse import Table, Warehouse
from roadledger.streaming.sinks import BATCH_COLUMN, Streams, batch_table

SESSION_GAP_SECONDS = 1800

STREET_DAY_KEYS = ("crash_date", "street")
SLOT_KEYS = (*STREET_DAY_KEYS, "run")
AGGREGATE_COLUMNS = ("first", "last", "crash_count", "injured")
SLOT_SCHEMA = (
    "crash_date date, street string, run bigint,"
    " first bigint, last bigint, crash_count bigint, injured bigint"
)


def start_street_runs(streams: Streams, crashes: DataFrame) -> StreamingQuery:
    """Aggregate streaming crashes by street and time slot. A late crash can merge two sessions."""
    table = _get_slots_table(streams.warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.overwrite_partition((batch_id,), batch_df)

    events_df = crashes.filter(has_valid_time()).select(
        "crash_date",
        tidy("on_street_name").alias("street"),
        floor(crash_epoch_seconds() / SESSION_GAP_SECONDS).alias("run"),
        crash_epoch_seconds().alias("first"),
        crash_epoch_seconds().alias("last"),
        lit(1).alias("crash_count"),
        "injured",
    )
    slots_df = _aggregate_runs(events_df.filter(isnotnull("street")), STREET_DAY_KEYS)
    return streams.for_each_batch("street_runs", slots_df, "update", write_batch)


def street_bursts(warehouse: Warehouse, fewest_crashes: int = 3) -> DataFrame:
    """Return sessions with at least ``fewest_crashes`` crashes, including open sessions."""
    is_burst = col("crash_count") >= fewest_crashes
    is_near_midnight = (pmod("first", lit(SECONDS_PER_DAY)) < SESSION_GAP_SECONDS) | (
        pmod("last", lit(SECONDS_PER_DAY)) >= SECONDS_PER_DAY - SESSION_GAP_SECONDS
    )
    latest_values = max_by(struct(*AGGREGATE_COLUMNS), BATCH_COLUMN).alias("newest")
    # A street has only a few dozen slots per day, so deduplicate and sessionize in one shuffle.
    slots_df = _get_slots_table(warehouse).read().repartition(*STREET_DAY_KEYS)
    sessions_df = _sessionize(
        slots_df.groupBy(*SLOT_KEYS)
        .agg(latest_values)
        .select(*STREET_DAY_KEYS, "newest.*"),
        STREET_DAY_KEYS,
    )
    return (
        _sessionize(sessions_df.filter(is_burst | is_near_midnight), ["street"])
        .filter(is_burst)
        .select(
            "street",
            timestamp_seconds("first").alias("first_moment"),
            timestamp_seconds("last").alias("last_moment"),
            "crash_count",
            "injured",
        )
    )


def _get_slots_table(warehouse: Warehouse) -> Table:
    return batch_table(warehouse, "street_slots", SLOT_SCHEMA)


def _sessionize(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _aggregate_runs(assign_run_ids(df, keys, SESSION_GAP_SECONDS), keys)


def _aggregate_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    time_bounds = (F.min("first").alias("first"), F.max("last").alias("last"))
    return df.groupBy(*keys, "run").agg(*time_bounds, *totals("crash_count", "injured"))
