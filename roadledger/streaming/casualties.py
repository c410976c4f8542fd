"""Enrich casualties with their crash location using a stream-stream join."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    lit,
    make_interval,
    pmod,
    sequence,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.measures import is_casualty
from roadledger.operators.crashes import CRASH_KEYS, drop_null_collision_ids
from roadledger.operators.skew import HotKeys, find_hot_keys, two_sided_salted_join
from roadledger.session import create_small_dataframe
from roadledger.sources.tables import Records
from roadledger.sources.warehouse import Table, Warehouse
from roadledger.streaming.sinks import Streams

# Tolerance between a person's date and their crash's date, which often differ around midnight.
MAX_DAYS_APART = 1
# Longer periods store fewer copies of a casualty, but compare it with more reports of the same ID.
DAYS_PER_PERIOD = 7

# State is sorted by key, so putting the period first co-locates rows with nearby dates.
JOIN_KEYS = ("period", "collision_id")
LOCATED_CASUALTY_SCHEMA = (
    "collision_id bigint, unique_id bigint, person_type string, person_inj string,"
    " person_date date, crash_date date, borough string, on_street_name string"
)


def placed_casualties(warehouse: Warehouse) -> Table:
    """Return the table with one row per injured or killed person and matching crash report."""
    return warehouse.table("placed_casualties", LOCATED_CASUALTY_SCHEMA)


def start_placing_casualties(
    streams: Streams, crashes: DataFrame, persons: DataFrame, sample_tables: Records
) -> StreamingQuery:
    """Join the crash and person streams, regardless of arrival order or lateness.

    ``sample_tables`` holds data representative of the streams, such as the stored tables. It is
    only used to detect hot keys for salting and does not affect the result.
    """
    skewed_ids, hot_join_keys = _load_or_init_hot_keys(streams.warehouse, sample_tables)
    days = _period_length(skewed_ids)
    join_inputs = _explode_casualty_periods(persons, days), _select_crash_locations(
        crashes, days
    )
    if skewed_ids is None:
        # The daily-only state layout puts the ID first and stores the crash date only in the key.
        joined_df = two_sided_salted_join(
            *join_inputs, ("collision_id", "period"), *hot_join_keys
        )
        joined_df = joined_df.withColumn("crash_date", col("period"))
    else:
        joined_df = two_sided_salted_join(*join_inputs, JOIN_KEYS, *hot_join_keys)
    is_within_tolerance = F.abs(datediff("person_date", "crash_date")) <= MAX_DAYS_APART
    matched_df = joined_df.filter(is_within_tolerance).drop("period")
    return streams.append(
        "placed_casualties", matched_df, placed_casualties(streams.warehouse)
    )


def _period_length(skewed_ids: HotKeys | None) -> Column:
    """Return the period length in days. Skewed IDs use one day so they join only true matches."""
    if skewed_ids is None:
        return lit(1)
    return when(skewed_ids.include(CRASH_KEYS), 1).otherwise(DAYS_PER_PERIOD)


def _period_start(date_col: Column, days: Column) -> Column:
    """Return the start date of the period of length ``days`` that contains ``date_col``."""
    return date_sub(date_col, pmod(unix_date(date_col), days))


def _select_crash_locations(crashes: DataFrame, days: Column) -> DataFrame:
    keyed_df = drop_null_collision_ids(crashes).withColumn(
        "period", _period_start(col("crash_date"), days)
    )
    return keyed_df.select(
        "collision_id", "period", "borough", "on_street_name", "crash_date"
    )


def _explode_casualty_periods(persons: DataFrame, days: Column) -> DataFrame:
    """Explode casualties into one row per candidate crash period, for use as a join key.

    This reduces skew from the catch-all ID, which has persons from all years. State writes dominate
    the join's cost, and only casualties at a period boundary are stored more than once.
    """
    date_col = col("crash_date")
    first_period = _period_start(date_col - MAX_DAYS_APART, days)
    last_period = _period_start(date_col + MAX_DAYS_APART, days)
    return drop_null_collision_ids(persons.filter(is_casualty())).select(
        "collision_id",
        "unique_id",
        "person_type",
        "person_inj",
        date_col.alias("person_date"),
        explode(sequence(first_period, last_period, make_interval(days=days))).alias(
            "period"
        ),
    )


def _load_or_init_hot_keys(
    warehouse: Warehouse, sample_tables: Records
) -> tuple[HotKeys | None, list[HotKeys]]:
    """Return the skewed collision IDs and the hot keys for each side of the join.

    These determine the state layout, so they are persisted on first start and reused. A stream
    first started without skewed ID detection gets ``None`` for the IDs and keeps daily periods.
    """
    schema = "sides string, crowded string"
    table = warehouse.table("progress/placed_casualties_hot_keys", schema)
    if stored_row := table.read().first():
        skewed_ids = (
            HotKeys(dict(json.loads(stored_row.crowded)))
            if stored_row.crowded
            else None
        )
        return skewed_ids, [
            HotKeys(dict(salt_counts)) for salt_counts in json.loads(stored_row.sides)
        ]
    skewed_ids = find_hot_keys(
        drop_null_collision_ids(sample_tables.crashes), CRASH_KEYS
    )
    days = _period_length(skewed_ids)
    hot_join_keys = [
        find_hot_keys(
            _explode_casualty_periods(sample_tables.persons, days), JOIN_KEYS
        ),
        HotKeys({}),
    ]
    # On the crash side, only a skewed ID can produce a hot join key.
    if skewed_ids.pieces:
        hot_join_keys[1] = find_hot_keys(
            _select_crash_locations(sample_tables.crashes, days), JOIN_KEYS
        )
    salt_counts_by_side = [list(hot_keys.pieces.items()) for hot_keys in hot_join_keys]
    record = [
        json.dumps(salt_counts_by_side),
        json.dumps(list(skewed_ids.pieces.items())),
    ]
    table.overwrite(create_small_dataframe(warehouse.spark, [record], schema))
    return skewed_ids, hot_join_keys
