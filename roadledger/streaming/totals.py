"""Maintain monthly borough totals as corrections change a crash's counts, borough or date.

A correction must retract the crash's previous values, which Spark's streaming aggregations do not
support. Instead, the state store holds the latest report for each crash. A newer report emits its
own values and the negated values it replaces, and these deltas are added to the totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, shiftright, unix_micros, year
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadledger.functions.measures import zero_if_null, totals
from roadledger.functions.text import tidy
from roadledger.operators.crashes import CRASH_KEYS, drop_null_collision_ids
from roadledger.sources.datasets import UPDATE_ORDER
from roadledger.sources.warehouse import Table, Warehouse
from roadledger.streaming.sinks import BATCH_COLUMN, Streams, batch_table

GROUP_KEYS = ("borough", "year", "month")
METRIC_COLUMNS = ("crash_count", "injured", "killed")

TOTALS_SCHEMA = "borough string, year int, month int, crash_count bigint, injured bigint, killed bigint"
REPORT_SCHEMA = (
    f"collision_id bigint, received_at bigint, update_id bigint, {TOTALS_SCHEMA}"
)
# IDs are sequential, so each bucket of 2 ** 8 IDs shares one state entry and one Python call.
STATE_KEY_SHIFT_BITS = 8

Frames = Iterator[pd.DataFrame]


def start_borough_totals(streams: Streams, updates: DataFrame) -> StreamingQuery:
    """After every batch, write a snapshot of the totals over each crash's latest report."""
    snapshot_table = _get_snapshot_table(streams.warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_df = snapshot_table.read_partition((batch_id - 1,))
        totals_df = (
            batch_df.union(previous_df)
            .groupBy(*GROUP_KEYS)
            .agg(*totals(*METRIC_COLUMNS))
        )
        snapshot_table.overwrite_partition(
            (batch_id,), totals_df.where(col("crash_count") > 0)
        )

    reports_df = drop_null_collision_ids(updates).select(
        "collision_id",
        unix_micros("received_at").alias("received_at"),
        "update_id",
        tidy("borough").alias("borough"),
        year("crash_date").alias("year"),
        month("crash_date").alias("month"),
        lit(1).cast("bigint").alias("crash_count"),
        *(
            zero_if_null(name).cast("bigint").alias(name)
            for name in ("injured", "killed")
        ),
    )
    deltas_df = (
        reports_df.mapInPandas(_deduplicate_within_batches, REPORT_SCHEMA)
        .withColumn("neighbours", shiftright("collision_id", STATE_KEY_SHIFT_BITS))
        .groupBy("neighbours")
        .applyInPandasWithState(
            _update_report_state,
            outputStructType=TOTALS_SCHEMA,
            stateStructType=f"reports array<struct<{REPORT_SCHEMA}>>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.NoTimeout,
        )
    )
    return streams.for_each_batch("borough_totals", deltas_df, "append", write_batch)


def borough_totals(warehouse: Warehouse) -> DataFrame:
    """Return the latest snapshot written by :func:`start_borough_totals`."""
    snapshots_df = _get_snapshot_table(warehouse).read()
    (latest_batch_id,) = snapshots_df.agg(F.max(BATCH_COLUMN)).first()
    return snapshots_df.where(col(BATCH_COLUMN) == latest_batch_id).drop(BATCH_COLUMN)


def _get_snapshot_table(warehouse: Warehouse) -> Table:
    return batch_table(warehouse, "borough_totals", TOTALS_SCHEMA)


def _deduplicate_within_batches(frames: Frames) -> Frames:
    """Keep the latest report per crash in each Arrow batch.

    This runs before the shuffle to limit skew, as one crash can have a third of all updates.
    """
    for pdf in frames:
        yield pdf.sort_values(list(UPDATE_ORDER)).drop_duplicates(
            "collision_id", keep="last"
        )


def _update_report_state(_: tuple, frames: Frames, state: GroupState) -> Frames:
    latest_by_id = {
        report[0]: tuple(report) for report in (state.get[0] if state.exists else ())
    }
    previous_by_id = dict(latest_by_id)
    for pdf in frames:
        columns = (
            pdf[name].tolist()
            for name in (*CRASH_KEYS, *UPDATE_ORDER, *GROUP_KEYS, *METRIC_COLUMNS)
        )
        for report in zip(*columns):
            # Reports start with (collision_id, received_at, update_id). Keep the latest one.
            if report[:3] > latest_by_id.get(report[0], ())[:3]:
                latest_by_id[report[0]] = report
    new_reports = set(latest_by_id.values())
    old_reports = set(previous_by_id.values())
    if new_reports != old_reports:
        state.update((list(new_reports),))
        deltas = [
            (*report[3:6], *(sign * metric for metric in report[6:]))
            for sign, reports in (
                (1, new_reports - old_reports),
                (-1, old_reports - new_reports),
            )
            for report in reports
        ]
        yield pd.DataFrame(deltas, columns=[*GROUP_KEYS, *METRIC_COLUMNS])
