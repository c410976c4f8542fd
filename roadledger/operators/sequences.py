"""Skew-resistant window functions for groups that may be too large for one task.

A regular window sorts each group in a single task. Here, groups with hot keys are first
range-partitioned into segments. Each function runs within a segment, and its result is combined
with aggregates of the group's other segments. All other groups stay unsplit and cost no more than
a regular window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from roadledger.functions.measures import zero_if_null
from roadledger.operators.skew import HotKeys
from roadledger.session import get_shuffle_partitions
from roadledger.sources.scratch import materialize

SEGMENT = "segment"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Sequences:
    """Window operations partitioned by non-null ``keys`` and sorted by an ``order`` with no ties.

    Call :meth:`cut` first. Its result may be filtered and passed through the other methods in
    any order; they share a single shuffle.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def cut(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        """Add ``segment``, which increases with the sort order for hot keys and is otherwise null."""
        unsegmented_df = df.withColumn(SEGMENT, lit(None).cast("int"))
        if not hot_keys.pieces:
            return unsegmented_df
        is_hot = hot_keys.include(self.keys)
        num_segments = get_shuffle_partitions(df.sparkSession)
        hot_df = df.filter(is_hot).repartitionByRange(
            num_segments, *self.keys, *self.order
        )
        # Range boundaries are nondeterministic, so materialize to keep the segment ids stable.
        segmented_df = materialize(hot_df.withColumn(SEGMENT, spark_partition_id()))
        return unsegmented_df.filter(~is_hot).unionByName(segmented_df)

    def with_previous(self, df: DataFrame, value_col: str, name: str) -> DataFrame:
        """Add the lag of ``value_col``, which must be non-null. A group's first row gets null."""
        last_value = max_by(value_col, struct(*self.order))
        joined_df = self._carry(
            df, last_value, lag("summary").over(self._segments), name
        )
        return joined_df.withColumn(
            name, coalesce(lag(value_col).over(self._rows), name)
        )

    def with_next(self, df: DataFrame, value_col: str, name: str) -> DataFrame:
        """Add the lead of ``value_col``, which must be non-null. A group's last row gets null."""
        first_value = min_by(value_col, struct(*self.order))
        joined_df = self._carry(
            df, first_value, lead("summary").over(self._segments), name
        )
        return joined_df.withColumn(
            name, coalesce(lead(value_col).over(self._rows), name)
        )

    def with_running_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        offset = F.sum("summary").over(self._segments.rowsBetween(*_PRECEDING_FRAME))
        local_sum = F.sum(value).over(self._rows.rowsBetween(*_CUMULATIVE_FRAME))
        return self._carry(df, F.sum(value), offset, name).withColumn(
            name, local_sum + zero_if_null(name)
        )

    def with_group_sum(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the sum of ``value`` over the whole group."""
        group_sum = F.sum("summary").over(self._segments.rowsBetween(*_UNBOUNDED_FRAME))
        local_sum = F.sum(value).over(self._rows.rowsBetween(*_UNBOUNDED_FRAME))
        return self._carry(df, F.sum(value), group_sum, name).withColumn(
            name, coalesce(name, local_sum)
        )

    @property
    def _rows(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SEGMENT).orderBy(*self.order)

    @property
    def _segments(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SEGMENT)

    def _carry(
        self, df: DataFrame, segment_agg: Column, window_expr: Column, name: str
    ) -> DataFrame:
        segment_keys = [*self.keys, SEGMENT]
        summaries = (
            df.filter(isnotnull(SEGMENT))
            .groupBy(segment_keys)
            .agg(segment_agg.alias("summary"))
        )
        # Safe to broadcast: at most one row per hot key, plus one per segment.
        return df.join(
            broadcast(summaries.select(*segment_keys, window_expr.alias(name))),
            segment_keys,
            "left",
        )
