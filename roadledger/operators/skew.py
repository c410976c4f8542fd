"""Joins that handle data skew, where one key accounts for a large share of the rows.

Hot keys are inherent in collision data: a placeholder collision id, the city's main road, a
heavily duplicated report. Adaptive query execution (AQE) cannot split them when the other side of
the join is an aggregate, which is nearly always the case here, so they are salted instead.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from roadledger.operators.columns import with_column_no_inline
from roadledger.session import get_shuffle_partitions

# Sampling fraction for estimating key frequencies. The joins themselves use every row.
PROBED_SHARE = 0.01
# Minimum row count for a hot key. Smaller keys fit in one task regardless of their share.
FEWEST_HOT_ROWS = 5_000
# Salt buckets hash to arbitrary tasks, so they must be much smaller than a task to balance the load.
SALT_BUCKETS_PER_TASK = 8


@dataclass(frozen=True)
class HotKeys:
    """Keys that are too large for one task, as a mapping from key hash to salt bucket count.

    They affect only partitioning. Results never depend on which keys are considered hot.
    """

    pieces: Mapping[int, int]

    def include(self, keys: Sequence[str]) -> Column:
        """Return whether a row's ``keys`` are hot."""
        return xxhash64(*keys).isin(*self.pieces)

    def pieces_of(self, keys: Sequence[str]) -> Column:
        """Return the number of salt buckets for a row's ``keys``, or 1 if they are not hot."""
        entries = ", ".join(f"{key}L, {count}" for key, count in self.pieces.items())
        return when(
            self.include(keys), expr(f"map({entries})")[xxhash64(*keys)]
        ).otherwise(1)


def find_hot_keys(rows: DataFrame, *key_sets: Sequence[str]) -> HotKeys:
    """Estimate which keys would fill at least half a partition, for several joins in one pass.

    There are at most two such keys per shuffle partition, which bounds the rows collected.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession) * len(key_sets)
    hashes = explode(array(*(xxhash64(*keys) for keys in key_sets)))
    top_keys = (
        rows.sample(PROBED_SHARE, seed=0)
        .select(hashes.alias("hash"))
        .rollup("hash")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= FEWEST_HOT_ROWS * PROBED_SHARE)
        .orderBy(desc("size"), "hash")
        .take(2 * num_partitions + 1)
    )
    sizes = dict(top_keys)
    partition_size = sizes.pop(None, 0) / num_partitions
    skew_ratios = {
        key: size / partition_size
        for key, size in sizes.items()
        if size >= partition_size / 2
    }
    return HotKeys(
        {
            key: math.ceil(ratio * SALT_BUCKETS_PER_TASK)
            for key, ratio in skew_ratios.items()
        }
    )


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``rows``.

    Only the rows of ``other`` with a hot key are replicated to each salt bucket. Detecting hot keys
    takes an extra scan of ``rows``, so pass ``hot`` if they are known or cheaper to find elsewhere.
    """
    rows, other, salt_cols = _salt_join_inputs(
        rows, other, keys, hot or find_hot_keys(rows, keys), "salt"
    )
    return rows.join(other, [*keys, *salt_cols], how).drop(*salt_cols)


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_hot_keys: HotKeys,
    right_hot_keys: HotKeys,
) -> DataFrame:
    """Inner join two batch or streaming DataFrames, salting the hot keys on both sides."""
    left, right, left_salt = _salt_join_inputs(left, right, keys, left_hot_keys, "salt")
    right, left, right_salt = _salt_join_inputs(
        right, left, keys, right_hot_keys, "other_salt"
    )
    return left.join(right, [*keys, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )


def join_aggregate(rows: DataFrame, aggregated_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` with an aggregate by ``key``, allowing AQE to split skewed partitions.

    AQE does so only if both sides are shuffled for the join itself, so the aggregate's partitioning
    is hidden from the planner. Reshuffling a small aggregate is cheaper than detecting hot keys.
    """
    return rows.join(with_column_no_inline(aggregated_df, key, col(key)), key)


def _salt_join_inputs(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], hot: HotKeys, name: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``rows``, replicate them in ``other``, and return both with any salt key."""
    if rows.select(*keys).dtypes != other.select(*keys).dtypes:
        raise TypeError(
            f"the keys {keys} must have equal types on both sides, to hash alike"
        )
    if not hot.pieces:
        return rows, other, []
    num_buckets = hot.pieces_of(keys)
    # The partition id spreads exact duplicates and, unlike a random salt, is stable across retries.
    salt = pmod(
        F.hash(*rows.columns).cast("bigint") + spark_partition_id(), num_buckets
    )
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    return (
        rows.withColumn(name, salt.cast("int")),
        other.withColumn(name, all_salts),
        [name],
    )
