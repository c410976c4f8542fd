"""Exact distinct id counts using bitmaps, with a much smaller shuffle than ``count_distinct``.

Each id maps to one bit in a 64-bit word. Ids are sequential, so map-side aggregation packs up to
64 of them into one row before the shuffle; sparse ids cost the same as ``count_distinct``.
A large group's words are distributed across all tasks and can be rolled up to any coarser grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, expr, lit, shiftright, when

from roadledger.functions.measures import total


def id_word(id_col: str) -> Column:
    """Return the index of the bitmap word that holds an id, for use as a grouping key."""
    return shiftright(id_col, 6).alias("id_word")


def id_bitmask(id_col: str) -> Column:
    """Return an id's bitmask within its word. Combine masks with ``bit_or``."""
    return expr(f"shiftleft(1L, int({id_col} & 63))")


def count_set_bits(words: Column | str) -> Column:
    """Count the ids in a group's bitmap words. Each word must already be fully merged."""
    return total(bit_count(words))


def count_distinct_ids(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    conditions: Mapping[str, Column | bool],
    additive: Mapping[str, Column] | None = None,
    merged: Mapping[str, tuple[Column, Callable[[str], Column]]] | None = None,
) -> DataFrame:
    """Count the distinct non-null ``id_col`` values that meet each condition, grouped by ``keys``.

    ``conditions`` maps output columns to predicates; an id is counted if any of its rows matches.
    ``additive`` maps output columns to counts or sums, which are computed in the same pass.
    ``merged`` maps output columns to (partial aggregate, merge function) pairs for other aggregates.
    """
    merged = {name: (agg, total) for name, agg in (additive or {}).items()} | dict(
        merged or {}
    )
    bitmask = id_bitmask(id_col)
    return (
        df.groupBy(*keys, id_word(id_col))
        .agg(
            *(
                bit_or(when(lit(condition), bitmask)).alias(name)
                for name, condition in conditions.items()
            ),
            *(partial_agg.alias(name) for name, (partial_agg, _) in merged.items()),
        )
        .groupBy(*keys)
        .agg(
            *(count_set_bits(name).alias(name) for name in conditions),
            *(merge_fn(name).alias(name) for name, (_, merge_fn) in merged.items()),
        )
    )
