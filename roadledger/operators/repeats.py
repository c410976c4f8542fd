"""Separation of the few duplicated records from the unique majority."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from roadledger.operators.skew import find_hot_keys, salted_join
from roadledger.sources.datasets import Dataset
from roadledger.sources.scratch import materialize


class DuplicateSplit(NamedTuple):
    """Rows with a unique record id, and the distinct versions of each duplicated record."""

    single_rows: DataFrame
    versions: DataFrame


def split_duplicates(dataset: Dataset, df: DataFrame) -> DuplicateSplit:
    """Split a table into unique and duplicated record ids, counting each version's ``copies``.

    Duplicates are detected from the id column alone, so only their rows need a full comparison.
    """
    keys = [dataset.record_id]
    df = df.select(*dataset.columns)
    duplicate_ids = materialize(
        df.groupBy(keys).count().filter(col("count") > 1).select(keys)
    )
    hot_keys = find_hot_keys(df, keys)
    duplicates_df = salted_join(df, duplicate_ids, keys, "semi", hot_keys)
    return DuplicateSplit(
        single_rows=salted_join(df, duplicate_ids, keys, "anti", hot_keys),
        versions=duplicates_df.groupBy(*dataset.columns).agg(
            count("*").alias("copies")
        ),
    )
