"""Diff a download against the stored crashes to preview a reload."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, every, least, lit, when

from roadledger.functions.measures import totals
from roadledger.loading.ingest import parse_raw_rows
from roadledger.operators.crashes import CRASH_KEYS, drop_null_collision_ids
from roadledger.operators.skew import salted_join
from roadledger.sources.datasets import CRASHES
from roadledger.sources.scratch import materialize


def compare_download(raw: DataFrame, crashes: DataFrame) -> DataFrame:
    """Classify each crash in a download as ``new``, ``changed`` or ``unchanged``.

    Parsed rows are compared as sets, so duplicates and date or number formatting are ignored. Both
    sides are unioned and grouped by all columns rather than joined on id, which avoids a
    many-to-many join for ids with many rows.
    """
    downloaded = drop_null_collision_ids(parse_raw_rows(CRASHES, raw))
    downloaded_ids = materialize(downloaded.select(*CRASH_KEYS).distinct())
    stored = salted_join(
        crashes.select(*CRASHES.columns), downloaded_ids, CRASH_KEYS, "semi"
    )
    combined = downloaded.withColumn("is_stored", lit(False)).unionByName(
        stored.withColumn("is_stored", lit(True))
    )
    on_both_sides = least("download_rows", "stored_rows") > 0
    status = (
        when(col("stored_rows") == 0, "new")
        .when(col("same_rows"), "unchanged")
        .otherwise("changed")
    )
    return (
        combined.groupBy(*CRASHES.columns)
        .agg(
            count_if(~col("is_stored")).alias("download_rows"),
            count_if("is_stored").alias("stored_rows"),
        )
        .groupBy("collision_id")
        .agg(
            *totals("download_rows", "stored_rows"),
            every(on_both_sides).alias("same_rows"),
        )
        .select("collision_id", status.alias("status"), "download_rows", "stored_rows")
    )
