"""Compaction of the small files that appends leave in a stored table."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, monotonically_increasing_id, unix_date

from roadledger.operators.id_counts import count_distinct_ids
from roadledger.session import run_concurrently
from roadledger.sources.datasets import REPORTING_YEARS, Dataset
from roadledger.sources.scratch import materialize, release
from roadledger.sources.warehouse import Table, Warehouse, concurrent_output_writers

TARGET_FILE_BYTES = 128 << 20
ROWS_PER_SORT = 500_000
# Limit plan size: each file group sorted without a shuffle adds a scan to its year's query plan.
MOST_SCANS = 200
FILE_PATH_COLUMN = "_metadata.file_path"


class _FileStats(NamedTuple):
    path: str
    length: int
    rows: int


def compact(
    warehouse: Warehouse,
    dataset: Dataset,
    years: Collection[int] = REPORTING_YEARS,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact the partitions in ``years`` that have more files than their size requires.

    Rows and columns are unchanged, and old files are deleted only once the new ones are complete.
    Returns file counts before and after, and final row and distinct crash counts, for each
    non-empty year.
    """
    table = warehouse.dataset(dataset)
    before = materialize(
        _summarize_files_by_year(table).toDF("year", "files_before", "bytes_before")
    )
    target_files = ceil(col("bytes_before") / file_bytes)
    fragmented = before.filter(
        col("year").isin(*years) & (col("files_before") > target_files)
    )
    # Only one row per year is collected to the driver.
    if target_files_by_year := dict(fragmented.select("year", target_files).collect()):
        _rewrite_files(table, dataset, target_files_by_year)
    after = _summarize_files_by_year(table).select(
        "year", col("files").alias("files_after")
    )
    aggs = {"row_count": F.count("*")}
    counts = count_distinct_ids(
        table.read(), ["year"], "collision_id", {"distinct_crashes": True}, aggs
    )
    return (
        counts.join(before, "year")
        .join(after, "year")
        .select(
            "year",
            "files_before",
            "files_after",
            "bytes_before",
            *aggs,
            "distinct_crashes",
        )
    )


def _summarize_files_by_year(table: Table) -> DataFrame:
    return (
        table.files().groupBy("year").agg(F.count("*").alias("files"), F.sum("length"))
    )


def _rewrite_files(
    table: Table, dataset: Dataset, target_files_by_year: dict[int, int]
) -> None:
    """Rewrite each year with one task per output file, clustering by date for data skipping.

    Each input file belongs to one year, so tasks read whole files with no shuffle to group rows.

    Sorting a full output file takes gigabytes, so rows are pre-sorted in smaller runs. These are
    staged as Parquet, at a fraction of their shuffle size. Each run stays contiguous in whatever
    order the writer reads them, so each output page still covers a narrow date range.
    """
    # Merge schemas because merged reports have columns that loaded ones lack.
    stored = table.spark.read.parquet(table.path, mergeSchema=True)
    old_files = _list_non_empty_files(
        stored.filter(col("year").isin(*target_files_by_year))
    )
    sort_keys = ["crash_date", dataset.record_id]

    def rewrite_year(year: int) -> None:
        rows = stored.filter(col("year") == year)
        num_files = target_files_by_year[year]
        sorted_rows, num_partitions = _split_into_sorted_partitions(
            rows, old_files[year], sort_keys, num_files
        )
        if num_partitions <= num_files:
            _overwrite_year_partition(table, sorted_rows)
            return
        staged = materialize(sorted_rows)
        try:
            _overwrite_year_partition(
                table, _balance_files_across_tasks(staged, num_files)
            )
        finally:
            release(staged)

    run_concurrently(table.spark, rewrite_year, list(old_files))


def _overwrite_year_partition(table: Table, rows: DataFrame) -> None:
    """Overwrite a year. Each write has its own staging directory, so years can run concurrently."""
    with concurrent_output_writers(table.spark):
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(table.path, "overwrite", partitionBy="year")


def _list_non_empty_files(rows: DataFrame) -> dict[int, list[_FileStats]]:
    """Return the files that contain ``rows``, grouped by year and sorted by earliest date."""
    files = rows.groupBy("year", FILE_PATH_COLUMN, "_metadata.file_size").agg(
        F.count("*"), unix_date(F.min("crash_date")).alias("day")
    )
    # One row per file is collected, as Spark itself does to plan the scan.
    sorted_files = sorted(
        files.collect(), key=lambda file: (file.day or 0, file.file_path)
    )
    by_year = defaultdict(list)
    for year, path, num_bytes, num_rows, _ in sorted_files:
        by_year[year].append(_FileStats(path, num_bytes, num_rows))
    return by_year


def _split_into_sorted_partitions(
    rows: DataFrame, files: list[_FileStats], sort_keys: list[str], min_partitions: int
) -> tuple[DataFrame, int]:
    """Return the rows in at least ``min_partitions`` sorted partitions, and the partition count.

    Only files too large for one partition, or beyond the first ``MOST_SCANS`` groups, are shuffled.
    """
    most_bytes = sum(file.length for file in files) / min_partitions
    groups = _group_adjacent_files(files, most_bytes)[:MOST_SCANS]
    parts = (
        [_read_file_groups(rows, groups).sortWithinPartitions(sort_keys)]
        if groups
        else []
    )
    ungrouped = set(files).difference(*groups)
    num_ranges = math.ceil(_estimate_partition_count(ungrouped, most_bytes))
    if ungrouped:
        parts.append(
            _range_partition_and_sort(
                rows.filter(_is_in_files(ungrouped)), sort_keys, num_ranges
            )
        )
    return reduce(DataFrame.union, parts), len(groups) + num_ranges


def _estimate_partition_count(
    files: Collection[_FileStats], most_bytes: float
) -> float:
    num_rows = sum(file.rows for file in files)
    num_bytes = sum(file.length for file in files)
    return max(num_rows / ROWS_PER_SORT, num_bytes / most_bytes)


def _group_adjacent_files(
    files: list[_FileStats], most_bytes: float
) -> list[list[_FileStats]]:
    """Pack adjacent ``files`` into groups that each fit one partition, skipping oversized files."""
    groups, num_rows, num_bytes = [], 0, 0
    for file in files:
        if _estimate_partition_count([file], most_bytes) > 1:
            continue
        num_rows = num_rows + file.rows
        num_bytes = num_bytes + file.length
        if not groups or num_rows > ROWS_PER_SORT or num_bytes > most_bytes:
            groups.append([])
            num_rows, num_bytes = file.rows, file.length
        groups[-1].append(file)
    return groups


def _balance_files_across_tasks(rows: DataFrame, count: int) -> DataFrame:
    """Distribute one year's files across ``count`` tasks, roughly balanced by size in bytes."""
    if count == 1:
        return rows.coalesce(1)
    (files,) = _list_non_empty_files(rows).values()
    groups = [[] for _ in range(count)]
    group_bytes = [0] * count
    for file in sorted(files, key=lambda file: -file.length):
        smallest_index = group_bytes.index(min(group_bytes))
        groups[smallest_index].append(file)
        group_bytes[smallest_index] += file.length
    return _read_file_groups(rows, groups)


def _read_file_groups(rows: DataFrame, groups: list[list[_FileStats]]) -> DataFrame:
    """Read each group of files in one task. Spark prunes all other files from each scan."""
    scans = [rows.filter(_is_in_files(group)).coalesce(1) for group in groups]
    if len(scans) > 1:
        # Add an empty scan, since a union of only single-partition inputs would run as one task.
        scans.append(rows.filter(col(FILE_PATH_COLUMN) == ""))
    return reduce(DataFrame.union, scans)


def _is_in_files(files: Collection[_FileStats]) -> Column:
    return col(FILE_PATH_COLUMN).isin([file.path for file in files])


def _range_partition_and_sort(
    rows: DataFrame, sort_keys: list[str], count: int
) -> DataFrame:
    """Sort into ``count`` even range partitions, splitting tied keys by input position."""
    return (
        rows.withColumn("position", monotonically_increasing_id())
        .repartitionByRange(count, *sort_keys, "position")
        .drop("position")
        .sortWithinPartitions(sort_keys)
    )
