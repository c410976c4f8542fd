"""Tests that compaction merges files without shuffling their rows. All rows are synthetic."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from roadledger.loading import compaction
from roadledger.sources.datasets import CRASHES
from roadledger.sources.warehouse import Warehouse
from tests.support.results import collect_sorted_rows
from tests.support.tables import to_arrow_table, crash
from tests.support.tasks import watching_shuffles, watching_sorts


@pytest.fixture
def store(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "odd name 100%"))


def get_partition_path(warehouse, year):
    return Path(warehouse.dataset(CRASHES).path, f"year={year}")


def fill(warehouse, year, *row_counts):
    """Write one Parquet file per row count and return their total size in bytes.

    The data includes null and duplicate IDs, null strings and duplicate rows.
    """
    partition_dir = get_partition_path(warehouse, year)
    partition_dir.mkdir(parents=True)
    for file_index, row_count in enumerate(row_counts):
        rows = [
            crash(
                n % 50 or None,
                f"{year}-{12 - n % 12:02}-01",
                borough=[None, "", "Docks"][n % 3],
            )
            for n in range(row_count)
        ]
        pq.write_table(
            to_arrow_table("crashes", rows),
            partition_dir / f"part {file_index}.parquet",
        )
    return sum(file.stat().st_size for file in partition_dir.iterdir())


def read_dates_per_file(warehouse, year):
    files = get_partition_path(warehouse, year).glob("*.parquet")
    return [pq.ParquetFile(file).read()["crash_date"].to_pylist() for file in files]


@pytest.mark.parametrize("files", [1, 3])
@pytest.mark.parametrize("rows_per_sort", [500, 500_000])
def test_merges_small_files_without_shuffling_rows(
    spark, store, tmp_path, monkeypatch, rows_per_sort, files
):
    monkeypatch.setattr(compaction, "ROWS_PER_SORT", rows_per_sort)
    total_bytes = fill(store, 2020, *[200] * 12)
    rows_before = collect_sorted_rows(store.dataset(CRASHES).read())
    with watching_shuffles(spark, tmp_path) as shuffle_counts:
        compaction.compact(store, CRASHES, file_bytes=math.ceil(total_bytes / files))
    assert shuffle_counts["written"] <= 2 * 12
    assert list(map(len, read_dates_per_file(store, 2020))) == [2400 // files] * files
    assert collect_sorted_rows(store.dataset(CRASHES).read()) == rows_before


@pytest.mark.parametrize("most_scans", [2, 200])
def test_sorts_mixed_size_files_in_bounded_chunks(
    spark, store, tmp_path, monkeypatch, most_scans
):
    monkeypatch.setattr(compaction, "ROWS_PER_SORT", 500)
    monkeypatch.setattr(compaction, "MOST_SCANS", most_scans)
    total_bytes = fill(store, 2020, 2000, 0, *[200] * 7)
    rows_before = collect_sorted_rows(store.dataset(CRASHES).read())
    with watching_sorts(spark, tmp_path) as row_counts:
        compaction.compact(store, CRASHES, file_bytes=math.ceil(total_bytes / 2))
    assert sum(row_counts) == 3400 and max(row_counts) < 700
    first_count, second_count = map(len, read_dates_per_file(store, 2020))
    assert max(first_count, second_count) < 2 * min(first_count, second_count)
    assert collect_sorted_rows(store.dataset(CRASHES).read()) == rows_before


def test_sorts_small_partition_by_date_and_handles_empty_files(store):
    fill(store, 2019, 0, 0)
    fill(store, 2020, 30, 0, 60)
    fill(store, 2021, 1, 1)
    rows_before = collect_sorted_rows(store.dataset(CRASHES).read())
    report_df = compaction.compact(store, CRASHES).drop("bytes_before")
    assert collect_sorted_rows(report_df) == [(2020, 3, 1, 90, 49), (2021, 2, 1, 2, 0)]
    (dates,) = read_dates_per_file(store, 2020)
    assert dates == sorted(dates)
    assert collect_sorted_rows(store.dataset(CRASHES).read()) == rows_before
