"""Tests that table writes avoid large per-task sorts. All test data is synthetic."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest

from roadledger.changes.merge import merge_updates
from roadledger.changes.queries import corrections_to_dashboard
from roadledger.cleaning.queries import dedupe_persons
from roadledger.loading import compaction
from roadledger.plans.requests import run_request
from roadledger.session import temporary_settings
from roadledger.sources.datasets import CRASHES
from roadledger.sources.tables import read_raw, read_records
from roadledger.sources.warehouse import concurrent_output_writers
from tests.support.results import collect_sorted_rows
from tests.support.tables import crash, frame, update
from tests.support.tasks import watching_held_writes, watching_sorts

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.mark.parametrize("distinct", [1, 3000])
def test_compaction_sorts_large_file_in_small_chunks(
    spark, warehouse, tmp_path, monkeypatch, distinct
):
    monkeypatch.setattr(compaction, "ROWS_PER_SORT", 300, raising=False)
    ids = [i % distinct for i in range(3000)]
    crashes = [crash(i or None, f"2020-{i % 12 + 1:02}-01") for i in ids]
    warehouse.adopt(CRASHES, frame(spark, "crashes", crashes).repartition(4))
    table = warehouse.dataset(CRASHES)
    expected = collect_sorted_rows(table.read())
    with watching_sorts(spark, tmp_path) as sort_sizes:
        compaction.compact(warehouse, CRASHES)
    assert sum(sort_sizes) == 3000 and max(sort_sizes) < 600
    assert collect_sorted_rows(table.read()) == expected
    (path,) = table.read().inputFiles()
    dates = pq.read_table(path)["crash_date"].to_pylist()
    assert sum(current < previous for previous, current in zip(dates, dates[1:])) < len(
        sort_sizes
    )


def test_temporary_setting_persists_until_last_overlapping_context_exits(spark):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = temporary_settings(spark, {key: "5"})
    first_context.__enter__()
    with temporary_settings(spark, {key: "5"}):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None


def test_deduplicated_persons_are_written_without_sorting(spark, uniform, tmp_path):
    with watching_sorts(spark, tmp_path) as sort_sizes:
        assert dedupe_persons(spark, uniform).count() == 1000
    assert not any(sort_sizes)


def test_task_handles_more_year_partitions_than_concurrent_writers(spark, warehouse):
    crashes = [crash(i, f"{1950 + i % 80}-06-01") for i in range(240)]
    warehouse.adopt(CRASHES, frame(spark, "crashes", crashes).coalesce(1))
    actual = collect_sorted_rows(
        warehouse.dataset(CRASHES).read(), "collision_id", "year"
    )
    assert actual == [(i, 1950 + i % 80) for i in range(240)]


def test_merge_does_not_sort_rewritten_partitions(spark, warehouse, uniform, tmp_path):
    updates = [update(i, "2024-01-01", crash(i, injured=1)) for i in range(12)]
    with watching_sorts(spark, tmp_path) as sort_sizes:
        warehouse.adopt_all(read_records(spark, uniform))
        merge_updates(warehouse, frame(spark, "crash_updates", updates))
    assert max(sort_sizes, default=0) <= len(updates)
    stored_df = warehouse.dataset(CRASHES).read()
    assert collect_sorted_rows(stored_df.selectExpr("count(*)", "sum(injured)")) == [
        (1000, 12)
    ]


def test_load_request_does_not_sort_rows(spark, warehouse, uniform, tmp_path):
    with watching_sorts(spark, tmp_path) as sort_sizes:
        result = run_request(
            warehouse, partial(read_raw, spark, uniform), "V", range(2012, 2024)
        )
    assert not any(sort_sizes)
    assert result == ("load", "V", 1000, 1000)


def test_corrections_with_outlier_years_do_not_sort_stored_tables(
    spark, misdated, tmp_path
):
    with watching_held_writes(spark, tmp_path) as sort_sizes:
        cards_df = corrections_to_dashboard(spark, misdated)
    assert max(sort_sizes) < 200
    totals = collect_sorted_rows(
        cards_df.filter("card = 'totals'"), "amount_before", "amount_after"
    )
    assert totals == [(2000, 2000), (2000, 2000), (2000, 2001)]


def test_write_preserves_duplicates_with_extreme_or_null_dates(spark, warehouse):
    dates = [
        "1901-01-01",
        "1999-12-31",
        "2000-01-01",
        "2059-12-31",
        "2060-01-01",
        "9999-12-31",
    ]
    crashes = [*(crash(i, date) for i, date in enumerate(dates)), {"collision_id": 6}]
    warehouse.adopt(CRASHES, frame(spark, "crashes", crashes * 2))
    actual = collect_sorted_rows(
        warehouse.dataset(CRASHES).read().groupBy("collision_id", "year").count()
    )
    years = [1901, 1999, 2000, 2059, 2060, 9999, None]
    assert actual == [(i, year, 2) for i, year in enumerate(years)]


def test_outlier_years_do_not_trigger_full_sort_of_deduplicated_persons(
    spark, misdated, tmp_path
):
    with watching_held_writes(spark, tmp_path) as sort_sizes:
        persons_df = dedupe_persons(spark, misdated)
    assert max(sort_sizes, default=0) <= 70
    assert collect_sorted_rows(persons_df, "unique_id") == [(i,) for i in range(2070)]


def test_wide_year_range_request_does_not_sort_source_rows(
    spark, warehouse, misdated, tmp_path
):
    read_source = partial(read_raw, spark, misdated)
    with temporary_settings(spark, NO_COALESCE_CONF), watching_held_writes(
        spark, tmp_path
    ) as sort_sizes:
        result = run_request(warehouse, read_source, "V", range(1900, 2024))
    assert not any(sort_sizes)
    assert result == ("load", "V", 2070, 2070)


def test_wide_year_range_request_clears_partitions_without_source_rows(
    spark, warehouse, uniform
):
    warehouse.adopt(
        CRASHES, frame(spark, "crashes", [crash(1, "1950-06-01"), crash(2)])
    )
    result = run_request(
        warehouse, partial(read_raw, spark, uniform), "C", range(1900, 2000)
    )
    assert result == ("load", "C", 0, 1)


@pytest.mark.parametrize(("limit", "years"), [("0", 1), ("0", 12), ("2", 12)])
def test_sorts_stay_small_with_low_writer_limit(
    spark, warehouse, tmp_path, limit, years
):
    crashes = [crash(i or None, f"{2012 + i % years}-06-01") for i in range(1000)]
    input_df = frame(spark, "crashes", crashes * 2).coalesce(1)
    with temporary_settings(spark, {**NO_COALESCE_CONF, MAX_FILE_WRITERS_KEY: limit}):
        with watching_held_writes(spark, tmp_path) as sort_sizes:
            warehouse.adopt(CRASHES, input_df)
        assert spark.conf.get(MAX_FILE_WRITERS_KEY) == limit
    assert sum(sort_sizes) == 2000 and max(sort_sizes) < 700
    assert collect_sorted_rows(
        warehouse.dataset(CRASHES).read().drop("year")
    ) == collect_sorted_rows(input_df)
    path = warehouse.dataset(CRASHES).read().inputFiles()[0]
    assert pq.read_schema(path).names == input_df.columns


def test_load_with_low_writer_limit_clears_partition_without_source_rows(
    spark, warehouse, uniform
):
    warehouse.adopt(
        CRASHES, frame(spark, "crashes", [crash(1, "2010-06-01"), crash(2)])
    )
    with temporary_settings(spark, {MAX_FILE_WRITERS_KEY: "0"}):
        result = run_request(warehouse, partial(read_raw, spark, uniform), "C", [2010])
    assert result == ("load", "C", 0, 1)


def test_month_partitioned_write_succeeds_after_concurrent_writer_context_exits(
    spark, warehouse, tmp_path
):
    started_marker = tmp_path / "started"
    resume_marker = tmp_path / "released"

    def block_until_resumed(batches):
        started_marker.touch()
        while not resume_marker.exists():
            time.sleep(0.05)
        yield from batches

    input_df = spark.range(100, numPartitions=1).selectExpr(
        "id", "int(id % 12) AS month"
    )
    blocking_df = input_df.mapInArrow(block_until_resumed, input_df.schema).repartition(
        2, "month"
    )
    with ThreadPoolExecutor() as pool:
        with concurrent_output_writers(spark):
            save_future = pool.submit(
                warehouse.save, "monthly", blocking_df, ("month",)
            )
            while not (started_marker.exists() or save_future.done()):
                time.sleep(0.05)
        resume_marker.touch()
    assert collect_sorted_rows(save_future.result()) == collect_sorted_rows(input_df)
