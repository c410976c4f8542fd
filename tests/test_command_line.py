"""End-to-end CLI tests, from CSV files on disk to query results."""

import logging

import pyarrow.parquet as pq
import pytest

from roadledger.cli import main, year_list
from roadledger.sources.datasets import CRASHES, DATASETS
from tests.support.tables import to_arrow_table, crash, update, write_csv

RAW_ROWS = [
    {"unique_id": "1", "collision_id": "1", "crash_date": "3/1/2016"},
    {"unique_id": "2", "collision_id": "2", "crash_date": "3/1/2020"},
    {"unique_id": "3", "collision_id": "3", "crash_date": "never"},
]


@pytest.fixture
def roadledger(spark, tmp_path, monkeypatch, capsys):
    """Write the three CSV downloads and yield a CLI runner that returns output without spaces."""
    monkeypatch.chdir(tmp_path)
    for dataset in DATASETS:
        write_csv(tmp_path / "downloads" / f"{dataset.name}.csv", dataset, RAW_ROWS)

    def run_cli(*args, status=0):
        assert main(["--warehouse", "store", *map(str, args)]) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    # Commands enable progress logging. Restore the level so later loads don't count rows in Python.
    logger = logging.getLogger("roadledger")
    original_level = logger.level
    yield run_cli
    logger.setLevel(original_level)


def test_pipeline_builds_dashboard_and_applies_correction(roadledger, tmp_path):
    assert "|C|2016|0|1|filled|" in roadledger("preview", tmp_path / "downloads")
    assert "|totals|TotalCrashes|2|" in roadledger("run", tmp_path / "downloads")
    assert "total222" in roadledger("check")

    correction = update(1, "2023-06-01", crash(2, "2021-04-01", injured=3))
    pq.write_table(
        to_arrow_table("crash_updates", [correction]), tmp_path / "feed.parquet"
    )
    roadledger("merge", tmp_path / "feed.parquet")
    dashboard_after_merge = roadledger("dashboard")
    roadledger("build-marts")
    assert "|by_month|2021-04|1|3|" in dashboard_after_merge == roadledger("dashboard")
    assert "|2021|" in roadledger(
        "sql", "SELECT max(year) FROM crashes JOIN sum_all USING (year)"
    )

    roadledger("--output", tmp_path / "result", "query", "child_timestamp_mismatches")
    assert pq.read_table(tmp_path / "result")["other_year"].to_pylist() == [True, True]


def test_dashboard_remains_complete_after_partial_run_and_stream(roadledger, tmp_path):
    full_run_output = roadledger("run", tmp_path / "downloads")
    assert (
        roadledger("run", tmp_path / "downloads", "--years", "2020") == full_run_output
    )

    (tmp_path / "landing/crashes").mkdir(parents=True)
    pq.write_table(
        to_arrow_table("crashes", [crash(9, "2020-03-05")]),
        tmp_path / "landing/crashes/new",
    )
    roadledger("stream", "hourly_mart", tmp_path / "landing")
    dashboard_after_stream = roadledger("dashboard")
    roadledger("build-marts")
    assert "|by_month|2020-03|2|0|" in dashboard_after_stream == roadledger("dashboard")
    assert "|2020|2|1|" in roadledger("compact", "C")


def test_load_and_request_commands_load_single_datasets(roadledger, tmp_path):
    roadledger("load", "V", tmp_path / "downloads/vehicles.csv", "--load-id", "first")
    roadledger("request", "C reload", tmp_path / "downloads", "--years", "2020")
    assert "total120" in roadledger("check")


def test_imports_per_year_tables(roadledger, tmp_path):
    for year in (2012, 2013):
        pq.write_table(
            to_arrow_table("crashes", [crash(1, f"{year}-06-01")]),
            tmp_path / f"old_{year}",
        )
    roadledger("import-years", "C", tmp_path / "old_{year}", "--years", "2012-2013")
    assert "total200" in roadledger("check")


def test_stream_stops_after_processing_available_data(roadledger, tmp_path):
    write_csv(tmp_path / "landing/raw_crashes/first.csv", CRASHES, RAW_ROWS)
    roadledger("stream", "ingest_crashes", tmp_path / "landing")
    assert pq.read_table(tmp_path / "store/crashes.parquet").num_rows == 2


def test_load_files_ingests_folder_and_reports_rejected_files(roadledger, tmp_path):
    output = roadledger("load-files", "C", tmp_path / "downloads")
    assert "persons.csv|missing_columns" in output and "crashes.csv" not in output
    assert pq.read_table(tmp_path / "store/crashes.parquet").num_rows == 2


def test_failed_commands_print_error_messages(roadledger, tmp_path):
    missing_column_csv = write_csv(
        tmp_path / "short.csv", CRASHES, [], without=["borough"]
    )
    assert "lacksBOROUGH" in roadledger("load", "C", missing_column_csv, status=1)
    assert "unknowndatatype'X'" in roadledger("request", "X", tmp_path, status=1)
    assert "notbeenbuilt" in roadledger("dashboard", status=1)


def test_year_list_parses_comma_separated_ranges():
    assert year_list("2021-2023,2013,2022") == [2013, 2021, 2022, 2023]
