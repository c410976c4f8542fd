"""Tests for appending landed files and compacting warehouse tables. All files are synthetic."""

import pytest

from roadledger.changes.merge import merge_updates, get_merged_crashes_table
from roadledger.loading.compaction import compact
from roadledger.loading.landed import append_files
from roadledger.operators.years import with_year
from roadledger.plans import queries
from roadledger.session import temporary_settings
from roadledger.sources import deliveries
from roadledger.sources.datasets import CRASHES, PERSONS, VEHICLES
from tests.support.results import collect_sorted_rows
from tests.support.tables import crash, frame, update, write_tables
from tests.support.tasks import watching_held_writes, watching_sorts


def body(dataset, *records, extra="NOTE"):
    """Build CSV text whose first columns are the collision ID, the date and an ignored column."""
    leading_headers = ["COLLISION_ID", dataset.header("crash_date")]
    other_headers = [
        name for name in dataset.required_headers if name not in leading_headers
    ]
    return "\r\n".join([",".join([*leading_headers, extra, *other_headers]), *records])


def make_landed_file_rows(*files):
    return [
        {"file_id": n, "kind": kind, "body": text}
        for n, (kind, text) in enumerate(files)
    ]


def get_stored_ids(warehouse):
    return [
        [row[0] for row in collect_sorted_rows(df, "collision_id")]
        for df in warehouse.records()
    ]


VALID_FILE = (
    "C",
    body(
        CRASHES, '2,1/2/2020,26" bike', '2,1/2/2020,"a\r""b"""', "3,1/2/2011", "," * 99
    ),
)


def test_appends_valid_files_once_and_rejects_invalid_files(spark, warehouse):
    warehouse.adopt(CRASHES, frame(spark, "crashes", [crash(1)]))
    files = make_landed_file_rows(
        VALID_FILE,
        VALID_FILE,
        ("P", body(PERSONS, "4,1/2/2020")),
        *(
            ("C", body(CRASHES, f"9,1/2/2020,{note}"))
            for note in ('"open', '"a"b', "a\rb")
        ),
        ("C", body(CRASHES, "9,1/2/2020", extra="BOROUGH")),
        ("V", VALID_FILE[1]),
        (None, VALID_FILE[1]),
        ("C", None),
    )
    for _ in range(2):
        rejects_df = append_files(warehouse, frame(spark, "landed_files", files))
        assert get_stored_ids(warehouse) == [[1, 2, 2], [], [4]]
    reasons = [
        *["malformed"] * 3,
        "repeated_column",
        "missing_columns",
        "bad_kind",
        "empty",
    ]
    assert collect_sorted_rows(rejects_df, "file_id", "reason") == [
        (0, "long_record"),
        *enumerate(reasons, 3),
    ]


def test_next_append_completes_interrupted_delivery(spark, warehouse, monkeypatch):
    original_move_files = deliveries.move_files

    def fail_after_moving_crashes(spark, folder, pattern, target):
        if "crashes" not in target:
            raise OSError("made-up failure")
        original_move_files(spark, folder, pattern, target)

    first_batch = make_landed_file_rows(VALID_FILE, ("P", body(PERSONS, "4,1/2/2020")))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(deliveries, "move_files", fail_after_moving_crashes)
        append_files(warehouse, frame(spark, "landed_files", first_batch))
    second_batch = make_landed_file_rows(
        VALID_FILE, ("V", body(VEHICLES, "5,1/2/2020"))
    )
    append_files(warehouse, frame(spark, "landed_files", second_batch))
    assert get_stored_ids(warehouse) == [[2, 2], [5], [4]]


def test_overview_mart_includes_landed_files(spark, tmp_path):
    files = make_landed_file_rows(
        VALID_FILE, ("V", body(VEHICLES, "2,1/2/2020", "2,1/2/2020"))
    )
    folder = write_tables(tmp_path, crashes=[crash(1)], landed_files=files)
    assert collect_sorted_rows(queries.landed_files_to_marts(spark, folder))[0][:6] == (
        2020,
        2,
        2,
        0,
        1,
        50.0,
    )


def test_compaction_preserves_rows_and_other_partitions(spark, warehouse):
    assert compact(warehouse, CRASHES).count() == 0
    crashes = [crash(i % 40 or None, f"{2023 + i % 2}-06-01") for i in range(200)]
    table = get_merged_crashes_table(warehouse)
    merge_updates(
        warehouse, frame(spark, "crash_updates", [update(7, "2023-07-01", crashes[2])])
    )
    table.append(with_year(frame(spark, "crashes", crashes)).repartition(6))
    rows_before = collect_sorted_rows(table.read())
    files_2024 = table.read_partition((2024,)).inputFiles()
    ((partition_bytes,),) = collect_sorted_rows(
        table.files().filter("year = 2023").selectExpr("sum(length)")
    )

    report_df = compact(warehouse, CRASHES, file_bytes=partition_bytes // 2 + 1).drop(
        "bytes_before"
    )
    assert collect_sorted_rows(report_df) == [
        (2023, 7, 2, 101, 19),
        (2024, 6, 6, 100, 20),
    ]
    assert collect_sorted_rows(compact(warehouse, CRASHES), "year", "files_after") == [
        (2023, 1),
        (2024, 6),
    ]
    assert collect_sorted_rows(table.read()) == rows_before
    assert table.read_partition((2024,)).inputFiles() == files_2024


def test_append_does_not_sort_records(spark, warehouse, tmp_path):
    records = (f"{i},06/01/{2012 + i % 12}" for i in range(1000))
    files_df = frame(
        spark, "landed_files", make_landed_file_rows(("C", body(CRASHES, *records)))
    )
    with watching_sorts(spark, tmp_path) as row_counts:
        append_files(warehouse, files_df)
    assert max(row_counts, default=0) <= files_df.count()
    assert get_stored_ids(warehouse) == [list(range(1000)), [], []]


def test_append_to_many_partitions_does_not_sort_records(spark, warehouse, tmp_path):
    records = (f"{i},06/01/{1950 + i % 70}" for i in range(1000))
    files_df = frame(
        spark, "landed_files", make_landed_file_rows(("C", body(CRASHES, *records)))
    )
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with temporary_settings(spark, no_coalesce_conf), watching_held_writes(
        spark, tmp_path
    ) as row_counts:
        append_files(warehouse, files_df, range(1950, 2020))
    assert max(row_counts, default=0) <= files_df.count()
    assert get_stored_ids(warehouse) == [list(range(1000)), [], []]
