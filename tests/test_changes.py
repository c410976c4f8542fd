"""Tests for merging corrections, incremental mart refreshes and version history."""

import pytest

from roadledger.changes import hourly
from roadledger.changes.corrections import apply_corrections
from roadledger.changes.history import build_version_history
from roadledger.changes.hourly import hourly_mart
from roadledger.changes.merge import (
    merge_updates,
    get_merged_crashes_table,
    unapplied_updates,
)
from roadledger.sources.datasets import CRASHES
from roadledger.sources.files import write_text
from tests.support.results import collect_sorted_rows
from tests.support.tables import crash, frame, parse_utc_timestamp, update

STORED_CRASHES = [
    crash(1, "2019-03-01", injured=1),
    crash(1, "2020-03-01", injured=1),
    crash(2, "2020-03-01"),
    crash(None, "2020-04-01"),
    crash(3, "2012-03-01"),
]
OLDER_UPDATE = update(9, "2023-06-01", crash(1, "2020-03-01", injured=5))
NEWER_UPDATE = update(8, "2023-06-02", crash(1, "2021-07-01"))
NULL_ID_UPDATE = update(7, "2023-06-03", crash(None, "2012-03-01"))


def files(df, partition_dir):
    return [path for path in df.inputFiles() if partition_dir in path]


@pytest.mark.parametrize(
    "deliveries",
    [
        [[OLDER_UPDATE, NULL_ID_UPDATE], [NEWER_UPDATE]],
        [
            [NEWER_UPDATE, NULL_ID_UPDATE, NULL_ID_UPDATE],
            [OLDER_UPDATE],
            [NEWER_UPDATE, NULL_ID_UPDATE],
        ],
    ],
    ids=["in order", "out of order and repeated"],
)
def test_merge_keeps_latest_update_regardless_of_delivery_order(
    spark, warehouse, deliveries
):
    warehouse.adopt(CRASHES, frame(spark, "crashes", STORED_CRASHES))
    unaffected_files = files(warehouse.dataset(CRASHES).read(), "year=2012")
    for delivery in deliveries:
        merge_updates(warehouse, frame(spark, "crash_updates", delivery))
    merged_df = get_merged_crashes_table(warehouse).read()
    assert collect_sorted_rows(
        merged_df, "collision_id", "year", "injured", "update_id"
    ) == [
        (1, 2021, None, 8),
        (2, 2020, None, None),
        (3, 2012, None, None),
        (None, 2020, None, None),
    ]
    assert files(warehouse.dataset(CRASHES).read(), "year=2012") == unaffected_files
    assert collect_sorted_rows(unapplied_updates(warehouse).read(), "update_id") == [
        (7,)
    ]


def test_rewrites_only_affected_hourly_mart_partitions(spark, warehouse):
    warehouse.adopt(CRASHES, frame(spark, "crashes", STORED_CRASHES))
    unaffected_files = files(hourly_mart(warehouse), "year=2020/in_month=4")
    updates_df = frame(
        spark, "crash_updates", [OLDER_UPDATE, NEWER_UPDATE, NULL_ID_UPDATE]
    )
    rebuilt_months = apply_corrections(warehouse, updates_df)
    assert sorted(rebuilt_months) == [(2019, 3), (2020, 3), (2021, 7)]
    monthly_counts = collect_sorted_rows(
        hourly_mart(warehouse), "year", "month", "all_amount"
    )
    assert monthly_counts == [(2012, 3, 1), (2020, 3, 1), (2020, 4, 1), (2021, 7, 1)]
    assert (
        files(hourly_mart(warehouse), "year=2020/in_month=4") == unaffected_files != []
    )


@pytest.mark.parametrize("is_note_torn", [False, True], ids=["whole note", "torn note"])
def test_retry_completes_merge_interrupted_before_mart_refresh(
    spark, warehouse, monkeypatch, is_note_torn
):
    def raise_interrupted(*_):
        raise InterruptedError

    warehouse.adopt(CRASHES, frame(spark, "crashes", STORED_CRASHES))
    hourly_mart(warehouse)
    updates_df = frame(spark, "crash_updates", [NEWER_UPDATE])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(hourly, "recount_months", raise_interrupted)
        apply_corrections(warehouse, updates_df)
    if is_note_torn:
        write_text(spark, warehouse.path("marts/stale-months.json"), "[[2019,")
    assert apply_corrections(warehouse, updates_df) == [(2021, 7)]
    monthly_counts = collect_sorted_rows(
        hourly_mart(warehouse), "year", "month", "all_amount"
    )
    assert monthly_counts == [(2012, 3, 1), (2020, 3, 1), (2020, 4, 1), (2021, 7, 1)]
    assert hourly.StaleMonthTracker(warehouse).read() == set()


def test_creates_new_version_only_when_values_change(spark):
    nan = float("nan")
    updates = [
        update(5, "2023-06-01", crash(1, latitude=nan, longitude=0.0)),
        update(4, "2023-06-02", crash(1, latitude=nan, longitude=-0.0)),
        update(2, "2023-06-03", crash(1, borough="", injured=1)),
        update(3, "2023-06-03", crash(1, injured=1)),
    ]
    history_df = build_version_history(frame(spark, "crash_updates", updates * 2))
    assert collect_sorted_rows(
        history_df, "version", "update_id", "valid_to", "changed_columns"
    ) == [
        (1, 5, parse_utc_timestamp("2023-06-03"), None),
        (2, 2, parse_utc_timestamp("2023-06-03"), "borough,injured,latitude,longitude"),
        (3, 3, None, "borough"),
    ]
