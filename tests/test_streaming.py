"""Tests that streaming jobs produce the same result regardless of when they are restarted.

Each delivery is processed by a separate run of the job. Before every restart, the last batch's
commit file is deleted from the checkpoint to simulate a failure just after the output was written.
"""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadledger.session import create_small_dataframe
from roadledger.sources.datasets import CRASHES, UPDATE_SCHEMA
from roadledger.sources.warehouse import Table, Warehouse
from roadledger.streaming import bursts, casualties, feed, ingest, totals
from roadledger.streaming.inputs import stream_rows
from roadledger.streaming.jobs import JOBS, LandingArea
from roadledger.streaming.sinks import Streams, await_all
from tests.support.results import assert_same_rows, collect_sorted_rows
from tests.support.tables import (
    to_arrow_table,
    crash,
    day,
    detail,
    frame,
    parse_utc_timestamp,
    update,
    write_csv,
)


class StreamingEnvironment:
    """Test harness that runs streaming jobs against a landing area and a warehouse."""

    def __init__(self, spark, folder: Path):
        self.folder = folder
        self.warehouse = Warehouse(
            spark, str(folder / "warehouse"), f"marts_{folder.name}"
        )
        self.deliveries = 0
        self.queries = []

    def deliver(self, job_name, **tables):
        self.deliveries += 1
        for name, rows in tables.items():
            path = self.folder / "landing" / name / f"delivery-{self.deliveries}"
            path.parent.mkdir(parents=True, exist_ok=True)
            if name == "raw_crashes":
                write_csv(path, CRASHES, rows)
            else:
                pq.write_table(to_arrow_table(name, rows), path)
        for commit_file in self.folder.glob(
            f"warehouse/progress/*/commits/*{self.deliveries - 2}*"
        ):
            commit_file.unlink()
        landing_area = LandingArea(self.warehouse.spark, str(self.folder / "landing"))
        self.queries = JOBS[job_name](Streams(self.warehouse), landing_area)
        await_all(self.queries)


@pytest.fixture
def site(spark, tmp_path):
    return StreamingEnvironment(spark, tmp_path)


def test_raw_rows_are_stored_or_quarantined_exactly_once(site):
    def make_raw_rows(*dates):
        return [
            {"collision_id": "1", "crash_date": date, "crash_time": "9:5"}
            for date in dates
        ]

    site.deliver("ingest_crashes", raw_crashes=make_raw_rows("1/2/2020", "soon"))
    site.deliver(
        "ingest_crashes",
        raw_crashes=make_raw_rows("1/2/2020", "2013-05-05", "1/1/2011"),
    )
    stored_df = site.warehouse.dataset(CRASHES).read()
    assert collect_sorted_rows(stored_df, "year", "crash_time") == [
        (2013, "09:05:00"),
        *[(2020, "09:05:00")] * 2,
    ]
    quarantined_df = ingest.quarantine_table(site.warehouse, CRASHES).read()
    assert collect_sorted_rows(quarantined_df, "crash_date", "drop_reason") == [
        ("1/1/2011", "out_of_range"),
        ("soon", "bad_date"),
    ]


def test_missing_source_column_fails_stream(site):
    row = {"collision_id": "1", "crash_date": "1/2/2020"}
    write_csv(
        site.folder / "landing/raw_crashes/short [1]",
        CRASHES,
        [row],
        without=["borough"],
    )
    with pytest.raises(StreamingQueryException, match="lacks BOROUGH"):
        site.deliver("ingest_crashes", raw_crashes=[row])
    assert not site.warehouse.spark.streams.active


def test_hourly_mart_is_refreshed_after_each_batch(site):
    def read_mart_from_catalog():
        mart_df = site.warehouse.spark.table(
            site.warehouse.mart_name(ingest.HOURLY_MART)
        )
        return collect_sorted_rows(mart_df, "year", "all_amount", "injured_am")

    existing_crashes = [crash(7, "2015-01-01"), crash(8, "2023-06-30")]
    site.warehouse.adopt(
        CRASHES, frame(site.warehouse.spark, "crashes", existing_crashes)
    )
    site.deliver("hourly_mart", crashes=[crash(1, "2023-06-01", injured=2)])
    assert read_mart_from_catalog() == [(2015, 1, 0), (2023, 2, 2)]
    site.deliver(
        "hourly_mart", crashes=[crash(1, "2023-06-09"), crash(2, "2012-01-01")]
    )
    assert read_mart_from_catalog() == [(2012, 1, 0), (2015, 1, 0), (2023, 3, 2)]
    assert site.warehouse.dataset(CRASHES).read().count() == 5


ON_TIME_UPDATE = update(
    2, "2020-07-01T23:59:59", crash(1, "2020-06-01", borough="Docks", injured=1)
)
LATE_UPDATE = update(
    1, "2020-07-02T00:00:00", crash(None, "2020-06-01", borough="DOCKS ")
)


def test_updates_are_deduplicated_within_and_across_batches(site):
    for batch in (
        [ON_TIME_UPDATE, ON_TIME_UPDATE],
        [LATE_UPDATE],
        [ON_TIME_UPDATE, LATE_UPDATE],
    ):
        site.deliver("unique_updates", crash_updates=batch)
    updates_df = feed.unique_updates(site.warehouse)
    assert collect_sorted_rows(updates_df, "update_id", "delay_days", "late") == [
        (1, 31, True),
        (2, 30, False),
    ]


def test_update_is_counted_once_in_each_of_seven_sliding_windows(site):
    for batch in ([LATE_UPDATE], [ON_TIME_UPDATE, LATE_UPDATE]):
        site.deliver("feed_monitor", crash_updates=batch)
    windows = collect_sorted_rows(feed.aggregate_feed_windows(site.warehouse))
    assert windows[0] == (
        parse_utc_timestamp("2020-06-25"),
        parse_utc_timestamp("2020-07-02"),
        "docks",
        1,
        1,
        30,
    )
    assert [window[3:] for window in windows[1:]] == [(2, 1, 31)] * 6 + [(1, 0, 31)]


def test_casualty_increase_emits_one_alert(spark, site):
    site.warehouse.adopt(
        CRASHES, frame(spark, "crashes", [crash(1, injured=2), crash(1)])
    )
    fatal_update = update(3, "2020-07-03", crash(1, killed=1))
    unmatched_update = update(4, "2020-07-03", crash(9, killed=1))
    for batch in ([fatal_update, ON_TIME_UPDATE], [unmatched_update, fatal_update]):
        site.deliver("amendment_alerts", crash_updates=batch)
    alerts = collect_sorted_rows(feed.amendment_alerts(site.warehouse))
    assert alerts == [(3, 1, parse_utc_timestamp("2020-07-03"), -2, 1, True)]


def test_borough_totals_apply_corrections_and_ignore_stale_updates(site):
    correction = update(1, "2020-07-03", crash(1, "2020-05-31", killed=1))
    stale_update = update(9, "2020-07-02", crash(1, "2020-04-01", injured=7))
    site.deliver("borough_totals", crash_updates=[ON_TIME_UPDATE])
    assert collect_sorted_rows(totals.borough_totals(site.warehouse)) == [
        ("docks", 2020, 6, 1, 1, 0)
    ]
    for batch in ([correction], [LATE_UPDATE], [stale_update, ON_TIME_UPDATE]):
        site.deliver("borough_totals", crash_updates=batch)
        assert collect_sorted_rows(totals.borough_totals(site.warehouse)) == [
            (None, 2020, 5, 1, 0, 1)
        ]


def test_late_crash_merges_two_sessions_across_midnight(site):
    def make_crashes(*timestamps):
        date_time_pairs = (timestamp.split() for timestamp in timestamps)
        return [
            crash(1, date, crash_time=time, on_street_name="Elm")
            for date, time in date_time_pairs
        ]

    site.deliver(
        "street_runs",
        crashes=make_crashes("2019-12-31 23:00:00", "2020-01-01 00:00:00"),
    )
    assert collect_sorted_rows(bursts.street_bursts(site.warehouse)) == []
    site.deliver(
        "street_runs",
        crashes=make_crashes("2019-12-31 23:30:00", "2020-01-01 00:30:01"),
    )
    actual = collect_sorted_rows(bursts.street_bursts(site.warehouse))
    assert actual == [
        (
            "elm",
            parse_utc_timestamp("2019-12-31T23:00"),
            parse_utc_timestamp("2020-01-01"),
            3,
            0,
        )
    ]


@pytest.mark.parametrize(
    ("start", "result"),
    [
        (totals.start_borough_totals, totals.borough_totals),
        (bursts.start_street_runs, bursts.street_bursts),
    ],
    ids=["totals", "bursts"],
)
def test_late_rows_do_not_trigger_full_history_scan(
    spark, tmp_path, monkeypatch, start, result
):
    for batch_id in range(20):
        fields = {"crash_time": "12:00:00", "on_street_name": "Elm"}
        new_crashes = [
            crash(1000 * batch_id + n, f"2020-06-{batch_id + 2:02}", **fields)
            for n in range(1, 11)
        ]
        rows = [
            update(batch_id, "2020-07-01", record)
            for record in (*new_crashes, crash(-batch_id, **fields))
        ]
        pq.write_table(
            to_arrow_table("crash_updates", rows), tmp_path / f"delivery-{batch_id}"
        )
    session = spark.newSession()
    captured_dfs = []
    original_read = Table.read
    session.conf.set("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(
        Table,
        "read",
        lambda table: captured_dfs.append(original_read(table)) or captured_dfs[-1],
    )
    runner = Streams(Warehouse.scratch(session))
    query = start(
        runner, stream_rows(session, UPDATE_SCHEMA, str(tmp_path), files_per_batch=1)
    )
    query.awaitTermination()

    state_update_counts = [
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    ]
    assert len(state_update_counts) == 20 and max(state_update_counts) <= 3
    assert all(len(df.inputFiles()) <= 2 for df in captured_dfs)
    assert collect_sorted_rows(
        result(runner.warehouse).selectExpr("sum(crash_count)")
    ) == [(220,)]


def test_casualties_join_crashes_regardless_of_arrival_order(
    spark, site, small_hot_keys
):
    def make_casualty(unique_id, collision_id, date):
        return detail(unique_id, collision_id, date, person_inj="Injured")

    # The hot keys in the stored tables change between the two runs.
    site.warehouse.adopt(CRASHES, frame(spark, "crashes", [crash(1)] * 50))
    site.deliver(
        "placed_casualties",
        crashes=[crash(1)],
        persons=[make_casualty(7, 2, "2020-05-31")],
    )
    site.warehouse.adopt(CRASHES, frame(spark, "crashes", [crash(2)] * 50))
    late_persons = [
        make_casualty(8, 1, "2020-06-02"),
        make_casualty(9, 1, "2020-06-03"),
        detail(10, 1),
    ]
    site.deliver(
        "placed_casualties", crashes=[crash(2), crash(2)], persons=late_persons
    )
    joined_df = casualties.placed_casualties(site.warehouse).read()
    assert collect_sorted_rows(joined_df, "unique_id", "crash_date") == [
        (n, day("2020-06-01")) for n in (7, 7, 8)
    ]


TWO_WEEK_DATES = [f"2020-06-{day_of_month:02}" for day_of_month in range(1, 15)]


def count_updated_state_rows(env):
    (query,) = env.queries
    return sum(
        progress.stateOperators[0].numRowsUpdated for progress in query.recentProgress
    )


def test_join_state_replicates_casualties_only_at_week_boundaries(site):
    persons = [
        detail(n, n, date, person_inj="Killed") for n, date in enumerate(TWO_WEEK_DATES)
    ]
    site.deliver("placed_casualties", crashes=[crash(0)], persons=persons)
    assert count_updated_state_rows(site) == 1 + 14 + 4


def test_hot_key_join_state_is_bucketed_by_day(spark, site, small_hot_keys):
    hot_key_crashes = [crash(1, f"{year}-06-01") for year in range(1970, 2020)]
    site.warehouse.adopt(CRASHES, frame(spark, "crashes", hot_key_crashes))
    persons = [
        detail(n, 1, date, person_inj="Killed") for n, date in enumerate(TWO_WEEK_DATES)
    ]
    site.deliver("placed_casualties", crashes=[crash(1)], persons=persons)
    assert count_updated_state_rows(site) == 1 + 14 * 3


@pytest.mark.parametrize("crowded", [False, True])
def test_each_pair_within_one_day_is_joined_exactly_once(
    spark, site, small_hot_keys, crowded
):
    dates = [*TWO_WEEK_DATES, "1969-12-30", "1969-12-31", "1970-01-01", "1970-01-02"]
    crashes = [
        crash(key, date, borough=key and "")
        for key in (1, 2, 2, None)
        for date in dates
    ]
    crashes.append({"collision_id": 1, "crash_date": None, "borough": None})
    persons = [
        {**record, "unique_id": i % 40, "person_inj": injury_status}
        for i, record in enumerate(crashes)
        for injury_status in ("Injured", "Injured", "injured", None)
    ]
    if crowded:
        site.warehouse.adopt(CRASHES, frame(spark, "crashes", [crash(1)] * 50))
    site.deliver("placed_casualties", crashes=crashes[::2], persons=persons[1::2])
    site.deliver("placed_casualties", crashes=crashes[1::2], persons=persons[::2])
    expected = [
        (
            person["collision_id"],
            person["unique_id"],
            None,
            "Injured",
            person["crash_date"],
            date,
            "",
            None,
        )
        for person in persons
        for key, date, _ in map(dict.values, crashes)
        if person["person_inj"] == "Injured" and key and key == person["collision_id"]
        if date
        and person["crash_date"]
        and abs((date - person["crash_date"]).days) <= 1
    ]
    assert_same_rows(casualties.placed_casualties(site.warehouse).read(), expected)


def test_stream_resumes_from_checkpoint_with_daily_state_layout(
    spark, site, monkeypatch
):
    def start_daily_join(streams, crashes, persons, typical):
        empty_hot_keys_df = create_small_dataframe(
            spark, [["[[], []]"]], "sides string"
        )
        site.warehouse.save("progress/placed_casualties_hot_keys", empty_hot_keys_df)
        join_keys = ["collision_id", "crash_date"]
        joined_df = persons.selectExpr(
            *("collision_id", "unique_id", "person_type", "person_inj"),
            "crash_date AS person_date",
            "explode(sequence(crash_date - 1, crash_date + 1)) AS crash_date",
        ).join(crashes.select(*join_keys, "borough", "on_street_name"), join_keys)
        return streams.append("placed_casualties", joined_df, output_table)

    output_table = casualties.placed_casualties(site.warehouse)
    early_person, late_person = (
        detail(n, n, "2020-06-02", person_inj="Injured") for n in (1, 2)
    )
    with monkeypatch.context() as patch:
        patch.setattr(casualties, "start_placing_casualties", start_daily_join)
        site.deliver(
            "placed_casualties",
            crashes=[crash(2, borough="Docks")],
            persons=[early_person],
        )
        site.deliver("placed_casualties", crashes=[crash(3)])
    site.deliver(
        "placed_casualties", crashes=[crash(1, borough="Hills")], persons=[late_person]
    )
    actual = collect_sorted_rows(
        output_table.read(), "unique_id", "crash_date", "borough"
    )
    assert actual == [(1, day("2020-06-01"), "Hills"), (2, day("2020-06-01"), "Docks")]
