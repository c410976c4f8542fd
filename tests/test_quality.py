"""Tests for the data quality checks, using rows with known defects."""

from roadledger.quality.consistency import find_timestamp_mismatches
from roadledger.quality.profile import detect_default_times
from roadledger.sources.tables import Records
from tests.support.results import collect_sorted_rows
from tests.support.tables import crash, detail, frame


def test_detects_default_time_without_flagging_whole_hours_or_rush_hours(spark):
    crashes = [
        crash(1, crash_time=f"{hour:02}:{minute:02}:00")
        for hour in range(24)
        for minute in range(0, 60, 5)
        for _ in range((8 if minute == 0 else 2) * (6 if hour == 17 else 1))
    ]
    crashes += [crash(1, crash_time="00:05:00")] * 80
    default_times_df = detect_default_times(frame(spark, "crashes", crashes))
    assert collect_sorted_rows(default_times_df, "time_of_day", "crash_count") == [
        ("00:05", 82)
    ]


def test_person_timestamp_is_valid_if_any_record_of_its_crash_matches(spark):
    crashes = [
        crash(1, "2020-12-31", crash_time="23:00:00"),
        crash(1, "2020-12-30"),
    ] * 2
    persons = [
        detail(1, 1, "2020-12-30"),
        detail(2, 1, "2020-12-30", crash_time="23:00:00"),
        detail(3, 1, "2020-12-29"),
        detail(4, 1, "2021-01-01"),
        detail(5, 2, "2021-01-01"),
    ]
    tables = zip(Records._fields, (crashes, [], persons))
    mismatches_df = find_timestamp_mismatches(
        Records(*(frame(spark, *table) for table in tables))
    )
    assert collect_sorted_rows(
        mismatches_df, "unique_id", "mismatch", "other_year"
    ) == [
        (2, "time", False),
        (3, "date", False),
        (4, "date", True),
    ]
