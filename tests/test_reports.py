"""Tests for report edge cases that need more rows of a given kind than the shared fixtures have."""

from itertools import combinations

from roadledger.reports import queries
from roadledger.reports.facts import crash_facts
from roadledger.reports.periods import detect_daily_spikes
from roadledger.reports.vehicles import TYPES_PER_TILE, count_vehicle_type_pairs
from roadledger.sources.tables import read_records
from tests.support.results import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.tables import crash, day, detail, frame, write_tables


def test_vehicle_type_pairs_are_counted_once_across_tiles(spark):
    vehicle_types = [f"type {i:03}" for i in range(TYPES_PER_TILE + 10)]
    vehicles = [
        detail(i, 1, vhc_type=name)
        for i, name in enumerate([*vehicle_types, vehicle_types[-1]])
    ]
    pairs_df = count_vehicle_type_pairs(
        frame(spark, "vehicles", vehicles * 2),
        frame(spark, "crashes", [crash(1, killed=1)] * 2),
    )
    expected = [*combinations(vehicle_types, 2), (vehicle_types[-1], vehicle_types[-1])]
    assert_same_rows(pairs_df, [(*pair, 1, 1) for pair in expected])


def test_spike_z_score_is_null_for_zero_variance_baseline(spark):
    crashes = [
        crash(1, f"2012-01-{day_of_month:02}")
        for day_of_month in range(1, 31)
        for _ in range(7)
    ]
    spikes_df = detect_daily_spikes(
        frame(spark, "crashes", [*crashes, crash(2, "2012-01-30")])
    )
    assert collect_sorted_rows(spikes_df) == [
        (None, day("2012-01-30"), 8, 7.0, 0.0, None)
    ]


def test_crash_facts_scans_each_source_table_once(spark, city):
    assert (
        get_physical_plan(crash_facts(read_records(spark, city))).count("FileScan") == 3
    )


def test_two_vehicle_collision_manner_is_derived_from_damage(spark, tmp_path):
    damages_by_crash = [
        ["Center Front End", "Left Front Bumper"],
        ["FRONT", "Center Back End"],
        ["Right Rear Bumper", "Front"],
        ["Left Side Doors", "Front"],
        ["Rear", "Left Side Doors"],
        ["Right Side Doors", "Left Side Doors"],
        ["Underside", "Front"],
        [None, "Front"],
        ["Front"],
        ["Front", "Front", "Rear"],
    ]
    vehicles = [
        detail(10 * collision_id + vehicle_index, collision_id, vhc_dmg=damage)
        for collision_id, damages in enumerate(damages_by_crash)
        for vehicle_index, damage in enumerate(damages)
    ]
    crashes = [crash(i, injured=int(i < 2)) for i in range(len(damages_by_crash))]
    data_dir = write_tables(tmp_path, crashes=crashes, vehicles=vehicles * 2)
    assert collect_sorted_rows(queries.collision_manner_severity(spark, data_dir)) == [
        (2020, "angle", 1, 0, 0.0),
        (2020, "head-on", 1, 1, 1.0),
        (2020, "rear-end", 2, 1, 0.5),
        (2020, "reversing", 1, 0, 0.0),
        (2020, "sideswipe", 1, 0, 0.0),
        (2020, "unknown", 2, 0, 0.0),
    ]
