"""Tests for free-text cleaning and deduplication. All misspellings are synthetic."""

import pytest
from pyspark.sql.functions import col, isnotnull

from roadledger.cleaning import queries
from roadledger.cleaning.duplicates import SLOTS_PER_PERIOD, group_duplicate_reports
from roadledger.cleaning.locations import impute_borough_from_nearest_crash
from roadledger.cleaning.street_names import (
    resolve_street_names,
    aggregate_resolved_intersections,
    normalize_street_name,
)
from roadledger.cleaning.vehicle_types import build_spelling_map
from roadledger.crosscheck import statement
from roadledger.session import create_small_dataframe
from roadledger.sources import scratch
from tests.support.results import (
    query_duckdb,
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.support.tables import crash, detail, frame


def edit_distance(source, target):
    row = range(len(target) + 1)
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def brute_force_spellings(counts):
    common_labels = [
        label for label, count in counts.items() if 500 * count >= sum(counts.values())
    ]
    for label, count in counts.items():
        matches = [
            (
                0 if label == candidate else edit_distance(label, candidate),
                -counts[candidate],
                candidate,
            )
            for candidate in common_labels
            if abs(len(label) - len(candidate)) <= 2
        ]
        distance, _, best_match = min(
            (match for match in matches if match[0] <= 2), default=[None] * 3
        )
        yield label, count, best_match, distance


def test_spelling_map_matches_brute_force(spark, tables):
    label_counts_sql = "SELECT vhc_type, count(*) FROM tidy_vehicles WHERE vhc_type IS NOT NULL GROUP BY ALL"
    expected = brute_force_spellings(dict(query_duckdb(tables, label_counts_sql)))
    assert_same_rows(queries.vehicle_type_spelling_map(spark, tables), expected)


def test_edit_distance_counts_code_points_over_full_label(spark):
    prefix = "x" * 300
    counts = {"van": 400, "bus": 400, "cab": 500, "vélo": 300, f"{prefix}abc": 300}
    counts |= dict.fromkeys(
        ["bun", "ban", "v🚲🚲o", "🚲🚲🚲o", "ve", f"{prefix}def", f"{prefix}a", "v"], 1
    )
    vehicles = [
        detail(1, 1, vhc_type=label)
        for label, count in counts.items()
        for _ in range(count)
    ]
    spelling_map_df = build_spelling_map(frame(spark, "vehicles", vehicles))
    assert_same_rows(spelling_map_df, brute_force_spellings(counts))


def test_groups_duplicates_transitively_across_midnight_and_locations(spark):
    def make_report(collision_id, date, time, street="Elm"):
        street_names = {"on_street_name": street, "cross_street_name": "Main"}
        return crash(collision_id, date, crash_time=time, **street_names)

    reports = [
        make_report(5, "2020-06-01", "23:55:00"),
        make_report(4, "2020-06-02", "00:05:00", " ELM"),
        make_report(6, "2020-06-02", "00:15:01"),
        make_report(6, "2020-06-02", "00:16:00"),
        make_report(4, "2021-01-01", "12:00:00", "Oak"),
        make_report(3, "2021-01-01", "12:00:00", "Oak"),
    ]
    groups_df = group_duplicate_reports(frame(spark, "crashes", reports))
    assert collect_sorted_rows(groups_df) == [(3, 3, 3), (4, 3, 3), (5, 3, 3)]


def test_consecutive_reports_form_one_group_across_periods(spark):
    num_reports = SLOTS_PER_PERIOD + 10
    reports_df = spark.range(num_reports).selectExpr(
        "id AS collision_id",
        "date_add(DATE '2020-01-01', int(id div 144)) AS crash_date",
        "format_string('%02d:%d0:00', id % 144 div 6, id % 6) AS crash_time",
        "'Elm' AS on_street_name",
        "'Main' AS cross_street_name",
    )
    groups_df = (
        group_duplicate_reports(reports_df).groupBy("group_id", "group_size").count()
    )
    assert collect_sorted_rows(groups_df) == [(0, num_reports, num_reports)]


def test_normalizes_street_names(spark):
    expected = {
        " W. 12th  ST ": "west 12 street",
        "St Mark's Pl": "saint marks place",
        "E St Johns Pl": "east saint johns place",
        "E Street": "e street",
        "Avenue N": "avenue n",
        "...": "...",
    }
    names_df = create_small_dataframe(
        spark, [(name,) for name in expected], "name string"
    )
    assert (
        dict(names_df.select("name", normalize_street_name(col("name"))).collect())
        == expected
    )


def make_street_crashes(street_name, count, latitude=41.301):
    location = {
        "latitude": latitude,
        "longitude": -52.201,
        "cross_street_name": "Ring Road",
    }
    return [crash(1, on_street_name=street_name, **location)] * count


def test_merges_typos_only_when_text_and_location_match(spark):
    expected_matches = {
        "HARBOUR AVENUE  ": "format",
        "Harbour Ave.": "abbreviation",
        "Harbuor Avenue": "typo",
        "Harbor Ave": "typo",
        "Harbourr Avenue": "typo",
    }
    frequent_names = ["Harbour Avenue", "East 12 Street", "Avenue U"]
    unmerged_names = ["West 12 Street", "East 13 Street", "Avenue V"]
    crashes = [
        *(row for name in frequent_names for row in make_street_crashes(name, 30)),
        *(
            row
            for name in (*expected_matches, *unmerged_names, " ", None)
            for row in make_street_crashes(name, 1)
        ),
        *make_street_crashes("Barbour Avenue", 1, latitude=41.4),
        *make_street_crashes("Harbours Avenue", 1, latitude=None),
        *make_street_crashes("Arbour Avenue", 20),
    ]
    spellings_df = resolve_street_names(frame(spark, "crashes", crashes))
    resolved = {row.spelling: row for row in spellings_df.collect()}
    harbour_rows = {
        name: row for name, row in resolved.items() if row.street == "harbour avenue"
    }
    matches = {name: row.matched_by for name, row in harbour_rows.items()}
    assert matches == {"Harbour Avenue": "format", **expected_matches}
    assert {row.street_mentions for row in harbour_rows.values()} == {35}
    assert all(
        resolved[name].street == name.lower()
        for name in resolved.keys() - harbour_rows.keys()
    )


def test_resolves_each_street_mention_exactly_once(spark, tables):
    mentions_sql = statement("roadledger.cleaning", "street_mentions")
    resolved_df = queries.street_name_resolution(spark, tables).filter(
        isnotnull("street")
    )
    assert_same_rows(
        resolved_df.select("spelling", "mentions"), query_duckdb(tables, mentions_sql)
    )


def test_aggregates_intersection_across_spelling_variants(spark):
    swapped = crash(
        2, on_street_name="RING RD", cross_street_name="Harbour Ave", injured=2
    )
    crashes = [
        *make_street_crashes("Harbour Avenue", 9),
        *make_street_crashes("Harbor Avenue", 1),
        swapped,
    ]
    crashes += [*make_street_crashes("Ring Rd", 1), *make_street_crashes(None, 1)]
    intersections_df = aggregate_resolved_intersections(
        frame(spark, "crashes", crashes)
    )
    assert collect_sorted_rows(intersections_df) == [
        ("harbour avenue", "ring road", 11, 2, 0, 3, 9)
    ]


def test_expands_ambiguous_abbreviations_only_when_locations_match(spark):
    colocated_pairs = {
        "E Broadway": "East Broadway",
        "Ave U": "Avenue U",
        "Park Ave S": "Park Avenue South",
        "E St Johns Pl": "East Saint Johns Place",
    }
    distant_pairs = {"E Street": "East Street", "Avenue N": "Avenue North"}
    crashes = [
        *(
            row
            for name in (*colocated_pairs, *distant_pairs)
            for row in make_street_crashes(name, 3)
        ),
        *(
            row
            for name in colocated_pairs.values()
            for row in make_street_crashes(name, 2)
        ),
        *(
            row
            for name in distant_pairs.values()
            for row in make_street_crashes(name, 2, latitude=41.4)
        ),
    ]
    resolved_df = resolve_street_names(frame(spark, "crashes", crashes))
    streets = dict(collect_sorted_rows(resolved_df, "spelling", "street"))
    assert streets == {
        name: colocated_pairs.get(name, name).lower() for name in streets
    }


def test_imputes_borough_from_distant_dense_cluster_without_sorting_pairs(
    spark, monkeypatch
):
    def make_crash_at(metres_north, **values):
        return crash(
            1, latitude=41 + metres_north / 111_194.927, longitude=-52.0, **values
        )

    plans = []
    original_materialize = scratch.materialize
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    donors = [
        make_crash_at(-step / 50, borough="Docks" if step else "Hill")
        for step in range(500)
    ]
    targets = [make_crash_at(200 + step / 50) for step in range(500)]
    imputed_df = impute_borough_from_nearest_crash(
        frame(spark, "crashes", donors + targets)
    )
    expected = [
        ("hill", pytest.approx(200 + step / 50, abs=1e-3)) for step in range(500)
    ]
    assert collect_sorted_rows(imputed_df, "borough", "metres") == expected
    assert plans and all(
        "partial_min" in plan and "Window" not in plan for plan in plans
    )
