"""Tests comparing the iterative location analyses with in-memory reference implementations."""

from collections import Counter

import numpy as np
import pytest

from roadledger.places import queries
from roadledger.places.intersections import detect_change_points
from roadledger.places.network import select_max_coverage_streets
from roadledger.places.secondary import find_secondary_crashes
from roadledger.sources.tables import read_crashes
from tests.support.results import query_duckdb, assert_same_rows, collect_sorted_rows
from tests.support.tables import crash, frame


def test_street_ranks_match_reference_pagerank(spark, tables):
    edges = query_duckdb(
        tables, "SELECT street_a, street_b FROM tidy_crashes WHERE street_a IS NOT NULL"
    )
    edge_weights = Counter(edges + [edge[::-1] for edge in edges])
    degrees = Counter(street for street, _ in edge_weights)
    crash_counts = Counter(street for street, _ in edge_weights.elements())
    scores = {street: 1 / len(crash_counts) for street in crash_counts}
    for _ in range(20):
        prev_scores, scores = scores, {
            street: 0.15 / len(crash_counts) for street in crash_counts
        }
        for (source, street), weight in edge_weights.items():
            scores[street] += 0.85 * prev_scores[source] * weight / crash_counts[source]
    expected = [
        (street, degrees[street], crash_counts[street], scores[street])
        for street in crash_counts
    ]
    assert_same_rows(queries.street_network_rank(spark, tables), expected)


def reference_greedy_cover(data_dir):
    rows = query_duckdb(
        data_dir,
        """SELECT list_distinct([on_street_name, cross_street_name]),
                  greatest(injured, 0)::BIGINT + greatest(killed, 0) FROM tidy_crashes""",
    )
    total_casualties = sum(casualties for _, casualties in rows)
    covered = 0
    for rank in range(1, 16):
        gains = Counter()
        for streets, casualties in rows:
            gains.update(dict.fromkeys(streets, casualties))
        if not gains.total():
            return
        best_street = min(gains, key=lambda street: (-gains[street], street))
        covered += gains[best_street]
        yield rank, best_street, gains[best_street], covered, covered / total_casualties
        rows = [row for row in rows if best_street not in row[0]]


def test_priority_streets_match_reference_greedy_cover(spark, tables):
    assert_same_rows(
        queries.priority_streets(spark, tables), reference_greedy_cover(tables)
    )


@pytest.mark.parametrize("shortlist", [1, 4])
def test_street_selection_is_independent_of_shortlist_size(spark, city, shortlist):
    selected_df = select_max_coverage_streets(
        read_crashes(spark, city), shortlist=shortlist
    )
    assert_same_rows(selected_df, reference_greedy_cover(city))


def reference_k_means(data_dir):
    points_sql = "SELECT latitude, longitude, coalesce(injured, 0) FROM tidy_crashes WHERE located"
    rows = np.array(query_duckdb(data_dir, points_sql))
    if not len(rows):
        return
    points, injured = rows[:, :2], rows[:, 2]
    _, cell_ids, cell_counts = np.unique(
        np.floor(points * 16).astype(int),
        axis=0,
        return_inverse=True,
        return_counts=True,
    )
    densest_cells = np.argsort(-cell_counts, kind="stable")[:12]
    centroids = [points[cell_ids == cell_id].mean(axis=0) for cell_id in densest_cells]
    for _ in range(10):
        assignments = np.argmin(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=0
        )
        for cluster_id in set(assignments):
            centroids[cluster_id] = points[assignments == cluster_id].mean(axis=0)
    for cluster_id, centroid in enumerate(centroids):
        in_cluster = assignments == cluster_id
        yield cluster_id + 1, *centroid.tolist(), int(in_cluster.sum()), int(
            injured[in_cluster].sum()
        )


def test_response_zones_match_reference_k_means(spark, tables):
    assert_same_rows(
        queries.response_zone_centres(spark, tables), reference_k_means(tables)
    )


def test_change_points_are_detected_relative_to_citywide_trend(spark):
    def make_yearly_crashes(street, counts):
        street_fields = {"on_street_name": street, "cross_street_name": "Ring"}
        years = (year for year, count in enumerate(counts, 2012) for _ in range(count))
        return [crash(1, f"{year}-06-01", **street_fields) for year in years]

    citywide_trend = [20] * 8 + [10] * 4
    crashes = [
        row for i in range(30) for row in make_yearly_crashes(f"No {i}", citywide_trend)
    ]
    crashes += make_yearly_crashes("Rebuilt", [20] * 4 + [2] * 4 + [1] * 4)
    ((*change_point, rate_ratio, _),) = collect_sorted_rows(
        detect_change_points(frame(spark, "crashes", crashes))
    )
    assert change_point == ["rebuilt", "ring", 2016, 80, 12]
    assert rate_ratio == pytest.approx(0.1, rel=0.05)


def test_crashes_with_same_location_and_time_do_not_cause_join_explosion(spark):
    group_size = 50_000
    crashes = [
        crash(start_id + i, crash_time=crash_time, latitude=41.3, longitude=-52.2)
        for start_id, crash_time in ((0, "00:00:00"), (group_size, "01:00:00"))
        for i in range(group_size)
    ]
    secondary_df = find_secondary_crashes(frame(spark, "crashes", crashes))
    counts_df = secondary_df.groupBy(
        "earlier_crashes", "primary_id", "delay_seconds"
    ).count()
    assert collect_sorted_rows(counts_df) == [(group_size, 0, 3600, group_size)]
