"""Tests that estimates stay within error bounds, even on tables that exceed sketch capacity."""

import pytest

from roadledger.crosscheck import statement
from roadledger.estimates import queries, sketches
from roadledger.sources.tables import Records
from tests.support.results import query_duckdb, assert_same_rows


def query_exact_metrics(folder, metric_name):
    return query_duckdb(
        folder, statement("roadledger.estimates", f"exact_{metric_name}")
    )


def assert_close_counts(df, exact_counts):
    """Assert that the last column is within 5% or 2 of the exact count and the others are equal."""
    estimates = {row[:-1]: row[-1] for row in df.collect()}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact_counts}, rel=0.05, abs=2
    )


def test_distinct_crashes(spark, tables):
    estimates_df = queries.approx_distinct_crashes(spark, tables)
    assert_close_counts(estimates_df, query_exact_metrics(tables, "distinct_crashes"))


def test_distinct_intersections(spark, tables):
    estimates_df = queries.approx_intersection_rollup(spark, tables)
    assert_close_counts(
        estimates_df, query_exact_metrics(tables, "distinct_intersections")
    )


def test_frequent_streets_are_exact_within_sketch_capacity(spark, tables):
    estimates_df = queries.approx_frequent_streets(spark, tables)
    assert_same_rows(estimates_df, query_exact_metrics(tables, "frequent_streets"))


def test_finds_street_at_frequency_threshold_in_high_cardinality_data(spark):
    crashes_df = spark.range(400_000).selectExpr(
        """CASE WHEN id % 200 = 0 THEN 'just frequent' WHEN id % 500 = 1 THEN 'too rare'
                WHEN id % 4 = 2 THEN 'main' ELSE string(id) END AS on_street_name"""
    )
    estimates = dict(sketches.frequent_streets(crashes_df).drop("total_rows").collect())
    assert estimates == pytest.approx(
        {"just frequent": 2_000, "main": 100_000}, abs=1_000
    )


def test_overlap_is_exact_for_small_tables(spark, tables):
    estimates_df = queries.approx_download_overlap(spark, tables)
    assert_same_rows(estimates_df, query_exact_metrics(tables, "download_overlap"))


def test_overlap_is_within_tolerance_for_large_tables(spark):
    def make_ids_df(start, end):
        return spark.range(start, end).selectExpr(
            "id AS collision_id", "id AS unique_id"
        )

    num_rows = 1_000_000
    stored = Records(*[make_ids_df(0, num_rows)] * 3)
    downloads = Records(
        *(
            make_ids_df(start, start + num_rows)
            for start in (0, num_rows // 2, num_rows)
        )
    )
    overlap_df = sketches.download_overlap(stored, downloads)
    estimates = {row.kind: row[1:] for row in overlap_df.collect()}
    for kind, num_shared in {"C": num_rows, "V": num_rows // 2, "P": 0}.items():
        assert estimates[kind] == pytest.approx(
            (num_rows, num_rows, num_shared), abs=num_rows / 100
        )
        assert estimates[kind][2] == min(estimates[kind])
