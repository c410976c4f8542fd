"""Tests that the audit sample is complete, unbiased and deterministic."""

from statistics import fmean

from roadledger.crosscheck import statement
from roadledger.quality.queries import audit_sample
from roadledger.quality.sampling import stratified_sample
from roadledger.sources.tables import read_crashes
from tests.support.results import query_duckdb, collect_sorted_rows

STRATA_SQL = statement("roadledger.quality", "audit_strata")


def test_samples_up_to_twenty_distinct_ids_per_stratum(spark, tables):
    sample = collect_sorted_rows(audit_sample(spark, tables))
    strata = query_duckdb(tables, STRATA_SQL)
    assert len(sample) == sum(
        min(20, len(stratum_ids)) for _, _, stratum_ids, _ in strata
    )
    for year, borough, stratum_ids, _ in strata:
        sample_size = min(20, len(stratum_ids))
        ranks, ids, sizes, weights = zip(
            *(row[2:] for row in sample if row[:2] == (year, borough))
        )
        assert ranks == tuple(range(1, sample_size + 1))
        assert len(set(ids) & set(stratum_ids)) == sample_size
        assert (set(sizes), set(weights)) == (
            {len(stratum_ids)},
            {len(stratum_ids) / sample_size},
        )


def test_sample_is_balanced_around_median_id(spark, city):
    medians = {
        (year, borough): median
        for year, borough, _, median in query_duckdb(city, STRATA_SQL)
    }
    sample = audit_sample(spark, city).collect()
    assert (
        0.45
        < fmean(row.collision_id < medians[row.year, row.borough] for row in sample)
        < 0.55
    )


def test_sample_depends_on_seed_but_not_on_row_order_or_duplicates(spark, city):
    crashes_df = read_crashes(spark, city)
    sample = collect_sorted_rows(stratified_sample(crashes_df))
    assert (
        collect_sorted_rows(
            stratified_sample(crashes_df.union(crashes_df.limit(999)).repartition(5))
        )
        == sample
    )
    assert collect_sorted_rows(stratified_sample(crashes_df, seed=1)) != sample
