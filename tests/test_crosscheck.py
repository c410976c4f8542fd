"""Tests that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

import pytest

from roadledger.catalog import get_query_registry
from roadledger.crosscheck import get_query_sql
from roadledger.session import run_concurrently
from roadledger.sources.datasets import DATASETS
from roadledger.sources.tables import Records, read_records, table_path
from roadledger.sources.warehouse import Warehouse
from tests.support.results import assert_matches_duckdb, get_physical_plan
from tests.support.tables import SCHEMAS

QUERIES_WITH_SQL = {
    name: query for name, query in get_query_registry().items() if get_query_sql(query)
}


@pytest.fixture(scope="module")
def stored_city(spark, city):
    """Load the supplied tables into a warehouse, partitioning the three datasets by year."""
    warehouse = Warehouse.scratch(spark)
    for dataset, df in zip(DATASETS, read_records(spark, city)):
        warehouse.adopt(dataset, df)
    for name in SCHEMAS.keys() - Records._fields:
        warehouse.save(name, spark.read.parquet(table_path(city, name)))
    return warehouse.root


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, city, stored_city, messy, empty, query):
    reference_dirs = {city: city, stored_city: city, messy: messy, empty: empty}

    def check_query(input_dir):
        result_df = query(spark, input_dir)
        assert_matches_duckdb(
            result_df, get_query_sql(query), reference_dirs[input_dir]
        )
        assert not any(
            join in get_physical_plan(result_df)
            for join in ("CartesianProduct", "NestedLoopJoin")
        )

    run_concurrently(spark, check_query, list(reference_dirs))
