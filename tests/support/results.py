"""Helpers for comparing Spark results with expected rows."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from roadledger.crosscheck import with_shared_ctes
from tests.support.tables import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps normalized to UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(folder: str, sql: str) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def assert_same_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a small tolerance for floats only."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_duckdb(df: DataFrame, sql: str, folder: str) -> None:
    with connect_duckdb(folder) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert_same_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-8)
    return type(one) is type(other) and one == other


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def to_utc(value):
        if not isinstance(value, datetime.datetime):
            return value
        utc = datetime.timezone.utc
        return value.astimezone(utc) if value.tzinfo else value.replace(tzinfo=utc)

    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (1 if value is None else 2,)
        return 0, round(value, 7) if isinstance(value, float) else value

    return sorted(
        (tuple(map(to_utc, row)) for row in rows),
        key=lambda row: list(map(sort_key, row)),
    )
