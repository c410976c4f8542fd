"""Shared fixtures for the Spark session and input table directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from roadledger.operators import skew
from roadledger.session import get_or_create_session
from roadledger.sources.warehouse import Warehouse
from tests.support import messy_city
from tests.support.tables import crash, detail, update, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = get_or_create_session(
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.codegen.cache.maxEntries": "2000",
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def city() -> str:
    """Return the directory of the provided test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def uniform(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write typed and raw tables of 1,000 similar synthetic rows each, so aggregates are tiny."""
    typed_rows = [detail(i, i, f"{2012 + i % 12}-06-01") for i in range(1000)]
    raw_rows = [
        {**row, "crash_date": f"{row['crash_date']:%m/%d/%Y}"} for row in typed_rows
    ]
    names = ("crashes", "vehicles", "persons")
    tables = {name: typed_rows for name in names} | {
        f"raw_{name}": raw_rows for name in names
    }
    return write_tables(tmp_path_factory.mktemp("uniform"), **tables)


@pytest.fixture(scope="session")
def misdated(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic typed and raw tables that start with one row per year from 1930 to 1999.

    These 70 out-of-range rows are followed by 2,000 rows within the reporting years.
    """
    years = [*range(1930, 2000), *(2012 + i % 12 for i in range(2000))]
    typed_rows = [detail(i, i, f"{year}-06-01") for i, year in enumerate(years)]
    raw_rows = [
        {**row, "crash_date": f"{row['crash_date']:%m/%d/%Y}"} for row in typed_rows
    ]
    names = ("crashes", "vehicles", "persons")
    tables = {name: typed_rows for name in names} | {
        f"raw_{name}": raw_rows for name in names
    }
    updates = [update(1, "2024-01-01", crash(len(years)))]
    return write_tables(
        tmp_path_factory.mktemp("misdated"), crash_updates=updates, **tables
    )


@pytest.fixture
def messy(tmp_path, small_hot_keys) -> str:
    """Write tables containing edge-case rows and hot keys."""
    return write_tables(tmp_path / "messy", **messy_city.tables())


@pytest.fixture
def small_hot_keys(monkeypatch: pytest.MonkeyPatch) -> None:
    """Sample all rows and lower the hot key threshold so small tables exercise skew handling."""
    monkeypatch.setattr(skew, "PROBED_SHARE", 1.0)
    monkeypatch.setattr(skew, "FEWEST_HOT_ROWS", 10)


@pytest.fixture(params=["city", "messy", "empty"])
def tables(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the ``city``, ``messy`` and ``empty`` input directories."""
    return request.getfixturevalue(request.param)
