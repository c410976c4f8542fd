"""Incrementally refresh the hourly mart by overwriting only the changed months."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from roadledger.functions.measures import totals
from roadledger.plans.marts import HOURLY_METRICS, crashes_per_hour
from roadledger.sources.datasets import CRASHES, REPORTING_YEARS
from roadledger.sources.files import path_exists, read_text, write_text
from roadledger.sources.mart_store import HOURLY_MART, MartStore
from roadledger.sources.warehouse import Partition, Warehouse


@dataclass(frozen=True)
class StaleMonthTracker:
    """Track potentially stale months of the hourly mart in a state file in the warehouse.

    Once an update moves a crash to another month, this is the only record of its previous month.
    """

    warehouse: Warehouse

    def read(self) -> set[Partition]:
        """Return the stale months, or all reporting months if the state file is truncated."""
        if not path_exists(self.warehouse.spark, self._file):
            return set()
        try:
            return set(
                map(tuple, json.loads(read_text(self.warehouse.spark, self._file)))
            )
        except json.JSONDecodeError:
            return set(product(REPORTING_YEARS, range(1, 13)))

    def add(self, months: Collection[Partition]) -> None:
        """Mark ``months`` as stale. Call this before modifying their crashes."""
        write_text(
            self.warehouse.spark,
            self._file,
            json.dumps(sorted(self.read().union(months))),
        )

    def settle(self) -> None:
        """Recompute the stale months if the mart exists, then clear the state."""
        if months := self.read():
            if HOURLY_MART in MartStore(self.warehouse).names():
                recount_months(self.warehouse, months)
            write_text(self.warehouse.spark, self._file, json.dumps([]))

    @property
    def _file(self) -> str:
        return self.warehouse.path("marts/stale-months.json")


def hourly_mart(warehouse: Warehouse) -> DataFrame:
    """Return the published hourly mart, building it from the stored crashes if it is missing."""
    store = MartStore(warehouse)
    if HOURLY_MART not in store.names():
        store.publish(
            {HOURLY_MART: crashes_per_hour(warehouse.dataset(CRASHES).read())}
        )
    return store.read()[HOURLY_MART]


def recount_months(warehouse: Warehouse, months: Collection[Partition]) -> None:
    """Recompute ``months`` from the stored crashes, dropping groups that are now empty."""
    if years := {year for year, _ in months if year in REPORTING_YEARS}:
        stored = (
            warehouse.dataset(CRASHES)
            .read()
            .filter(is_in_months(months, F.month("crash_date")))
        )
        MartStore(warehouse).replace(
            HOURLY_MART, crashes_per_hour(stored, years), months
        )


def add_crashes_to_mart(
    warehouse: Warehouse, crashes: DataFrame, months: Collection[Partition]
) -> None:
    """Add new ``crashes`` to the mart totals for ``months`` without rescanning stored crashes."""
    existing = hourly_mart(warehouse).filter(is_in_months(months, col("month")))
    keys = existing.drop(*HOURLY_METRICS).columns
    updated = (
        existing.union(crashes_per_hour(crashes))
        .groupBy(keys)
        .agg(*totals(*HOURLY_METRICS))
    )
    MartStore(warehouse).replace(HOURLY_MART, updated, months)


def is_in_months(months: Collection[Partition], month: Column) -> Column:
    """Return a predicate matching rows whose (``year``, ``month``) pair is in ``months``."""
    return (col("year") * 100 + month).isin(
        [year * 100 + month_num for year, month_num in months]
    )
