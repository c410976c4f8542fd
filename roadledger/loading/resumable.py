"""Checkpointed loads that can resume after an interruption."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from roadledger.loading.ingest import load
from roadledger.operators.id_counts import count_distinct_ids
from roadledger.session import create_small_dataframe
from roadledger.sources.datasets import PERSONS, REPORTING_YEARS, Dataset
from roadledger.sources.warehouse import Table, Warehouse

log = logging.getLogger(__name__)

JOURNAL_SCHEMA = "load_id string, kind string, year int"


def load_resumably(
    warehouse: Warehouse,
    dataset: Dataset,
    open_download: Callable[[], DataFrame],
    load_id: str,
    years: Collection[int] = REPORTING_YEARS,
    years_per_step: int = 6,
) -> int:
    """Load ``years`` in batches, skipping those already completed under this ``load_id``.

    A batch is recorded in the journal only after its years are written. A resumed run therefore
    repeats at most one batch, and repeating a batch overwrites its earlier output. Each batch
    rereads the download: small batches lose less work on failure, large ones need fewer scans.

    Returns the number of rows that this run loaded. Use a new ``load_id`` for a new download.
    """
    pending = sorted(set(years) - get_completed_years(warehouse, dataset, load_id))
    log.info("load %s of %s has the years %s to do", load_id, dataset.name, pending)
    loaded_count = 0
    for start in range(0, len(pending), years_per_step):
        batch_years = pending[start : start + years_per_step]
        loaded_count += load(warehouse, dataset, open_download(), batch_years)
        entries = [(load_id, dataset.kind, year) for year in batch_years]
        _get_journal_table(warehouse).append(
            create_small_dataframe(warehouse.spark, entries, JOURNAL_SCHEMA).coalesce(1)
        )
    return loaded_count


def get_completed_years(
    warehouse: Warehouse, dataset: Dataset, load_id: str
) -> set[int]:
    """Return the years that the journal records as completed for this dataset and ``load_id``."""
    journal = _get_journal_table(warehouse).read()
    entries = journal.filter(
        (col("load_id") == load_id) & (col("kind") == dataset.kind)
    )
    return {entry.year for entry in entries.collect()}


def compute_person_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute yearly control totals for persons, to detect partial, stale or duplicated years."""
    persons = warehouse.dataset(PERSONS).read()
    aggs = {"row_count": count("*"), "age_sum": F.sum("age")}
    totals = count_distinct_ids(
        persons, ["year"], "unique_id", {"distinct_persons": True}, aggs
    )
    return totals.select("year", "row_count", "distinct_persons", "age_sum")


def _get_journal_table(warehouse: Warehouse) -> Table:
    return warehouse.table("load_journal", JOURNAL_SCHEMA)
