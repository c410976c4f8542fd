"""End-to-end pipeline from the three raw downloads to the dashboard metrics."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from roadledger.loading.ingest import load
from roadledger.plans.cards import run_card_queries, publish_cards
from roadledger.plans.marts import rebuild_marts
from roadledger.plans.requests import OpenDownload
from roadledger.session import run_concurrently
from roadledger.sources.datasets import DATASETS, REPORTING_YEARS
from roadledger.sources.warehouse import Warehouse


def refresh_dashboard(
    warehouse: Warehouse,
    open_download: OpenDownload,
    years: Collection[int] = REPORTING_YEARS,
) -> DataFrame:
    """Load all downloads, rebuild the marts, publish the cards and return their query results.

    The marts are rebuilt only after every load has succeeded, so they never mix old and new data.
    They cover all reporting years, regardless of which ``years`` are loaded.
    """
    load_downloads(warehouse, open_download, years)
    marts = rebuild_marts(warehouse, warehouse.records())
    publish_cards(warehouse)
    return run_card_queries(marts)


def load_downloads(
    warehouse: Warehouse,
    open_download: OpenDownload,
    years: Collection[int] = REPORTING_YEARS,
) -> None:
    """Overwrite ``years`` in all datasets. Every download is validated before any write."""
    spark = warehouse.spark
    raw_dfs = dict(zip(DATASETS, run_concurrently(spark, open_download, DATASETS)))
    run_concurrently(
        spark,
        lambda dataset: load(warehouse, dataset, raw_dfs[dataset], years),
        DATASETS,
    )
