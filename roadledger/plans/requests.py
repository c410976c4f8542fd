"""Entry point for schedulers. Each request specifies a data type and a list of years."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from roadledger.loading.ingest import load
from roadledger.plans import row_counts
from roadledger.plans.cards import publish_cards
from roadledger.session import create_small_dataframe
from roadledger.sources.datasets import DATASET_BY_KIND, REPORTING_YEARS, Dataset
from roadledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Request data types supported in addition to the dataset kinds.
CHECK_REQUEST = "check"
DASHBOARD_REQUEST = "metabase"
RELOAD_SUFFIX = " reload"

OUTCOME_SCHEMA = "request_id bigint, action string, dataset string, rows_loaded bigint, rows_stored bigint"

OpenDownload = Callable[[Dataset], DataFrame]


class RequestOutcome(NamedTuple):
    """The result of a request. ``action`` is ``load``, ``check``, ``dashboard`` or ``error``."""

    action: str
    dataset: str | None = None
    rows_loaded: int | None = None
    rows_stored: int | None = None


def run_request(
    warehouse: Warehouse,
    open_download: OpenDownload,
    data_type: str | None,
    years: Iterable[int | None] | None = None,
) -> RequestOutcome:
    """Execute one request. Load requests call ``open_download`` to read the dataset's raw rows.

    An unknown data type is logged and returned as an error outcome so the queue can continue.
    """
    if data_type == CHECK_REQUEST:
        print_row_counts(warehouse)
        return RequestOutcome("check")
    if data_type == DASHBOARD_REQUEST:
        publish_cards(warehouse)
        return RequestOutcome("dashboard")
    dataset = resolve_dataset(data_type)
    if dataset is None:
        log.warning("ignored a request for the unknown data type %r", data_type)
        return RequestOutcome("error")
    requested_years = sorted({year for year in years or () if year is not None})
    rows_loaded = load(warehouse, dataset, open_download(dataset), requested_years)
    return RequestOutcome(
        "load", dataset.kind, rows_loaded, warehouse.dataset(dataset).read().count()
    )


def print_row_counts(
    warehouse: Warehouse, years: Collection[int] = REPORTING_YEARS
) -> None:
    """Print each dataset's row count for each of ``years``."""
    print(row_counts.render_report(row_counts.count_rows(warehouse.records(), years)))


def resolve_dataset(data_type: str | None) -> Dataset | None:
    """Return the dataset for a data type such as ``C`` or ``C reload``, or ``None`` if unknown.

    The two forms are equivalent because every load overwrites the requested years.
    """
    is_reload = data_type is not None and data_type.endswith(RELOAD_SUFFIX)
    return DATASET_BY_KIND.get(data_type.split()[0] if is_reload else data_type)


def run_queue(
    warehouse: Warehouse, open_download: OpenDownload, queue: DataFrame
) -> DataFrame:
    """Run queued requests in ``request_id`` order and return one outcome per request.

    The queue is iterated on the driver because each row is a command that launches Spark jobs.
    """
    outcomes = []
    for request in queue.orderBy("request_id").toLocalIterator():
        outcome = run_request(
            warehouse, open_download, request.data_type, request.load_years
        )
        outcomes.append((request.request_id, *outcome))
    return create_small_dataframe(warehouse.spark, outcomes, OUTCOME_SCHEMA)
