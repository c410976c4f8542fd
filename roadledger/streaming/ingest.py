"""Ingest streaming data into warehouse tables and incrementally update the hourly mart."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, when
from pyspark.sql.streaming import StreamingQuery

from roadledger.changes.hourly import add_crashes_to_mart, hourly_mart, recount_months
from roadledger.loading.audit import with_drop_reason
from roadledger.loading.ingest import get_loadable_rows
from roadledger.operators.years import collect_distinct_months, with_year
from roadledger.sources.datasets import CRASHES, REPORTING_YEARS, Dataset
from roadledger.sources.downloads import MALFORMED, read_download
from roadledger.sources.files import escape_glob
from roadledger.sources.mart_store import HOURLY_MART
from roadledger.sources.warehouse import Table, Warehouse
from roadledger.streaming.sinks import Streams


def quarantine_table(warehouse: Warehouse, dataset: Dataset) -> Table:
    """Return the table of raw rows rejected by date or as malformed, with their ``drop_reason``."""
    columns = (
        f"{name} string" for name in (*dataset.raw_columns, MALFORMED, "drop_reason")
    )
    return warehouse.table(f"streamed_{dataset.name}_quarantine", ", ".join(columns))


def start_ingest(
    streams: Streams,
    dataset: Dataset,
    files: DataFrame,
    years: Collection[int] = REPORTING_YEARS,
) -> StreamingQuery:
    """Route each record from a stream of CSV ``files`` to the dataset's table or to quarantine."""
    warehouse = streams.warehouse
    name = f"ingest_{dataset.name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: the number of files per batch is bounded.
        paths = [escape_glob(file.path) for file in batch_df.collect()]
        if paths:
            raw_df = read_download(warehouse.spark, dataset, paths, may_be_blank=True)
            drop_reason = when(isnull(MALFORMED), col("drop_reason")).otherwise(
                MALFORMED
            )
            flagged_df = with_drop_reason(raw_df, years).withColumn(
                "drop_reason", drop_reason
            )
            table_writes = [
                (warehouse.dataset(dataset), get_loadable_rows(dataset, raw_df, years)),
                (
                    quarantine_table(warehouse, dataset),
                    flagged_df.filter(isnotnull("drop_reason")),
                ),
            ]
            streams.delivery(name, batch_id).append(table_writes)

    return streams.for_each_batch(name, files, "append", write_batch)


def start_hourly_mart(streams: Streams, crashes: DataFrame) -> StreamingQuery:
    """Append each batch of typed crashes to the crashes table and update the hourly mart.

    A batch replayed after a restart may already be in the mart, so its months are recomputed.
    """
    warehouse = streams.warehouse
    hourly_mart(warehouse)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table_writes = [(warehouse.dataset(CRASHES), with_year(batch_df))]
        if streams.delivery(HOURLY_MART, batch_id).append(table_writes):
            add_crashes_to_mart(warehouse, batch_df, collect_distinct_months(batch_df))
        else:
            recount_months(warehouse, collect_distinct_months(batch_df))

    return streams.for_each_batch(HOURLY_MART, crashes, "append", write_batch)
