"""Load, check and analyse road collision records in a warehouse directory."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from functools import partial
from urllib.parse import urlparse

from pyspark.sql import DataFrame

from roadledger.catalog import get_query_registry
from roadledger.changes.corrections import apply_corrections, rebuild_non_hourly_marts
from roadledger.loading import audit, compaction, ingest, landed
from roadledger.loading.resumable import load_resumably
from roadledger.loading.year_tables import combine_year_tables
from roadledger.plans import cards, marts, requests
from roadledger.plans.full_run import refresh_dashboard
from roadledger.session import get_or_create_session
from roadledger.sources.datasets import (
    DATASET_BY_KIND,
    DATASETS,
    REPORTING_YEARS,
    UPDATE_SCHEMA,
    Dataset,
)
from roadledger.sources.downloads import (
    MissingColumnsError,
    read_download,
    read_landing_folder,
)
from roadledger.sources.mart_store import MartStore
from roadledger.sources.tables import Records
from roadledger.sources.warehouse import Warehouse
from roadledger.streaming.jobs import JOBS, LandingArea
from roadledger.streaming.sinks import Streams, await_all

MAX_DISPLAY_ROWS = 200


class RefusedError(Exception):
    """Raised when a command cannot be run as requested."""


def run(warehouse: Warehouse, downloads: str, years: Sequence[int]) -> DataFrame:
    """Load all three downloads, rebuild the marts and run the dashboard card queries."""
    return refresh_dashboard(
        warehouse, partial(_open_download, warehouse, downloads), years
    )


def load(
    warehouse: Warehouse, kind: str, csv: str, years: Sequence[int], load_id: str | None
) -> None:
    """Overwrite the given years of one dataset from a CSV download."""
    dataset = DATASET_BY_KIND[kind]
    if load_id:
        open_download = partial(read_download, warehouse.spark, dataset, csv)
        load_resumably(warehouse, dataset, open_download, load_id, years)
    else:
        ingest.load_csv(warehouse, dataset, csv, years)


def load_files(
    warehouse: Warehouse, kind: str, csv: str, years: Sequence[int]
) -> DataFrame:
    """Idempotently append a directory of small CSV files to a dataset and report reject counts."""
    files_df = read_landing_folder(warehouse.spark, kind, csv)
    reject_counts = (
        landed.append_files(warehouse, files_df, years)
        .groupBy("file_id", "reason")
        .count()
    )
    return files_df.select("file_id", "path").join(reject_counts, "file_id")


def compact(warehouse: Warehouse, kind: str, years: Sequence[int]) -> DataFrame:
    """Compact the small files created by appends to a dataset."""
    return compaction.compact(warehouse, DATASET_BY_KIND[kind], years).orderBy("year")


def preview(warehouse: Warehouse, downloads: str, years: Sequence[int]) -> DataFrame:
    """Preview the data loss from loading the three downloads and quarantine rejected values."""
    raw_records = Records(
        *(_open_download(warehouse, downloads, dataset) for dataset in DATASETS)
    )
    warehouse.save("quarantine", audit.find_rejected_values(raw_records, years))
    audit.audit_downloads(raw_records, years).show()
    return audit.compute_reload_impact(warehouse.records(), raw_records, years).orderBy(
        "kind", "year"
    )


def request(
    warehouse: Warehouse, data_type: str, downloads: str, years: Sequence[int]
) -> None:
    """Run a scheduler request: a load, a check or a dashboard card refresh."""
    open_download = partial(_open_download, warehouse, downloads)
    if (
        requests.run_request(warehouse, open_download, data_type, years).action
        == "error"
    ):
        raise RefusedError(f"unknown data type {data_type!r}")


def check(warehouse: Warehouse, years: Sequence[int]) -> None:
    """Print the stored row counts by year and dataset."""
    requests.print_row_counts(warehouse, years)


def build_marts(warehouse: Warehouse, years: Sequence[int]) -> DataFrame:
    """Rebuild the four marts from the stored tables."""
    return marts.compute_control_totals(
        marts.rebuild_marts(warehouse, warehouse.records(), years)
    )


def dashboard(warehouse: Warehouse) -> DataFrame:
    """Run the dashboard card queries against the stored marts."""
    return cards.run_card_queries(_read_stored_marts(warehouse))


def merge(warehouse: Warehouse, updates: str) -> None:
    """Upsert new and corrected reports into the crashes table and update the marts."""
    apply_corrections(
        warehouse, warehouse.spark.read.schema(UPDATE_SCHEMA).parquet(updates)
    )


def stream(warehouse: Warehouse, job: str, landing: str, interval: str | None) -> None:
    """Run a streaming job over the files in a landing area."""
    await_all(
        JOBS[job](Streams(warehouse, interval), LandingArea(warehouse.spark, landing))
    )
    if job == "hourly_mart":
        rebuild_non_hourly_marts(warehouse)


def query(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a named query against the warehouse tables without modifying them."""
    return get_query_registry()[name](warehouse.spark, warehouse.root)


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL over the three tables and the marts."""
    for dataset, df in zip(DATASETS, warehouse.records()):
        df.createOrReplaceTempView(dataset.name)
    for name, df in MartStore(warehouse).read().items():
        df.createOrReplaceTempView(name)
    return warehouse.spark.sql(statement)


def import_years(
    warehouse: Warehouse, kind: str, pattern: str, years: Sequence[int]
) -> None:
    """Import a dataset that is stored as one Parquet table per year."""
    tables_by_year = {
        year: warehouse.spark.read.parquet(pattern.format(year=year)) for year in years
    }
    combine_year_tables(warehouse, DATASET_BY_KIND[kind], tables_by_year)


COMMANDS = (
    run,
    load,
    load_files,
    compact,
    preview,
    request,
    check,
    build_marts,
    dashboard,
    merge,
    stream,
    query,
    sql,
    import_years,
)


def year_list(text: str) -> list[int]:
    """Parse a string like ``2013,2020-2023`` into a sorted list of distinct years."""
    year_ranges = (part.split("-") for part in text.split(","))
    return sorted(
        {
            year
            for bounds in year_ranges
            for year in range(int(bounds[0]), int(bounds[-1]) + 1)
        }
    )


# The argparse options for each command parameter.
ARGUMENTS = {
    "kind": {"choices": list(DATASET_BY_KIND), "help": "crashes, vehicles or persons"},
    "csv": {"help": "a CSV file, or a folder of them"},
    "downloads": {"help": "a folder with crashes.csv, vehicles.csv and persons.csv"},
    "data_type": {"help": "C, V or P, with or without ' reload'; check; or metabase"},
    "updates": {"help": "Parquet files of the feed"},
    "job": {"choices": list(JOBS)},
    "landing": {"help": "the folder that has a folder for each input stream"},
    "name": {
        "choices": sorted(get_query_registry()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "can name crashes, vehicles, persons and the marts"},
    "pattern": {"help": "the tables' path, with {year} in it"},
    "--years": {
        "type": year_list,
        "default": REPORTING_YEARS,
        "help": "like 2013,2020-2023",
    },
    "--load-id": {"help": "makes the load resumable: run it again with the same id"},
    "--interval": {
        "help": "keep running, with a batch at this interval, like '1 minute'"
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("roadledger").setLevel(logging.INFO)
    command = args.pop("command")
    output_path = args.pop("output")
    root = absolute_path(args.pop("warehouse"))
    namespace = args.pop("namespace")
    warehouse = Warehouse(get_or_create_session(), root, namespace)
    try:
        result = command(warehouse, **args)
    except (MissingColumnsError, RefusedError) as error:
        print(f"roadledger: {error}", file=sys.stderr)
        return 1
    if result is not None and output_path:
        result.write.parquet(output_path)
    elif result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    return 0


def absolute_path(location: str) -> str:
    """Make a non-URI path absolute, since the catalog would resolve it against another directory."""
    return location if urlparse(location).scheme else os.path.abspath(location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="roadledger", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all tables"
    )
    parser.add_argument(
        "--namespace", default=Warehouse.namespace, help="where marts are listed"
    )
    parser.add_argument(
        "--output", help="write the result to this new folder, as Parquet"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        _add_command_arguments(
            subparsers.add_parser(name, help=summary, description=summary), command
        )
    return parser


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    parser.set_defaults(command=command)
    for parameter in list(inspect.signature(command).parameters)[1:]:
        argument = (
            parameter if parameter in ARGUMENTS else f"--{parameter.replace('_', '-')}"
        )
        parser.add_argument(argument, **ARGUMENTS[argument])


def _open_download(warehouse: Warehouse, folder: str, dataset: Dataset) -> DataFrame:
    return read_download(warehouse.spark, dataset, f"{folder}/{dataset.name}.csv")


def _read_stored_marts(warehouse: Warehouse) -> dict[str, DataFrame]:
    stored_marts = MartStore(warehouse).read()
    if stored_marts.keys() != marts.MARTS.keys():
        raise RefusedError("the marts have not been built yet")
    return stored_marts
