"""Helpers for building small input tables from test rows. Omitted columns default to null."""

from __future__ import annotations

import csv
import datetime
import random
from collections.abc import Collection, Iterable, Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from roadledger.sources.datasets import DATASETS, ID, UPDATE_SCHEMA, Dataset
from roadledger.sources.tables import LANDED_FILE_SCHEMA, LOAD_REQUEST_SCHEMA

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
}


def _build_raw_schema(dataset: Dataset) -> str:
    column_defs = (
        f"{f.raw_name} {'bigint' if f.type is ID else 'string'}" for f in dataset.fields
    )
    return ", ".join((*column_defs, "remarks string"))


SCHEMAS = {
    **{dataset.name: dataset.schema for dataset in DATASETS},
    **{f"raw_{dataset.name}": _build_raw_schema(dataset) for dataset in DATASETS},
    "crash_updates": UPDATE_SCHEMA,
    "landed_files": LANDED_FILE_SCHEMA,
    "load_requests": LOAD_REQUEST_SCHEMA,
}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def crash(collision_id: int | None, date: str = "2020-06-01", **values) -> dict:
    return {"collision_id": collision_id, "crash_date": day(date), **values}


def detail(
    unique_id: int, collision_id: int | None, date: str = "2020-06-01", **values
) -> dict:
    """Build a vehicle or person row."""
    return {"unique_id": unique_id, **crash(collision_id, date, **values)}


def update(update_id: int, received_at: str, crash_row: Mapping) -> dict:
    return {
        "update_id": update_id,
        "received_at": parse_utc_timestamp(received_at),
        **crash_row,
    }


def to_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema((column, ARROW_TYPES[sql_type]) for column, sql_type in columns)
    return pa.Table.from_pylist(list(rows), schema)


def frame(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(name, rows))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv(
    path: Path,
    dataset: Dataset,
    rows: Iterable[Mapping],
    without: Collection[str] = (),
    order_seed: int = 0,
) -> str:
    """Write raw rows as a CSV download with shuffled columns, CRLF line endings and a BOM."""
    columns = [
        field.raw_name for field in dataset.fields if field.raw_name not in without
    ]
    random.Random(order_seed).shuffle(columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8-sig") as csv_file:
        writer = csv.writer(csv_file)
        writer.writerow([*map(dataset.header, columns), "NOT.LOADED"])
        writer.writerows([*map(row.get, columns), "x"] for row in rows)
    return str(path)


def read_table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
