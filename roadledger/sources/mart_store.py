"""Mart storage with atomic publishing, so that readers never see a partial rebuild.

Each mart has two folders, and a versioned manifest (the edition file) records the active one. A
rebuild writes to the inactive folders and commits all its marts at once by writing the next
manifest. Manifests also alternate between two files, so a partial write leaves the previous one
in effect.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from roadledger.session import run_concurrently
from roadledger.sources.files import read_text, write_text
from roadledger.sources.warehouse import Partition, Table, Warehouse

HOURLY_MART = "crashes_per_hour"
# Partition columns of the marts that support overwriting individual partitions.
MART_PARTITION_COLUMNS = {HOURLY_MART: ("year", "month")}


@dataclass(frozen=True)
class MartStore:
    """A warehouse's marts, exposed to SQL clients through its catalog namespace."""

    warehouse: Warehouse

    def read(self) -> dict[str, DataFrame]:
        """Return all marts in the current manifest by name. No persistent catalog is required."""
        entries = self._edition()["marts"]
        return {
            name: self._table(name, entry).read() for name, entry in entries.items()
        }

    def names(self) -> set[str]:
        """Return the names of the published marts."""
        return set(self._edition()["marts"])

    def publish(self, marts: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write ``marts`` concurrently, replacing their previous versions, and read them back.

        If any write fails, no mart is replaced. Other marts are left unchanged.
        """
        spark = self.warehouse.spark
        manifest = self._edition()
        entries = manifest["marts"]
        for name, df in marts.items():
            target_slot = 1 - entries[name]["folder"] if name in entries else 0
            entries[name] = {"folder": target_slot, "schema": df.schema.jsonValue()}
        tables = {name: self._table(name, entries[name]) for name in marts}
        writes = [
            (tables[name], _partition_for_write(name, df)) for name, df in marts.items()
        ]
        run_concurrently(spark, lambda write: Table.overwrite(*write), writes)
        manifest["number"] += 1
        write_text(spark, self._edition_file(manifest["number"]), json.dumps(manifest))

        spark.sql(
            "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            args={
                "name": self.warehouse.namespace,
                "folder": self.warehouse.path("marts"),
            },
        )
        return {name: self._register(name, table) for name, table in tables.items()}

    def replace(
        self, name: str, df: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite the given partitions of a mart with ``df``, leaving other files untouched."""
        table = self._table(name, self._edition()["marts"][name])
        table.replace(_partition_for_write(name, df), partitions)
        catalog = self.warehouse.spark.catalog
        if catalog.tableExists(self.warehouse.mart_name(name)):
            catalog.refreshTable(self.warehouse.mart_name(name))

    def _register(self, name: str, table: Table) -> DataFrame:
        spark = self.warehouse.spark
        qualified_name = self.warehouse.mart_name(name)
        if not spark.catalog.tableExists(qualified_name):
            return spark.catalog.createTable(
                qualified_name,
                table.path,
                "parquet",
                table.schema,
                recursiveFileLookup="true",
            )
        sql_args = {"name": qualified_name, "folder": table.path}
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", args=sql_args)
        return spark.table(qualified_name)

    def _table(self, name: str, entry: dict) -> Table:
        path = self.warehouse.path(f"marts/{name}/{entry['folder']}")
        partition_columns = tuple(_partition_column_aliases(name))
        return Table(
            self.warehouse.spark,
            path,
            StructType.fromJson(entry["schema"]),
            partition_columns,
        )

    def _edition(self) -> dict:
        manifests = [{"number": 0, "marts": {}}]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                text = read_text(self.warehouse.spark, self._edition_file(slot))
                manifests.append(json.loads(text))
        return max(manifests, key=lambda manifest: manifest["number"])

    def _edition_file(self, version: int) -> str:
        return self.warehouse.path(f"marts/edition-{version % 2}.json")


def _partition_column_aliases(name: str) -> dict[str, str]:
    """Map aliases to source columns. Partitioning by copies avoids catalog partition metadata."""
    return {f"in_{column}": column for column in MART_PARTITION_COLUMNS.get(name, ())}


def _partition_for_write(name: str, df: DataFrame) -> DataFrame:
    """Add a mart's partition columns and repartition to write its many small files in parallel."""
    partition_columns = {
        alias: col(column) for alias, column in _partition_column_aliases(name).items()
    }
    num_writers = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.withColumns(partition_columns).repartition(num_writers, *partition_columns)
        if partition_columns
        else df
    )
