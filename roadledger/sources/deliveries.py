"""Exactly-once appends to warehouse tables, regardless of where a job is interrupted."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from roadledger.session import run_concurrently
from roadledger.sources.files import move_files, path_exists, write_text
from roadledger.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class StagedWrite:
    """An append to one or more tables, staged in the warehouse folder ``name``.

    Once all rows are staged, a commit marker is written and the files are moved into the tables.
    The marker is retained as a record that the write was committed.
    """

    warehouse: Warehouse
    name: str

    def append(self, writes: Sequence[tuple[Table, DataFrame]]) -> bool:
        """Append each DataFrame to its table and return whether this is a new commit.

        If an earlier attempt already committed, finish that one instead and return False.
        """
        spark = self.warehouse.spark
        tables = [table for table, _ in writes]
        if self.finish(tables):
            return False
        run_concurrently(
            spark, lambda write: self._staged(write[0]).overwrite(write[1]), writes
        )
        write_text(spark, self._seal, "")
        return self.finish(tables)

    def finish(self, tables: Sequence[Table]) -> bool:
        """Move remaining staged files into ``tables`` if committed. Return whether committed."""
        spark = self.warehouse.spark
        if not path_exists(spark, self._seal):
            return False
        for table in tables:
            pattern = "".join(f"{column}=*/" for column in table.split_by) + "part-*"
            move_files(spark, self._staged(table).path, pattern, table.path)
        return True

    @property
    def _seal(self) -> str:
        return self.warehouse.path(f"{self.name}/sealed")

    def _staged(self, table: Table) -> Table:
        return replace(
            table, path=self.warehouse.path(f"{self.name}/{table.path.split('/')[-1]}")
        )
