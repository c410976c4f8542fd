"""Streaming sinks and query helpers that prevent data loss and duplicates across restarts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roadledger.session import is_local, temporary_settings
from roadledger.sources.deliveries import StagedWrite
from roadledger.sources.warehouse import Table, Warehouse

BATCH_COLUMN = "batch"

# State is unbounded without a watermark, so keep it on disk and use changelog checkpointing.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Streams:
    """Starts streaming queries, checkpointing each under its name in ``warehouse``.

    With a trigger ``interval`` such as ``"1 minute"``, queries run until stopped. Without one, they
    process all available data and terminate, which suits scheduled runs.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append(self, name: str, rows: DataFrame, table: Table) -> StreamingQuery:
        """Append a stream to a table. The stream must be the table's only writer."""
        writer = rows.writeStream.format("parquet").option("path", table.path)
        return self._start(name, writer.partitionBy(*table.split_by))

    def for_each_batch(
        self,
        name: str,
        rows: DataFrame,
        output_mode: str,
        write_batch: Callable[[DataFrame, int], object],
    ) -> StreamingQuery:
        """Call ``write_batch`` with each batch and its ID. A restart may replay a batch."""
        return self._start(
            name, rows.writeStream.outputMode(output_mode).foreachBatch(write_batch)
        )

    def delivery(self, name: str, batch_id: int) -> StagedWrite:
        """Return a staged write for committing one batch to tables shared with other writers."""
        return StagedWrite(self.warehouse, f"progress/{name}/deliveries/{batch_id}")

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.warehouse.path(f"progress/{name}")
        spark = self.warehouse.spark
        settings = dict(ROCKSDB_STATE_SETTINGS)
        if is_local(spark):
            # State partitions are never coalesced, and the default of 200 overloads one machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        with temporary_settings(spark, settings):
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def batch_table(warehouse: Warehouse, name: str, schema: str) -> Table:
    """Return a table partitioned by batch ID, so a replay overwrites only its own partition."""
    return warehouse.table(name, f"{schema}, {BATCH_COLUMN} bigint", (BATCH_COLUMN,))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
