"""Warehouse storage: one root folder for the typed tables, marts and auxiliary tables.

::

    <root>/crashes.parquet/year=2021/...    same layout for vehicles and persons
    <root>/<auxiliary table>.parquet/...    quarantine, history, etc.
    <root>/marts/<mart>/...                 registered in the catalog as <namespace>.<mart>
    <root>/deliveries/...                   staging area for landed files
    <root>/progress/<stream>/...            streaming checkpoints

A warehouse is also a valid folder of input tables, so every report can run against it.
"""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Callable, Iterable, Sized
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    isnull,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from roadledger.operators.years import with_year
from roadledger.session import (
    run_concurrently,
    get_shuffle_partitions,
    temporary_settings,
)
from roadledger.sources.datasets import DATASETS, Dataset
from roadledger.sources.files import path_exists
from roadledger.sources.scratch import create_scratch_folder
from roadledger.sources.tables import Records, table_path

YEAR_PARTITION_COLUMNS = ("year",)
MOST_DIRECT_WRITERS = 200
MAX_OPEN_FILES = 64
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
SALT_BUCKETS_PER_YEAR = 32
# Spans fewer years than MAX_OPEN_FILES. The exact bounds do not affect results.
EXPECTED_DATE_RANGE = (datetime.date(2000, 1, 1), datetime.date(2059, 12, 31))

Partition = tuple[int, ...]


def concurrent_output_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task of a year-partitioned write keep one output file open per year.

    Otherwise Spark first sorts the task's rows by year, buffering them uncompressed at about 30
    times their on-disk size. It still falls back to sorting at ``MAX_OPEN_FILES`` or more years.
    """
    return temporary_settings(spark, {OPEN_FILES_SETTING: str(MAX_OPEN_FILES)})


def repartition_outlier_years(rows: DataFrame) -> DataFrame:
    """Add ``year`` and rebalance ``crash_date`` outliers to avoid sorts in a write by year.

    A few mistyped dates can push a task over its open file limit. Rows with dates that are null or
    outside ``EXPECTED_DATE_RANGE`` are therefore shuffled to separate writers with bounded input
    sizes. Finding them takes a second scan, which skips Parquet row groups without outliers.
    """
    with_year_df = with_year(rows)
    in_range = col("crash_date").between(*EXPECTED_DATE_RANGE)
    outliers_df = with_year_df.filter(~in_range | isnull("crash_date"))
    return with_year_df.filter(in_range).union(
        outliers_df.hint("rebalance", *YEAR_PARTITION_COLUMNS)
    )


def repartition_if_many_years(rows: DataFrame, years: Sized) -> DataFrame:
    """Rebalance ``rows`` by year only if the number of ``years`` reaches the open file limit.

    A single-pass alternative to :func:`repartition_outlier_years` for rows known to be in ``years``.
    """
    return (
        rows
        if len(years) < MAX_OPEN_FILES
        else rows.hint("rebalance", *YEAR_PARTITION_COLUMNS)
    )


def _limits_open_files(spark: SparkSession) -> bool:
    """Return whether the user's open file limit is below what year-partitioned writes assume."""
    return int(spark.conf.get(OPEN_FILES_SETTING, str(MAX_OPEN_FILES))) < MAX_OPEN_FILES


def _rebalance_for_sorted_write(rows: DataFrame) -> DataFrame:
    """Rebalance rows into partitions of bounded size for writers that must sort by year.

    A rebalance cannot split one task's output for a single key, which for a date-ordered table
    would be the task's entire input. The year key is therefore salted first.
    """
    salt = pmod(F.hash("*", spark_partition_id()), lit(SALT_BUCKETS_PER_YEAR))
    return (
        rows.withColumn("_piece", salt)
        .hint("rebalance", *YEAR_PARTITION_COLUMNS, "_piece")
        .drop("_piece")
    )


@dataclass(frozen=True)
class Table:
    """A Parquet table, partitioned by the integer columns in ``split_by``."""

    spark: SparkSession
    path: str
    schema: StructType
    split_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        """Read the current rows, or return an empty DataFrame if the table does not exist."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema).limit(0)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return df if df.columns == self.schema.names else df.select(self.schema.names)

    def read_partition(self, partition: Partition) -> DataFrame:
        """Read one partition, excluding the partition columns, without listing other folders."""
        data_schema = StructType(
            [field for field in self.schema if field.name not in self.split_by]
        )
        return Table(self.spark, self._folder(partition), data_schema).read()

    def files(self) -> DataFrame:
        """Return the ``length`` and partition values of each data file."""
        schema = ", ".join(
            ("length bigint", *(f"{name} int" for name in self.split_by))
        )
        empty_df = self.spark.createDataFrame([], schema).limit(0)
        if not path_exists(self.spark, self.path):
            return empty_df
        files_df = self.spark.read.load(self.path, "binaryFile")
        return empty_df.unionByName(files_df, allowMissingColumns=True).select(
            empty_df.columns
        )

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self._write(self._clustered(rows), "append")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        self._write(self._clustered(rows), "overwrite", partitionOverwriteMode="static")

    def overwrite_partition(self, partition: Partition, rows: DataFrame) -> None:
        """Overwrite one partition with ``rows``, which must exclude the partition columns."""
        rows.write.mode("overwrite").parquet(self._folder(partition))

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[Partition],
        observer: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> int:
        """Overwrite ``partitions`` with ``rows`` and return the number of rows written.

        All rows must belong to those partitions; other partitions are untouched. Spark stages the
        new files and clears a partition only at commit time. A failed job therefore leaves the old
        rows in place, and ``rows`` may be read from this same table. Dynamic overwrite skips
        partitions that receive no rows, so those are cleared here to avoid leaving stale data.

        ``observer`` is applied after any rebalance, so it sees the rows in the write tasks.
        """
        target_partitions = set(partitions)
        observation = Observation()
        output_df = (
            repartition_if_many_years(rows, target_partitions)
            if self.split_by == YEAR_PARTITION_COLUMNS
            else rows
        )
        observed_df = observer(self._clustered(output_df)).observe(
            observation,
            count("*").alias("rows"),
            collect_set(concat_ws("/", *self.split_by)).alias("partitions"),
        )
        self._write(observed_df, "overwrite", partitionOverwriteMode="dynamic")
        written_partitions = {
            tuple(map(int, values.split("/")))
            for values in observation.get["partitions"]
        }
        for partition in target_partitions - written_partitions:
            if path_exists(self.spark, self._folder(partition)):
                self.overwrite_partition(partition, rows.drop(*self.split_by).limit(0))
        return observation.get["rows"]

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance by the partition columns when needed to avoid small files or large sorts.

        Each task writes one file per partition it has rows for, so many tasks produce many small
        files. Rebalancing coalesces small partitions and splits large ones. With few tasks, the
        shuffle pays off only if the open file limit would force them to sort their entire input.
        """
        if not self.split_by:
            return rows
        if self.split_by == YEAR_PARTITION_COLUMNS and _limits_open_files(
            rows.sparkSession
        ):
            return _rebalance_for_sorted_write(rows)
        num_tasks = max(
            self.spark.sparkContext.defaultParallelism,
            get_shuffle_partitions(self.spark),
        )
        if (
            num_tasks > MOST_DIRECT_WRITERS
            or len(rows.inputFiles()) > MOST_DIRECT_WRITERS
        ):
            return rows.hint("rebalance", *self.split_by)
        return rows

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        """Write ``rows``, using concurrent writers for year partitions and sorting for finer ones.

        Finer partitions are too numerous to keep a file open for each. The sort is explicit because
        Spark omits its own during a concurrent write by year, then fails if that write ends first.
        """
        if self.split_by and self.split_by != YEAR_PARTITION_COLUMNS:
            rows = rows.sortWithinPartitions(*self.split_by)
        with (
            concurrent_output_writers(rows.sparkSession)
            if self.split_by == YEAR_PARTITION_COLUMNS
            else nullcontext()
        ):
            rows.write.mode(mode).options(**options).partitionBy(
                *self.split_by
            ).parquet(self.path)

    def _folder(self, partition: Partition) -> str:
        path_parts = (
            f"{name}={value}"
            for name, value in zip(self.split_by, partition, strict=True)
        )
        return "/".join((self.path, *path_parts))


@dataclass(frozen=True)
class Warehouse:
    """The tables stored under ``root``. Each table supports only one writing job at a time."""

    spark: SparkSession
    root: str
    namespace: str = "collision_marts"

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that is deleted when the application exits."""
        return cls(
            spark, create_scratch_folder(spark), f"scratch_marts_{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Resolve ``name`` against the warehouse root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(
        self, name: str, schema: StructType | str, partition_by: tuple[str, ...] = ()
    ) -> Table:
        """Return a handle to a table in this warehouse, which need not exist yet."""
        table_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return Table(
            self.spark, table_path(self.root, name), table_schema, partition_by
        )

    def dataset(self, dataset: Dataset) -> Table:
        """Return a dataset's typed table, partitioned by the year of ``crash_date``."""
        return self.table(
            dataset.name, f"{dataset.schema}, year int", YEAR_PARTITION_COLUMNS
        )

    def records(self) -> Records:
        """Read the current contents of the three typed tables."""
        return Records(*(self.dataset(dataset).read() for dataset in DATASETS))

    def adopt(self, dataset: Dataset, rows: DataFrame) -> None:
        """Initialize a dataset's table from already typed rows, overwriting any existing data."""
        self.dataset(dataset).overwrite(repartition_outlier_years(rows))

    def adopt_all(self, records: Records) -> None:
        """Initialize all three dataset tables concurrently with :meth:`adopt`."""
        run_concurrently(
            self.spark, lambda pair: self.adopt(*pair), list(zip(DATASETS, records))
        )

    def save(
        self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Overwrite an auxiliary table with ``rows`` and read it back."""
        table = self.table(name, rows.schema, partition_by)
        table.overwrite(rows)
        return table.read()

    def mart_name(self, name: str) -> str:
        """Return a mart's qualified table name in the catalog."""
        return f"{self.namespace}.{name}"
