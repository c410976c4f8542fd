"""Streaming file sources for landing directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
FILES_PER_BATCH = 1000


def stream_rows(
    spark: SparkSession,
    schema: str,
    landing_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream typed rows from the Parquet files in ``landing_dir``."""
    return _create_landing_reader(spark, schema, files_per_batch).parquet(landing_dir)


def stream_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each file in ``landing_dir``. The caller reads the contents."""
    return (
        _create_landing_reader(spark, FILE_SCHEMA, files_per_batch)
        .load(landing_dir, "binaryFile")
        .select("path")
    )


def _create_landing_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
