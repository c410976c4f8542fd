"""Scratch storage that survives executor loss.

Intermediate results are written to the shared folder configured in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roadledger.session import is_local
from roadledger.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_INTERMEDIATE_TABLES: ContextVar[list[DataFrame]] = ContextVar("steps")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to a temporary one."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that is deleted when the application exits."""
    return TemporaryFolder(spark, shared_folder(spark)).location


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and read them back, truncating their lineage.

    Unlike a checkpoint, this supports column pruning and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, shared_folder(spark))
    rows.write.parquet(f"{folder.location}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.location}/rows")
    _MATERIALIZED_FOLDERS[materialized_df] = folder
    _INTERMEDIATE_TABLES.get([]).append(materialized_df)
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """:func:`materialize` ``rows`` and collect aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """:func:`materialize` the result of ``build`` and release its intermediate tables."""
    token = _INTERMEDIATE_TABLES.set(intermediates := [])
    try:
        df = build()
    finally:
        _INTERMEDIATE_TABLES.reset(token)
    materialized_df = materialize(df)
    release(*intermediates)
    return materialized_df


def release(*tables: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read again.

    Other DataFrames are ignored.
    """
    for table in tables:
        if folder := _MATERIALIZED_FOLDERS.pop(table, None):
            folder.remove()
