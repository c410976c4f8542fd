"""SparkSession creation and utilities."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Reference counts for temporary settings, keyed by (session, config key).
_REF_COUNTS: Counter[tuple[object, str]] = Counter()
_REF_COUNTS_LOCK = threading.Lock()


def get_or_create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and sizing are left to ``spark-submit``."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    options = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("roadledger").config(map=options).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values set by the user.

    Settings are reference-counted, so when contexts overlap (e.g. in concurrent jobs), a setting
    stays in effect until the last one exits.
    """
    jvm_session = spark._jsparkSession
    acquired_keys = []
    try:
        with _REF_COUNTS_LOCK:
            for key, value in settings.items():
                if spark.conf.get(key, None) is None:
                    spark.conf.set(key, value)
                elif not _REF_COUNTS[jvm_session, key]:
                    continue
                _REF_COUNTS[jvm_session, key] += 1
                acquired_keys.append(key)
        yield
    finally:
        with _REF_COUNTS_LOCK:
            for key in acquired_keys:
                _REF_COUNTS[jvm_session, key] -= 1
                if not _REF_COUNTS[jvm_session, key]:
                    del _REF_COUNTS[jvm_session, key]
                    spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct_type)
    table = pa.table([pa.array(column) for column in columns], names=struct_type.names)
    return spark.createDataFrame(table, struct_type)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run one independent Spark job per item concurrently and return the results in input order.

    Waits for all jobs to finish before returning or raising the first error in input order.
    """
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
