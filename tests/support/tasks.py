"""Context managers that capture Spark task metrics from an event log scoped to the block."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession


@contextmanager
def watching_sorts(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list, populated on exit, of output row counts for each task that ran a sort."""
    row_counts = []
    with _capture_task_metrics(spark, folder) as tasks:
        yield row_counts
    for task_info, metrics in tasks:
        if any(
            accumulator["Name"] == "sort time"
            for accumulator in task_info["Accumulables"]
        ):
            output_rows = metrics["Output Metrics"]["Records Written"]
            row_counts.append(
                output_rows
                + metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            )


@contextmanager
def watching_held_writes(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list, populated on exit, of row counts written by tasks that used execution memory.

    This also detects the writer's fallback sort, which appears in no plan and reports no metrics.
    """
    row_counts = []
    with _capture_task_metrics(spark, folder) as tasks:
        yield row_counts
    for _, metrics in tasks:
        if metrics["Peak On Heap Execution Memory"]:
            row_counts.append(metrics["Output Metrics"]["Records Written"])


@contextmanager
def watching_shuffles(spark: SparkSession, folder: Path) -> Iterator[Counter[str]]:
    """Yield a counter, populated on exit, of shuffle records ``written`` and ``read``."""
    shuffle_counts = Counter()
    with _capture_task_metrics(spark, folder) as tasks:
        yield shuffle_counts
    for _, metrics in tasks:
        shuffle_counts["written"] += metrics["Shuffle Write Metrics"][
            "Shuffle Records Written"
        ]
        shuffle_counts["read"] += metrics["Shuffle Read Metrics"]["Total Records Read"]


@contextmanager
def _capture_task_metrics(
    spark: SparkSession, folder: Path
) -> Iterator[list[tuple[dict, dict]]]:
    sc, jvm, tasks = spark._jsc.sc(), spark._jvm, []
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    log_dir_uri = jvm.java.net.URI(folder.as_uri())
    hadoop_conf = sc.hadoopConfiguration()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_dir_uri, conf, hadoop_conf
    )
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            tasks.append((event["Task Info"], metrics))
