"""Progress reporting for running loads."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, explode, least, lit, sequence

from roadledger.session import create_small_dataframe
from roadledger.sources.datasets import Dataset

ROWS_PER_PROGRESS_UPDATE = 100_000
POLL_INTERVAL_SECONDS = 0.1

log = logging.getLogger(__name__)


class LoadProgress:
    """Tracks the rows written by one load, using an accumulator updated as tasks succeed."""

    def __init__(
        self,
        spark: SparkSession,
        dataset: Dataset,
        on_progress: Callable[[str], object] = log.info,
        rows_per_report: int = ROWS_PER_PROGRESS_UPDATE,
    ) -> None:
        self._spark, self._dataset = spark, dataset
        self._announce = on_progress
        self._step = rows_per_report
        self._written = spark.sparkContext.accumulator(0)
        # (row count, elapsed seconds) for each progress update. The final entry marks completion.
        self._sightings = [(0, 0.0)]

    @staticmethod
    def is_logged() -> bool:
        """Return whether INFO logging is enabled for progress updates."""
        return log.isEnabledFor(logging.INFO)

    def count(self, df: DataFrame) -> DataFrame:
        """Instrument ``df`` to count rows as they are written. Only ``year`` leaves the JVM."""
        rows_written = self._written

        @arrow_udf("int")
        def count_rows(years: pa.Array) -> pa.Array:
            rows_written.add(len(years))
            return years

        return df.withColumn("year", count_rows.asNondeterministic()("year"))

    @contextmanager
    def running(self) -> Iterator[None]:
        """Report progress while the block runs, and report completion if it succeeds."""
        start_time = time.monotonic()
        stop_event = threading.Event()

        def report_progress(prefix: str) -> None:
            num_rows = self._written.value
            seconds = time.monotonic() - start_time
            self._sightings.append((num_rows, seconds))
            self._announce(
                f"{prefix} {num_rows} rows of {self._dataset.name} in {seconds:.1f} s"
            )

        def poll_progress() -> None:
            while not stop_event.wait(POLL_INTERVAL_SECONDS):
                if (
                    self._written.value // self._step
                    > self._sightings[-1][0] // self._step
                ):
                    report_progress("so far wrote")

        poll_thread = threading.Thread(target=poll_progress)
        poll_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            poll_thread.join()
        report_progress("loaded")

    def reports(self) -> DataFrame:
        """Return a finished load's elapsed time at each observed row milestone and at completion."""
        total, duration = self._sightings[-1]
        steps = [
            max(min(num_rows, total - 1), 0) // self._step
            for num_rows, _ in self._sightings
        ]
        spans = [
            (prev_step + 1, step, seconds)
            for prev_step, step, (_, seconds) in zip(
                steps, steps[1:], self._sightings[1:]
            )
            if step > prev_step
        ]
        final_step = steps[-1] + 1
        report = col("report")
        spans.append((final_step, final_step, duration))
        return (
            create_small_dataframe(
                self._spark, spans, "low int, high int, seconds double"
            )
            .withColumn("report", explode(sequence("low", "high")))
            .select(
                lit(self._dataset.kind).alias("kind"),
                report,
                least(report.cast("bigint") * self._step, lit(total)).alias(
                    "rows_loaded"
                ),
                (report == final_step).alias("finished"),
                "seconds",
            )
        )
