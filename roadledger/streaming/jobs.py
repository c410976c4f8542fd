"""Registry of streaming jobs and their landing area inputs.

A landing area has one directory per input: CSV downloads in ``raw_crashes``, ``raw_vehicles`` and
``raw_persons``, and typed Parquet files in ``crashes``, ``persons`` and ``crash_updates``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadledger.sources.datasets import (
    CRASHES,
    DATASETS,
    PERSONS,
    UPDATE_SCHEMA,
    Dataset,
)
from roadledger.streaming import bursts, casualties, feed, ingest, totals
from roadledger.streaming.inputs import stream_files, stream_rows
from roadledger.streaming.sinks import Streams


@dataclass(frozen=True)
class LandingArea:
    """Streaming sources for the landing directories under ``root``."""

    spark: SparkSession
    root: str

    def downloads(self, dataset: Dataset) -> DataFrame:
        """Stream the paths of a dataset's CSV files."""
        return stream_files(self.spark, f"{self.root}/raw_{dataset.name}")

    def typed(self, dataset: Dataset) -> DataFrame:
        """Stream a dataset's typed rows."""
        return stream_rows(self.spark, dataset.schema, f"{self.root}/{dataset.name}")

    def updates(self) -> DataFrame:
        """Stream the feed of new and corrected crash reports."""
        return stream_rows(self.spark, UPDATE_SCHEMA, f"{self.root}/crash_updates")


def _start_ingest_job(
    dataset: Dataset, streams: Streams, area: LandingArea
) -> list[StreamingQuery]:
    return [ingest.start_ingest(streams, dataset, area.downloads(dataset))]


def _start_amendment_alerts_job(
    streams: Streams, area: LandingArea
) -> list[StreamingQuery]:
    stored_crashes = streams.warehouse.dataset(CRASHES).read()
    return [feed.start_amendment_alerts(streams, area.updates(), stored_crashes)]


def _start_casualty_location_job(
    streams: Streams, area: LandingArea
) -> list[StreamingQuery]:
    crashes = area.typed(CRASHES)
    persons = area.typed(PERSONS)
    stored_tables = streams.warehouse.records()
    return [
        casualties.start_placing_casualties(streams, crashes, persons, stored_tables)
    ]


JOBS: dict[str, Callable[[Streams, LandingArea], list[StreamingQuery]]] = {
    **{
        f"ingest_{dataset.name}": partial(_start_ingest_job, dataset)
        for dataset in DATASETS
    },
    "hourly_mart": lambda streams, area: [
        ingest.start_hourly_mart(streams, area.typed(CRASHES))
    ],
    "street_runs": lambda streams, area: [
        bursts.start_street_runs(streams, area.typed(CRASHES))
    ],
    "unique_updates": lambda streams, area: [
        feed.start_unique_updates(streams, area.updates())
    ],
    "feed_monitor": lambda streams, area: [
        feed.start_feed_monitor(streams, area.updates())
    ],
    "borough_totals": lambda streams, area: [
        totals.start_borough_totals(streams, area.updates())
    ],
    "amendment_alerts": _start_amendment_alerts_job,
    "placed_casualties": _start_casualty_location_job,
}
