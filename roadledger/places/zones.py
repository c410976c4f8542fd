"""K-means clustering of crash locations into response zones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, struct

from roadledger.functions.geo import (
    COORDINATE_COLUMNS,
    has_valid_coordinates,
    grid_cell_index,
)
from roadledger.functions.measures import totals
from roadledger.session import create_small_dataframe
from roadledger.sources.scratch import materialize

INITIAL_CELLS_PER_DEGREE = 16

ZONE_SCHEMA = (
    "zone int, latitude double, longitude double, crash_count bigint, injured bigint"
)


class Zone(NamedTuple):
    """A zone's centroid and the totals of the crashes assigned to it in the latest iteration."""

    latitude: float
    longitude: float
    crash_count: int = 0
    injured: int = 0


def cluster_response_zones(
    crashes: DataFrame, num_zones: int = 12, iterations: int = 10
) -> DataFrame:
    """Cluster crashes with k-means and return one row per zone.

    Centroids are initialised from the densest cells of a coarse grid, so results are deterministic;
    ``pyspark.ml`` does not accept initial centroids. Each iteration makes one pass over the
    distinct points and collects one row per zone.
    """
    spark = crashes.sparkSession
    points = materialize(
        crashes.filter(has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(count("*").alias("crash_count"), *totals("injured"))
    )
    weight = col("crash_count")
    centroid = (
        (F.sum(col(axis) * weight) / F.sum(weight)).alias(axis)
        for axis in COORDINATE_COLUMNS
    )
    summary = struct(*centroid, *totals("crash_count", "injured")).alias("summary")

    cell = struct(
        *(
            grid_cell_index(axis, INITIAL_CELLS_PER_DEGREE)
            for axis in COORDINATE_COLUMNS
        )
    ).alias("cell")
    densest_cells = (
        points.groupBy(cell).agg(summary).orderBy(desc("summary.crash_count"), "cell")
    )
    zones = [Zone(*row.summary) for row in densest_cells.take(num_zones)]
    nearest_zone = _nearest_zone(len(zones))
    for _ in range(iterations if zones else 0):
        # Pass centroids as data rather than literals so Spark reuses its generated code.
        coordinates = [
            degrees for zone in zones for degrees in (zone.latitude, zone.longitude)
        ]
        centroids = create_small_dataframe(
            spark, [[coordinates]], "centres array<double>"
        ).scalar()
        zone_summaries = dict(
            points.withColumn("centres", centroids)
            .groupBy(nearest_zone)
            .agg(summary)
            .collect()
        )
        zones = [
            Zone(*zone_summaries.get(zone_id, (zone.latitude, zone.longitude)))
            for zone_id, zone in enumerate(zones, start=1)
        ]
    rows = [(zone_id, *zone) for zone_id, zone in enumerate(zones, start=1)]
    return create_small_dataframe(spark, rows, ZONE_SCHEMA)


def _nearest_zone(num_zones: int) -> Column:
    """Return the 1-based id of the nearest centroid in ``centres``, breaking ties by lowest id."""
    distances = ", ".join(
        f"pow(latitude - centres[{2 * index}], 2) + pow(longitude - centres[{2 * index + 1}], 2)"
        for index in range(num_zones)
    )
    return expr(
        f"array_position(array({distances}), array_min(array({distances}))) AS zone"
    )
