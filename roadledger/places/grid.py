"""Crash aggregation on a spatial grid with cells about 200 meters wide."""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lit, min_by, when

from roadledger.functions.geo import has_valid_coordinates, grid_cell_index
from roadledger.functions.measures import total, totals
from roadledger.operators.components import connected_components
from roadledger.operators.skew import salted_join
from roadledger.sources.scratch import materialize_with_metrics

CELLS_PER_DEGREE = 512
# Cell id = row * ROW_LENGTH + column. A row spans more than 360 degrees, so ids sort in row-major
# order and each neighbor's id is at a fixed offset.
ROW_LENGTH = 1024 * CELLS_PER_DEGREE

NEIGHBOUR_OFFSETS = [dy * ROW_LENGTH + dx for dy, dx in product((-1, 0, 1), repeat=2)]


def compute_cell_density(crashes: DataFrame) -> DataFrame:
    """Count crashes and casualties per cell, and total crashes in each cell's 3x3 neighborhood."""
    is_center = col("step") == 0
    cell_cols = ("cell_y", "cell_x", "crash_count", "injured", "killed")
    return (
        _cells(crashes)
        .withColumn("step", _explode_offsets(NEIGHBOUR_OFFSETS))
        .groupBy(col("cell") + col("step"))
        .agg(
            *(F.max(when(is_center, col(name))).alias(name) for name in cell_cols),
            F.sum("crash_count").alias("neighbourhood_crashes"),
        )
        .filter(isnotnull("crash_count"))
        .select(*cell_cols, "neighbourhood_crashes")
    )


def find_hotspots(crashes: DataFrame, mean_multiplier: int = 2) -> DataFrame:
    """Return the dense cells, each labeled with its connected region of adjacent dense cells.

    A region is identified by its southernmost cell, with ties broken by the westernmost.
    """
    cells, metrics = materialize_with_metrics(
        _cells(crashes).drop("injured", "killed"),
        cells=count("*"),
        crashes=total("crash_count"),
    )
    mean_count = Fraction(metrics["crashes"], metrics["cells"] or 1)
    dense_cells = cells.filter(
        col("crash_count") >= math.ceil(mean_multiplier * mean_count)
    )
    # Offset 0 adds a self-loop to each cell, which keeps isolated cells in the graph.
    candidates = dense_cells.select(
        "cell", _explode_offsets(offset for offset in NEIGHBOUR_OFFSETS if offset >= 0)
    )
    edges = candidates.select(
        "cell", (col("cell") + col("step")).alias("neighbour")
    ).join(dense_cells.select(col("cell").alias("neighbour")), "neighbour", "semi")
    labeled_cells = dense_cells.join(
        connected_components(edges).toDF("cell", "region"), "cell"
    )
    regions = labeled_cells.groupBy("region").agg(
        min_by("cell_y", "cell").alias("region_y"),
        min_by("cell_x", "cell").alias("region_x"),
        count("*").alias("region_cells"),
        F.sum("crash_count").alias("region_crashes"),
    )
    return salted_join(labeled_cells.drop("cell"), regions, ["region"]).drop("region")


def _cells(crashes: DataFrame) -> DataFrame:
    return (
        crashes.filter(has_valid_coordinates())
        .groupBy(
            grid_cell_index("latitude", CELLS_PER_DEGREE).alias("cell_y"),
            grid_cell_index("longitude", CELLS_PER_DEGREE).alias("cell_x"),
        )
        .agg(count("*").alias("crash_count"), *totals("injured", "killed"))
        .withColumn("cell", col("cell_y").cast("bigint") * ROW_LENGTH + col("cell_x"))
    )


def _explode_offsets(offsets: Iterable[int]) -> Column:
    return explode(lit(list(offsets))).alias("step")
