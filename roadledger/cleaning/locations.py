"""Impute missing coordinates and boroughs from crashes at or near the same location."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    isnull,
    min_by,
    struct,
    when,
)

from roadledger.functions.geo import (
    COORDINATE_COLUMNS,
    SearchGrid,
    is_within_distance,
    has_valid_coordinates,
    metres_between,
    position,
)
from roadledger.functions.measures import zero_if_null
from roadledger.functions.text import tidy
from roadledger.operators.crashes import INTERSECTION_KEYS, filter_intersection_crashes
from roadledger.operators.sequences import Sequences
from roadledger.operators.skew import HotKeys, find_hot_keys, salted_join
from roadledger.sources.scratch import materialize, materialize_with_metrics

# The last radius is the maximum search distance. The smaller ones only reduce work in dense areas.
SEARCH_RADII_METRES = (5.0, 20.0, 75.0, 300.0)
# Donors within this tolerance of the minimum distance are tied for nearest.
TIE_TOLERANCE_METRES = 0.01


def impute_location_from_intersection(crashes: DataFrame) -> DataFrame:
    """Return crashes without valid coordinates, imputed with their intersection's median position.

    ``donors`` counts the geolocated rows used for the medians, which are null if there are none.
    """
    at_intersection = filter_intersection_crashes(crashes)
    hot_keys = find_hot_keys(at_intersection, INTERSECTION_KEYS)
    targets = at_intersection.filter(~has_valid_coordinates()).select(
        "collision_id", "crash_date", *INTERSECTION_KEYS
    )
    medians = _compute_median_positions(
        at_intersection.filter(has_valid_coordinates()), hot_keys
    )
    return salted_join(targets, medians, INTERSECTION_KEYS, "left", hot_keys).select(
        *targets.columns,
        zero_if_null("donors").alias("donors"),
        "filled_latitude",
        "filled_longitude",
    )


def _compute_median_positions(geolocated: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute exact median coordinates per intersection from running counts.

    This avoids ``percentile``, which would hold a whole group in memory. An intersection's n
    latitudes are ranked 1 to n, followed by its longitudes from n + 1 to 2n.
    """
    value_counts = (
        geolocated.unpivot(
            list(INTERSECTION_KEYS), list(COORDINATE_COLUMNS), "axis", "degrees"
        )
        .groupBy(*INTERSECTION_KEYS, "axis", "degrees")
        .count()
    )
    sequences = Sequences(INTERSECTION_KEYS, ["axis", "degrees"])
    row_count = col("count")
    running_count = col("reached")
    value_counts = sequences.with_running_sum(
        sequences.cut(value_counts, hot_keys), row_count, "reached"
    )
    value_counts = sequences.with_group_sum(value_counts, row_count, "both_axes")
    donor_count = expr("both_axes div 2")

    def compute_median(rank_offset: Column | int) -> Column:
        median_rank = (donor_count + 1) / 2 + rank_offset
        spans_median = (running_count - row_count < ceil(median_rank)) & (
            running_count >= floor(median_rank)
        )
        return avg(when(spans_median, col("degrees")))

    return value_counts.groupBy(*INTERSECTION_KEYS).agg(
        F.max(donor_count).alias("donors"),
        compute_median(0).alias("filled_latitude"),
        compute_median(donor_count).alias("filled_longitude"),
    )


def impute_borough_from_nearest_crash(
    crashes: DataFrame, radii: Sequence[float] = SEARCH_RADII_METRES
) -> DataFrame:
    """Impute the missing borough at each crash location from the nearest crash that has one.

    The search radius expands in steps, for unmatched points only. A point in a dense area is thus
    compared with its few closest neighbours rather than everything within the maximum radius.
    Each step computes only the minimum distance per point, then joins the donors at that distance.
    """
    points = materialize(
        crashes.filter(has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS, tidy("borough").alias("borough"))
        .agg(count("*").alias("crash_rows"))
    )
    donors = points.filter(isnotnull("borough"))
    targets = points.filter(isnull("borough")).select(*COORDINATE_COLUMNS, "crash_rows")
    matches = []
    for radius in radii:
        grid = SearchGrid(radius + TIE_TOLERANCE_METRES)
        hot_keys = find_hot_keys(_with_search_cells(targets, grid), ["cell"])
        nearest, metrics = materialize_with_metrics(
            _join_nearby_donors(targets, donors, grid, hot_keys)
            .filter(col("distance") <= radius)
            .unionByName(targets, allowMissingColumns=True)
            .groupBy(*targets.columns)
            .agg(F.min("distance").alias("metres")),
            unanswered=count_if(isnull("metres")),
        )
        candidates = _join_nearby_donors(
            nearest.filter(isnotnull("metres")), donors, grid, hot_keys
        )
        matches.append(
            candidates.filter(col("distance") <= col("metres") + TIE_TOLERANCE_METRES)
        )
        targets = nearest.filter(isnull("metres")).drop("metres")
        if not metrics["unanswered"]:
            break
    return (
        reduce(DataFrame.unionByName, matches)
        .groupBy(*targets.columns, "metres", "borough")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*targets.columns, "metres")
        .agg(min_by("borough", struct(-col("votes"), "borough")).alias("borough"))
        .select(*targets.columns, "borough", "metres")
        .unionByName(targets, allowMissingColumns=True)
    )


def _with_search_cells(targets: DataFrame, grid: SearchGrid) -> DataFrame:
    cell = explode(grid.nearby_cells()).alias("cell")
    return targets.select("*", position().alias("here"), cell)


def _join_nearby_donors(
    targets: DataFrame, donors: DataFrame, grid: SearchGrid, hot_keys: HotKeys
) -> DataFrame:
    """Join each target to its nearby donors, adding ``borough``, ``votes`` and ``distance``.

    The join has a high fan-out, so aggregate or filter the result before any shuffle.
    """
    donor_cells = donors.select(
        grid.home_cell().alias("cell"),
        position().alias("there"),
        "borough",
        col("crash_rows").alias("votes"),
    )
    distance = metres_between(col("here"), col("there")).alias("distance")
    return (
        salted_join(
            _with_search_cells(targets, grid), donor_cells, ["cell"], hot=hot_keys
        )
        .filter(is_within_distance(grid.metres, col("here"), col("there")))
        .select(*targets.columns, "borough", "votes", distance)
    )
