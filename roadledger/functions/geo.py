"""Geospatial column expressions for coordinates, grid cells and distances."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    shiftleft,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_METRES = 6_371_000.0
COORDINATE_COLUMNS = ("latitude", "longitude")
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Return whether the coordinates are in range and not (0, 0), which marks failed geocoding.

    Never null. Spark sorts NaN above every number, so NaN fails the range check.
    """
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    not_null = latitude.isNotNull() & longitude.isNotNull()
    return not_null & in_range & ((latitude != 0) | (longitude != 0))


def grid_cell_index(coordinate_col: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index of a valid coordinate."""
    return floor(col(coordinate_col) * cells_per_degree).try_cast("int")


def position() -> Column:
    """Convert valid coordinates to an Earth-centred Cartesian struct of x, y and z in metres.

    Computing this once per row avoids almost all trigonometry in pairwise comparisons.
    """
    latitude = radians("latitude")
    longitude = radians("longitude")
    xy_radius = cos(latitude) * EARTH_RADIUS_METRES
    return struct(
        (xy_radius * cos(longitude)).alias("x"),
        (xy_radius * sin(longitude)).alias("y"),
        (sin(latitude) * EARTH_RADIUS_METRES).alias("z"),
    )


def metres_between(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two :func:`position` values."""
    half_chord = sqrt(_squared_chord(point_a, point_b)) / (2 * EARTH_RADIUS_METRES)
    return asin(least(half_chord, lit(1.0))) * (2 * EARTH_RADIUS_METRES)


def is_within_distance(metres: float, point_a: Column, point_b: Column) -> Column:
    """Return whether two positions are within ``metres``. Much cheaper than :func:`metres_between`."""
    max_chord = 2 * EARTH_RADIUS_METRES * math.sin(metres / (2 * EARTH_RADIUS_METRES))
    return _squared_chord(point_a, point_b) <= max_chord**2


def _squared_chord(point_a: Column, point_b: Column) -> Column:
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz


@dataclass(frozen=True)
class SearchGrid:
    """A spatial grid that turns a distance join with radius ``metres`` into an equi-join.

    If two valid points are within the radius, the :meth:`home_cell` of either is among the
    :meth:`nearby_cells` of the other. The globe is divided into latitude bands twice the radius
    in height, and each band into as many columns of at least that width as fit. Columns wrap
    around at the antimeridian, and a polar band is a single cell.
    """

    metres: float

    def home_cell(self) -> Column:
        """Return the id of the cell that contains the row's coordinates."""
        return self._cell(floor(col("latitude") / self._band_degrees), 0)

    def nearby_cells(self) -> Column:
        """Return the ids of up to four cells that the row's search radius can overlap."""
        lower_band = floor(col("latitude") / self._band_degrees - 0.5)
        corner_cells = (
            self._cell(band, offset)
            for band in (lower_band, lower_band + 1)
            for offset in (-0.5, 0.5)
        )
        return array_distinct(array(*corner_cells))

    @property
    def _reach(self) -> float:
        """The search radius in radians, with a margin for rounding errors at cell boundaries."""
        return self.metres * 1.001 / EARTH_RADIUS_METRES

    @property
    def _band_degrees(self) -> float:
        return math.degrees(2 * self._reach)

    def _cell(self, band: Column, column_offset: float) -> Column:
        max_abs_latitude = least(
            (F.abs(band + 0.5) + 1) * self._band_degrees, lit(90.0)
        )
        half_chord = math.sin(self._reach / 2) / cos(radians(max_abs_latitude))
        num_columns = floor(math.pi / 2 / asin(least(half_chord, lit(1.0))))
        column_index = floor(
            (col("longitude") + 180) / 360 * num_columns + column_offset
        )
        return shiftleft(band, 32) + pmod(column_index, num_columns)
