"""Geospatial helpers based on 3D Cartesian coordinates.

A regular 3D grid has uniform cells, so distance searches need no special handling for the poles
or the antimeridian. Lengths are in metres.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName, as_column

EARTH_RADIUS = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for an unknown position."""
    lat, lon = as_column(lat), as_column(lon)
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def vector(coordinates: Iterable[Column]) -> Column:
    """Build a struct with fields `x`, `y` and `z`."""
    return F.struct(
        *(value.alias(axis) for axis, value in zip(AXES, coordinates, strict=True))
    )


def to_cartesian(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates, assuming a sphere."""
    lat, lon = F.radians(lat), F.radians(lon)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return vector(value * EARTH_RADIUS for value in unit_vector)


def chord_length(surface_distance: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS * math.sin(surface_distance / (2 * EARTH_RADIUS))


def length(coordinates: Iterable[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    x, y, z = coordinates
    return F.sqrt(x * x + y * y + z * z)


def distance(point_a: ColumnOrName, point_b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two points."""
    return length(as_column(point_a)[axis] - as_column(point_b)[axis] for axis in AXES)


def to_grid_cell(point: ColumnOrName, cell_size: float) -> Column:
    """Return the cell containing a point, in a cubic grid with edge length `cell_size`."""
    return vector(F.floor(as_column(point)[axis] / cell_size) for axis in AXES)


def neighbouring_cells(cell: ColumnOrName) -> Column:
    """Return an array of the cell and its 26 neighbours."""
    cell = as_column(cell)

    def get_neighbour(index: Column) -> Column:
        offsets = (F.floor(index / 3**axis_index) % 3 - 1 for axis_index in range(3))
        return vector(
            cell[axis] + offset for axis, offset in zip(AXES, offsets, strict=True)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(26)), get_neighbour)
