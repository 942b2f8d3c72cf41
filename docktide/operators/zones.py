"""Assign points to town districts with a spatial join on bounding boxes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZONE_COLUMNS = ("zone_id", "arrondissement", "quartier")

_BOUNDS = ("min_lat", "max_lat", "min_lon", "max_lon")
_CELL_KEYS = ["_level", "_row", "_column"]
# Out-of-range coordinates are clamped to the outermost cells. The finest cells are about 10 cm wide.
_GRID_LIMIT = 512.0
_FINEST_LEVEL = -20


def assign_zones(points: DataFrame, zones: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the `matching_zones` count and the columns of the lowest-id match, or nulls if none.

    `points` must have `lat` and `lon` and be unique on `keys`. Box bounds are `[min, max)`.

    This runs as an equi-join on grid cells. Each box is indexed at the finest level whose cells,
    `2 ** level` degrees wide, are at least its size, so it covers at most 2x2 cells. Each point
    probes its own cell at every level in use. Boxes with identical bounds are merged first.
    """
    boxes = (
        zones.filter(
            (F.col("min_lat") < F.col("max_lat"))
            & (F.col("min_lon") < F.col("max_lon"))
        )
        .groupBy(*_BOUNDS)
        .agg(
            F.count("*").alias("_copies"), F.min(F.struct(*ZONE_COLUMNS)).alias("_zone")
        )
        .withColumn("_level", _box_grid_level())
    )
    box_cells = boxes.withColumn(
        "_row", F.explode(F.sequence(_cell_index("min_lat"), _cell_index("max_lat")))
    ).withColumn(
        "_column", F.explode(F.sequence(_cell_index("min_lon"), _cell_index("max_lon")))
    )

    levels = zones.agg(F.sort_array(F.collect_set(_box_grid_level()))).scalar()
    point_cells = points.withColumn("_level", F.explode_outer(levels)).withColumns(
        {"_row": _cell_index("lat"), "_column": _cell_index("lon")}
    )
    join_conditions = [point_cells[name] == box_cells[name] for name in _CELL_KEYS]
    for axis in ("lat", "lon"):
        join_conditions += [
            F.col(f"min_{axis}") <= F.col(axis),
            F.col(axis) < F.col(f"max_{axis}"),
        ]

    matched = (
        point_cells.join(box_cells, join_conditions, "left")
        .groupBy(*keys)
        .agg(
            F.first(F.struct(*points.columns)).alias("_place"),
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("matching_zones"),
            F.min("_zone").alias("_zone"),
        )
    )
    return matched.select("_place.*", "matching_zones", "_zone.*")


def _clamp_to_grid(coord_col: str) -> Column:
    return F.least(F.greatest(coord_col, F.lit(-_GRID_LIMIT)), F.lit(_GRID_LIMIT))


def _box_grid_level() -> Column:
    extent = F.greatest(
        _clamp_to_grid("max_lat") - _clamp_to_grid("min_lat"),
        _clamp_to_grid("max_lon") - _clamp_to_grid("min_lon"),
    )
    return F.greatest(F.ceil(F.log2(extent)), F.lit(_FINEST_LEVEL))


def _cell_index(coord_col: str) -> Column:
    return F.floor(_clamp_to_grid(coord_col) / F.pow(2.0, "_level"))
