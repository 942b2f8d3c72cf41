"""Cluster stations into areas: connected components of stations within walking distance.

Enumerating all nearby station pairs would be quadratic in dense regions. Instead, space is divided
into grid cells small enough that all stations in a cell are within range of each other, and the
cells are the graph's nodes. Two cells are connected if any pair of their points is within range,
which their bounding boxes usually determine. Otherwise, small cells are compared point by point and
dense ones are subdivided until they are small or resolved, so the result is exact.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import geometry
from docktide.operators.components import connected_components
from docktide.operators.joins import skew_aware_join
from docktide.operators.summary import RELIABLE_SCORE
from docktide.session import materialize

WALKING_DISTANCE_METRES = 500.0

_MAX_DIRECT_COMPARISONS = 4_096
_PAIR_SIDES = ("one", "other")


def find_problem_areas(
    scores: DataFrame,
    stations: DataFrame,
    score_threshold: float = RELIABLE_SCORE,
    radius_metres: float = WALKING_DISTANCE_METRES,
) -> DataFrame:
    """Assign walking areas to the stations with a reliability score below `score_threshold`."""
    unreliable = scores.filter(F.col("reliability_score") < score_threshold)
    return assign_walking_areas(
        stations.join(unreliable, "station_id", "left_semi"), radius_metres
    )


def assign_walking_areas(
    stations: DataFrame, radius_metres: float = WALKING_DISTANCE_METRES
) -> DataFrame:
    """Return `area_id` (the area's lowest id) and `area_size` per station with valid coordinates."""
    radius = geometry.chord_length(radius_metres)
    cell_size = 0.99 * radius / math.sqrt(3)
    point = geometry.to_cartesian().alias("point")
    station_points = materialize(
        stations.filter(geometry.has_valid_coordinates()).select("station_id", point)
    )
    components = connected_components(
        _find_cell_edges(station_points.select("point").distinct(), cell_size, radius)
    )
    nodes = station_points.withColumn("node", geometry.to_grid_cell("point", cell_size))
    area = F.coalesce("component", "node").alias("area")
    members = materialize(
        skew_aware_join(nodes, components, ["node"]).select("station_id", area)
    )
    areas = members.groupBy("area").agg(
        F.min("station_id").alias("area_id"), F.count("*").alias("area_size")
    )
    return skew_aware_join(members, areas, ["area"], "inner").drop("area")


def _find_cell_edges(
    points: DataFrame, base_cell_size: float, radius: float
) -> DataFrame:
    """Return the cell pairs (`one`, `other`) that have points within `radius` of each other."""
    point_pair_dfs = []
    cell_size = base_cell_size
    pairs = _pair_neighbouring_boxes(_build_bounding_boxes(points, cell_size))
    while True:
        pairs = materialize(pairs.filter(_min_box_distance() <= radius))
        samples_in_range = geometry.distance("one.sample", "other.sample") <= radius
        is_small = (
            F.col("one.size").cast("double") * F.col("other.size")
            <= _MAX_DIRECT_COMPARISONS
        )
        point_pair_dfs += [
            pairs.filter(samples_in_range).select(
                *(F.col(f"{side}.sample").alias(side) for side in _PAIR_SIDES)
            ),
            _find_close_point_pairs(
                pairs.filter(~samples_in_range & is_small), points, cell_size, radius
            ),
        ]
        dense_pairs = pairs.filter(~samples_in_range & ~is_small)
        if dense_pairs.isEmpty():
            break
        cell_size /= 2
        pairs = _subdivide_box_pairs(
            dense_pairs, _build_bounding_boxes(points, cell_size)
        )
    point_pairs = reduce(DataFrame.unionByName, point_pair_dfs)
    return point_pairs.select(
        *(
            geometry.to_grid_cell(side, base_cell_size).alias(side)
            for side in _PAIR_SIDES
        )
    )


def _build_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return one `box` per non-empty cell, with its point count, bounds and a sample point."""
    coordinates = [F.col("point")[axis] for axis in geometry.AXES]
    cells = points.groupBy(geometry.to_grid_cell("point", cell_size).alias("cell")).agg(
        F.count("*").alias("size"),
        F.min("point").alias("sample"),
        geometry.vector(map(F.min, coordinates)).alias("low"),
        geometry.vector(map(F.max, coordinates)).alias("high"),
    )
    return cells.select(
        F.struct("*").alias("box"), geometry.to_grid_cell("cell", 2).alias("parent")
    )


def _pair_neighbouring_boxes(boxes: DataFrame) -> DataFrame:
    """Pair boxes in the same or adjacent 2x2x2 parent cells. All other pairs are out of range."""
    neighbours = F.explode(geometry.neighbouring_cells("parent")).alias("parent")
    pairs = boxes.select(F.col("box").alias("one"), neighbours).join(
        boxes.withColumnRenamed("box", "other"), "parent"
    )
    return pairs.filter(F.col("one.cell") < F.col("other.cell")).select(*_PAIR_SIDES)


def _min_box_distance() -> Column:
    """Return the minimum distance between the two bounding boxes of a pair."""
    left, right = F.col("one"), F.col("other")
    return geometry.length(
        F.greatest(
            left.low[axis] - right.high[axis],
            right.low[axis] - left.high[axis],
            F.lit(0.0),
        )
        for axis in geometry.AXES
    )


def _find_close_point_pairs(
    pairs: DataFrame, points: DataFrame, cell_size: float, radius: float
) -> DataFrame:
    """Expand pairs of small boxes into point pairs and keep those within `radius`."""
    cell_points = points.select(
        geometry.to_grid_cell("point", cell_size).alias("parent"), "point"
    )
    return _expand_box_pairs(pairs, cell_points, "point").filter(
        geometry.distance(*_PAIR_SIDES) <= radius
    )


def _subdivide_box_pairs(pairs: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Split each box pair into at most 64 pairs of half-width boxes."""
    return _expand_box_pairs(pairs, child_boxes, "box")


def _expand_box_pairs(
    pairs: DataFrame, children: DataFrame, child_col: str
) -> DataFrame:
    """Replace both boxes of each pair with their children, joining each box's cell to `parent`."""
    for side in _PAIR_SIDES:
        parents = pairs.withColumn("parent", F.col(f"{side}.cell")).drop(side)
        pairs = parents.join(
            children.withColumnRenamed(child_col, side), "parent"
        ).select(*_PAIR_SIDES)
    return pairs
