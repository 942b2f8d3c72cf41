"""Estimate origin-destination flows by matching departures with the nearest arrivals.

The feeds only give departure and arrival counts per station. These are matched within small grid
cells first, then the remainder within larger cells, and finally within the whole town.

Within a cell, each station's departures and arrivals are assigned intervals on a shared axis. An
overlap between a departure interval and an arrival interval is a flow, so there are at most two
flows per station and level, however dense the cell. Intervals are ordered as in Gonzalez and Sahni,
"Open Shop Scheduling to Minimize Finish Time" (1976), which matches as many bikes as possible
without matching a station to itself.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import geometry
from docktide.operators.components import connected_components
from docktide.operators.joins import join_current, skew_aware_join
from docktide.operators.movements import hourly_movements, movement_aggregates
from docktide.session import materialize

CELL_METRES = (1_500.0, 4_500.0)
# Stations closer than this are clustered, transitively, into the same town.
TOWN_GAP_METRES = 10_000.0

_TRIP_END_BY_MOVEMENT = {"departures": "origin", "arrivals": "destination"}
_NUM_BUCKETS = 1_024


def origin_destination_flows(
    fact: DataFrame,
    stations: DataFrame,
    cell_metres: Sequence[float] = CELL_METRES,
    town_gap: float = TOWN_GAP_METRES,
) -> DataFrame:
    """Estimate `bikes` per `origin_id` and `destination_id`, with their distance in `metres`.

    Each station's flows sum exactly to its observed departures and arrivals. An origin or
    destination is null only when the station has no known position, or when the bikes cannot be
    matched to any other station in the town, such as those removed for repair.
    """
    totals = hourly_movements(fact).groupBy("station_id").agg(*movement_aggregates())
    locations = stations.filter(geometry.has_valid_coordinates()).select(
        "station_id", geometry.to_cartesian().alias("point")
    )
    observed = materialize(join_current(totals, _with_towns(locations, town_gap)))
    remaining = observed.filter(F.col("town").isNotNull())

    rides_by_level = []
    for cell in (
        *(geometry.to_grid_cell("point", size) for size in cell_metres),
        F.lit(0),
    ):
        intervals = _with_interval_offsets(
            remaining.withColumn("cell", F.struct("town", cell))
        )
        rides_by_level.append(materialize(_match_overlapping_intervals(intervals)))
        remaining = materialize(_subtract_matched_rides(remaining, rides_by_level[-1]))
    rides = materialize(
        _reroute_via_stopovers(reduce(DataFrame.unionByName, rides_by_level), remaining)
    )

    flows = rides.select(
        *(
            F.col(f"{endpoint}.station_id").alias(f"{endpoint}_id")
            for endpoint in _TRIP_END_BY_MOVEMENT.values()
        ),
        geometry.distance("origin.point", "destination.point").alias("metres"),
        "bikes",
    )
    for count_col, endpoint in _TRIP_END_BY_MOVEMENT.items():
        unmatched = _subtract_matched_rides(observed, rides).selectExpr(
            f"station_id AS {endpoint}_id", f"{count_col} AS bikes"
        )
        flows = flows.unionByName(unmatched, allowMissingColumns=True)
    return flows.filter(F.col("bikes") > 0)


def _with_towns(locations: DataFrame, town_gap: float) -> DataFrame:
    """Add `town`, the connected component of occupied grid cells of width `town_gap`."""
    locations = materialize(
        locations.withColumn("node", geometry.to_grid_cell("point", town_gap))
    )
    cells = locations.select(F.col("node").alias("one")).distinct()
    neighbours = cells.withColumn(
        "other", F.explode(geometry.neighbouring_cells("one"))
    )
    towns = connected_components(neighbours.join(cells.toDF("other"), "other", "semi"))
    town = F.coalesce("component", "node").alias("town")
    return skew_aware_join(locations, towns, ["node"]).select(
        "station_id", "point", town
    )


def _with_interval_offsets(stations: DataFrame) -> DataFrame:
    """Add the `departures_begin` and `arrivals_begin` offsets on each cell's axis of `length`.

    The pivot is the station with the greatest `min(departures, arrivals)`. Its arrivals come first
    on the axis and its departures last. In between, stations with a net inflow are left-aligned and
    those with a net outflow are right-aligned.
    """
    departures = F.col("departures")
    arrivals = F.col("arrivals")
    pivot = F.col("pivot")
    cell_stats = stations.groupBy("cell").agg(
        F.max(
            F.struct(
                F.least(*_TRIP_END_BY_MOVEMENT), "station_id", *_TRIP_END_BY_MOVEMENT
            )
        ).alias("pivot"),
        F.greatest(
            F.sum(departures), F.sum(arrivals), F.max(departures + arrivals)
        ).alias("length"),
        F.count("*").alias("stations"),
    )
    side = F.when(F.col("station_id") == pivot["station_id"], "pivot")
    side = side.when(departures <= arrivals, "left").otherwise("right")
    classified = skew_aware_join(stations, cell_stats, ["cell"]).withColumn(
        "side", side
    )
    running_totals = _with_running_totals(
        classified, ["cell", "side"], ["station_id"], list(_TRIP_END_BY_MOVEMENT)
    )

    length = F.col("length")
    is_left = F.col("side") == "left"
    is_right = F.col("side") == "right"
    cum_departures = F.col("departures_so_far")
    cum_arrivals = F.col("arrivals_so_far")
    pivot_offset = length - pivot["departures"]
    offsets = {
        "departures_begin": F.when(is_left, cum_departures - departures)
        .when(is_right, pivot_offset - cum_departures)
        .otherwise(pivot_offset),
        "arrivals_begin": F.when(is_left, pivot["arrivals"] + cum_arrivals - arrivals)
        .when(is_right, length - cum_arrivals)
        .otherwise(0),
    }
    return materialize(running_totals.withColumns(offsets).drop("pivot"))


def _with_running_totals(
    df: DataFrame, group_cols: list[str], id_cols: list[str], count_cols: list[str]
) -> DataFrame:
    """Add `*_so_far` running totals per group, computed within hash buckets, then across them."""
    keys = [*group_cols, "band"]
    bucketed = df.withColumn("band", F.pmod(F.xxhash64(*id_cols), F.lit(_NUM_BUCKETS)))
    bucket_totals = bucketed.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in count_cols)
    )
    group_window = Window.partitionBy(*group_cols).orderBy("band")
    offsets = (
        (F.sum(c).over(group_window) - F.col(c)).alias(f"{c}_so_far")
        for c in count_cols
    )
    bucket_window = Window.partitionBy(*keys).orderBy(*id_cols)
    return bucketed.join(bucket_totals.select(*keys, *offsets), keys).withColumns(
        {
            f"{c}_so_far": F.col(f"{c}_so_far") + F.sum(c).over(bucket_window)
            for c in count_cols
        }
    )


def _match_overlapping_intervals(intervals: DataFrame) -> DataFrame:
    """Range join departure and arrival intervals, using n equal bins for a cell of n stations."""

    def bin_index(position: Column) -> Column:
        return F.floor(position / F.col("length") * F.col("stations"))

    def explode_to_bins(count_col: str, endpoint: str) -> DataFrame:
        first = F.col(f"{count_col}_begin")
        last = first + F.col(count_col) - 1
        station = F.struct("station_id", "point").alias(endpoint)
        bounds = first.alias(f"{endpoint}_first"), last.alias(f"{endpoint}_last")
        bins = F.posexplode(F.sequence(bin_index(first), bin_index(last))).alias(
            f"{endpoint}_steps", "step"
        )
        return intervals.filter(F.col(count_col) > 0).select(
            "cell", station, *bounds, bins
        )

    origins, destinations = (
        explode_to_bins(count_col, endpoint)
        for count_col, endpoint in _TRIP_END_BY_MOVEMENT.items()
    )
    overlap_end = F.least("origin_last", "destination_last")
    bikes = overlap_end - F.greatest("origin_first", "destination_first") + 1
    # Deduplicate pairs that share several bins by keeping only the first shared bin.
    is_first_bin = F.least("origin_steps", "destination_steps") == 0
    pairs = origins.join(destinations, ["cell", "step"]).filter(
        is_first_bin & (bikes > 0)
    )
    return pairs.select("cell.town", "origin", "destination", bikes.alias("bikes"))


def _reroute_via_stopovers(rides: DataFrame, remaining: DataFrame) -> DataFrame:
    """Reroute rides via any station with both unmatched departures and unmatched arrivals.

    A town has at most one such station. Its candidate partners are already matched to each other,
    so some of their rides are split into two legs that meet at this station.
    """
    stopovers = remaining.filter(F.least(*_TRIP_END_BY_MOVEMENT) > 0).select(
        "town",
        F.struct("station_id", "point").alias("stop"),
        F.least(*_TRIP_END_BY_MOVEMENT).alias("wanted"),
    )
    origin = F.col("origin")
    destination = F.col("destination")
    stop = F.col("stop")
    eligible_bikes = F.when(
        (origin != stop) & (destination != stop), F.col("bikes")
    ).otherwise(0)
    rides = rides.join(stopovers, "town", "left").withColumn("passing", eligible_bikes)
    rides = _with_running_totals(
        rides, ["town"], ["origin", "destination"], ["passing"]
    )
    rerouted = F.expr("least(passing, greatest(wanted - passing_so_far + passing, 0))")

    def build_leg(start: Column, end: Column, bikes: Column) -> Column:
        return F.struct(
            start.alias("origin"), end.alias("destination"), bikes.alias("bikes")
        )

    direct = build_leg(origin, destination, F.col("bikes") - rerouted)
    legs = rides.select(
        F.inline(
            F.array(
                direct,
                build_leg(origin, stop, rerouted),
                build_leg(stop, destination, rerouted),
            )
        )
    )
    return (
        legs.filter("bikes > 0")
        .groupBy("origin", "destination")
        .agg(F.sum("bikes").alias("bikes"))
    )


def _subtract_matched_rides(stations: DataFrame, rides: DataFrame) -> DataFrame:
    """Subtract `rides` from the station counts and return the stations with unmatched bikes."""
    for count_col, endpoint in _TRIP_END_BY_MOVEMENT.items():
        deductions = rides.selectExpr(
            f"{endpoint}.station_id", f"-bikes AS {count_col}"
        )
        stations = stations.unionByName(deductions, allowMissingColumns=True)
    location_aggs = (F.max(name).alias(name) for name in ("point", "town"))
    remaining = stations.groupBy("station_id").agg(
        *movement_aggregates(), *location_aggs
    )
    return remaining.filter("departures > 0 OR arrivals > 0")
