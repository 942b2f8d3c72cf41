"""Estimate bike movements from consecutive station readings.

The feeds have no trip data. Decreases in a station's count are treated as departures and increases
as arrivals, which misses movements that cancel out between polls and includes rebalancing by
service vans. Deltas reset daily, so the first reading of each day has a delta of zero.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName, clock
from docktide.operators.fact import BIKES
from docktide.operators.joins import skew_aware_join, with_station_name
from docktide.operators.poll_codes import PollCodec
from docktide.operators.ranking import descending_ranks
from docktide.operators.zones import ZONE_COLUMNS
from docktide.session import materialize

# The first and last hour of each rush period.
RUSH_HOURS = {"morning": (6, 11), "evening": (16, 21)}
BIKE_TYPES = {"mechanical": "num_bikes_mechanical", "electric": "num_bikes_electric"}

_STATION_HOUR = ("station_id", "date", "hour", "measured_in")


class CarriedAggregate(NamedTuple):
    """An extra aggregate computed with the deltas. It must be able to merge its partial results."""

    name: str
    aggregate: Callable[[ColumnOrName], Column]
    value: ColumnOrName


def changes(
    fact: DataFrame,
    count_cols: Sequence[str],
    timezone: str = "UTC",
    carry: Sequence[CarriedAggregate] = (),
) -> DataFrame:
    """Compute `readings` and each count's `_falls` and `_rises` per station, local date and hour.

    Readings are ordered by measurement time, ingestion time, bikes and then `count_cols`. They are
    pre-aggregated by `aggregate_reading_segments`, so only segment boundaries are shuffled and
    sorted together. A local hour that overlaps two UTC hours has a row for each.
    """
    codec = PollCodec(fact, (BIKES, *count_cols))
    packed = aggregate_reading_segments(fact, count_cols, timezone, carry).withColumn(
        "edges", codec.packed(F.col("edges"))
    )
    by_day = packed.repartition("station_id", "date")
    by_day = by_day.withColumn("edges", codec.unpacked(F.col("edges")))
    hourly = by_day.groupBy(*_STATION_HOUR).agg(
        F.sum("readings").alias("readings"),
        F.sort_array(F.flatten(F.collect_list("edges"))).alias("edges"),
        *(F.sum(f"{name}_inner").alias(f"{name}_rises") for name in count_cols),
        *(spec.aggregate(spec.name).alias(spec.name) for spec in carry),
    )
    boundaries = F.col("edges")
    summary_cols = {"opened_at": boundaries[0]["last_reported"]}
    for name in count_cols:
        summary_cols[f"{name}_opening"] = boundaries[0][name].cast("long")
        summary_cols[f"{name}_closing"] = F.element_at(boundaries, -1)[name].cast(
            "long"
        )
        summary_cols[f"{name}_rises"] = F.col(f"{name}_rises") + _sum_increases(
            boundaries[name]
        )

    day_window = Window.partitionBy("station_id", "date").orderBy("opened_at")
    delta_cols = {}
    for name in count_cols:
        opening = F.col(f"{name}_opening")
        closing = F.col(f"{name}_closing")
        previous_closing = F.coalesce(F.lag(closing).over(day_window), opening)
        increases = F.col(f"{name}_rises") + _positive_part(opening - previous_closing)
        delta_cols |= {
            f"{name}_rises": increases,
            f"{name}_falls": increases + previous_closing - closing,
        }
    return hourly.withColumns(summary_cols).drop("edges").withColumns(delta_cols)


def aggregate_reading_segments(
    fact: DataFrame,
    count_cols: Sequence[str],
    timezone: str = "UTC",
    carry: Sequence[CarriedAggregate] = (),
) -> DataFrame:
    """Aggregate readings into segments by station, hour and ingestion lag in hours (`waited`).

    Duplicates merge before the shuffle, and a reading that stays stale for months is spread across
    many tasks. `edges` holds the first and last poll of each measurement. No other segment has a
    reading between those two, so interior polls are reduced to the increases they add (`_inner`).
    """
    codec = PollCodec(fact, (BIKES, *count_cols))
    local_epoch = clock.to_local_epoch("last_reported", timezone)
    periods = {
        "date": clock.epoch_to_date(local_epoch),
        "hour": clock.hour_of_day(local_epoch),
        **codec.periods(),
    }
    grouped = fact.withColumns(periods).groupBy(*_STATION_HOUR, "waited")
    segments = grouped.agg(
        F.count("*").alias("readings"),
        # One element per distinct poll result in the segment.
        F.sort_array(codec.unpacked(codec.collected())).alias("polls"),
        *(spec.aggregate(spec.value).alias(spec.name) for spec in carry),
    )
    polls, boundaries = F.col("polls"), F.col("edges")

    def is_boundary(_: Column, index: Column) -> Column:
        previous_time, next_time = (
            F.get(polls, index + offset)["last_reported"] for offset in (-1, 1)
        )
        return F.coalesce(previous_time != next_time, F.lit(True))

    def sum_interior_increases(name: str) -> Column:
        increases = _sum_increases(polls[name]) - _sum_increases(boundaries[name])
        return F.when(F.size(boundaries) < F.size(polls), increases).otherwise(0)

    interior_cols = {
        f"{name}_inner": sum_interior_increases(name) for name in count_cols
    }
    return (
        segments.withColumn("edges", F.filter(polls, is_boundary))
        .withColumns(interior_cols)
        .drop("polls")
    )


def _sum_increases(values: Column) -> Column:
    values = values.cast("array<long>")
    deltas = F.zip_with(
        F.slice(values, 2, F.size(values)), values, lambda curr, prev: curr - prev
    )
    return F.aggregate(
        deltas, F.lit(0).cast("long"), lambda acc, delta: acc + _positive_part(delta)
    )


def _positive_part(delta: Column) -> Column:
    return F.greatest(delta, F.lit(0))


def hourly_movements(fact: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Compute `readings`, `departures` and `arrivals` per station, date and hour."""
    renames = {f"{BIKES}_falls": "departures", f"{BIKES}_rises": "arrivals"}
    hourly = changes(fact, [BIKES], timezone).withColumnsRenamed(renames)
    reading_count = F.sum("readings").alias("readings")
    return hourly.groupBy("station_id", "date", "hour").agg(
        reading_count, *movement_aggregates()
    )


def movement_aggregates() -> list[Column]:
    """Return aggregate expressions that sum `departures` and `arrivals`."""
    return [
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
    ]


def station_flows(fact: DataFrame) -> DataFrame:
    """Compute departures, arrivals and net flow per station and hour of day."""
    flows = (
        hourly_movements(fact).groupBy("station_id", "hour").agg(*movement_aggregates())
    )
    return flows.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def sources_and_sinks(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify stations as source, sink or balanced by net flow in each weekday rush period."""
    period = F.coalesce(
        *(
            F.when(F.col("hour").between(*hours), name)
            for name, hours in RUSH_HOURS.items()
        )
    )
    rush_flows = (
        hourly_movements(fact.filter(F.col("is_weekend") == 0))
        .withColumn("period", period)
        .filter(F.col("period").isNotNull())
        .groupBy("station_id", "period")
        .agg(
            F.count_distinct("date").alias("days"),
            F.sum(F.col("arrivals") - F.col("departures")).alias("net_flow"),
        )
    )
    net_flow = F.col("net_flow")
    return with_station_name(rush_flows, stations).select(
        "station_id",
        "period",
        "station_name",
        "days",
        "net_flow",
        (net_flow / F.col("days")).alias("net_flow_per_day"),
        F.when(net_flow < 0, "source")
        .when(net_flow > 0, "sink")
        .otherwise("balanced")
        .alias("flow_role"),
    )


def rush_hours(fact: DataFrame, timezone: str) -> DataFrame:
    """Rank the local hours of each day of the week by total movements across all stations."""
    hourly = (
        hourly_movements(fact, timezone)
        .groupBy(clock.day_of_week("date").alias("day_of_week"), "hour")
        .agg(F.sum("readings").alias("readings"), *movement_aggregates())
    )
    rank_window = Window.partitionBy("day_of_week").orderBy(
        (F.col("departures") + F.col("arrivals")).desc(), "hour"
    )
    return hourly.withColumn("rush_rank", F.row_number().over(rank_window))


def zone_demand(fact: DataFrame, zoned_stations: DataFrame) -> DataFrame:
    """Rank zones by total departures from their stations; ties share a rank."""
    station_zones = zoned_stations.filter(F.col("zone_id").isNotNull()).select(
        "station_id", *ZONE_COLUMNS
    )
    station_totals = (
        hourly_movements(fact).groupBy("station_id").agg(*movement_aggregates())
    )
    demand = materialize(
        station_totals.join(station_zones, "station_id")
        .groupBy(*ZONE_COLUMNS)
        .agg(F.count("*").alias("stations"), *movement_aggregates())
    )
    ranks = descending_ranks(demand, "departures", "demand_rank")
    return skew_aware_join(demand, ranks, ["departures"], "inner").select(
        *demand.columns, "demand_rank"
    )


def fleet_mix(fact: DataFrame) -> DataFrame:
    """Compute stock, departures, their shares and departures per bike for each day and bike type.

    Stock is the sum of each station's mean count for the day.
    """
    count_cols = list(BIKE_TYPES.values())
    station_days = (
        changes(
            fact,
            count_cols,
            carry=[
                CarriedAggregate(f"{name}_total", F.sum, name) for name in count_cols
            ],
        )
        .groupBy("station_id", "date")
        .agg(
            *(
                (F.sum(f"{name}_total") / F.sum("readings")).alias(name)
                for name in count_cols
            ),
            *(F.sum(f"{name}_falls").alias(f"{name}_falls") for name in count_cols),
        )
    )
    sum_cols = [*count_cols, *(f"{name}_falls" for name in count_cols)]
    daily = station_days.groupBy("date").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    total_stock = sum(F.col(name) for name in count_cols)
    total_departures = sum(F.col(f"{name}_falls") for name in count_cols)

    def build_metrics(bike_type: str, stock: Column, departures: Column) -> Column:
        return F.struct(
            F.lit(bike_type).alias("bike_type"),
            stock.alias("stock"),
            departures.alias("departures"),
            F.try_divide(stock, total_stock).alias("stock_share"),
            F.try_divide(departures, total_departures).alias("departure_share"),
            F.try_divide(departures, stock).alias("turnover"),
        )

    type_metrics = [
        build_metrics(bike_type, F.col(name), F.col(f"{name}_falls"))
        for bike_type, name in BIKE_TYPES.items()
    ]
    return daily.select("date", F.inline(F.array(*type_metrics)))
