"""Standard reports on the warehouse layers.

Rankings break all ties, so they are deterministic, and run as a per-task top-k rather than as a
global sort.
"""

from collections.abc import Mapping
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock
from docktide.operators.fact import (
    BIKES,
    DOCKS,
    period_start_date,
    filter_last_days,
    filter_last_minutes,
    places,
)
from docktide.operators.hourly import hour_number, with_hour_timestamp
from docktide.operators.joins import join_current
from docktide.operators.summary import RELIABLE_SCORE, round_for_comparison

WEEK_DAYS = 7


def raw_counts_by_day(raw_status: DataFrame) -> DataFrame:
    """Count rows and distinct stations per ingestion date, latest date first."""
    daily_counts = raw_status.groupBy(
        clock.epoch_to_date("ingestion_timestamp").alias("date")
    ).agg(
        F.count("*").alias("nb_lignes"),
        F.count_distinct("station_id").alias("nb_stations_distinctes"),
    )
    return daily_counts.orderBy(F.desc("date"))


def last_update(raw_status: DataFrame) -> DataFrame:
    """Return each station's latest ingestion time, as an epoch and as a timestamp."""
    latest_epoch = F.max("ingestion_timestamp")
    return raw_status.groupBy("station_id").agg(
        latest_epoch.alias("derniere_mise_a_jour"),
        clock.epoch_to_timestamp(latest_epoch).alias("derniere_mise_a_jour_readable"),
    )


def latest_readings(raw_status: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently ingested raw rows.

    The cutoff is computed first from the timestamp column alone, so that the scan of full rows can
    skip older row groups.
    """
    ingested_at = F.col("ingestion_timestamp")
    cutoff = (
        raw_status.select(ingested_at)
        .orderBy(ingested_at.desc())
        .limit(limit)
        .agg(F.min(ingested_at))
    )
    tiebreakers = [name for name in schemas.RAW_STATUS if name != "ingestion_timestamp"]
    return (
        raw_status.filter(ingested_at >= cutoff.scalar())
        .orderBy(ingested_at.desc(), *tiebreakers)
        .limit(limit)
    )


def recent_activity(
    raw_status: DataFrame, as_of: datetime, minutes: int = 60
) -> DataFrame:
    """Count the readings and distinct stations ingested in the last `minutes`, as a single row."""
    return filter_last_minutes(raw_status, "ingestion_timestamp", as_of, minutes).agg(
        F.count("*").alias("nb_mesures"),
        F.count_distinct("station_id").alias("nb_stations"),
    )


def layer_counts(
    layers: Mapping[str, DataFrame], *extra_metrics: DataFrame
) -> DataFrame:
    """Combine each layer's row count and the single-row `extra_metrics` into one row."""
    metric_dfs = [
        *(df.agg(F.count("*").alias(name)) for name, df in layers.items()),
        *extra_metrics,
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, distinct stations and, for rollups, underlying readings."""

    def compute_size(name: str, df: DataFrame) -> DataFrame:
        is_rollup = "nb_measurements" in df.columns
        readings = F.zeroifnull(F.sum("nb_measurements")) if is_rollup else F.lit(None)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct("station_id").alias("stations"),
            readings.cast("bigint").alias("readings"),
        )

    return reduce(
        DataFrame.unionByName, (compute_size(name, df) for name, df in tables.items())
    )


def readings_per_hour(fact: DataFrame) -> DataFrame:
    """Count readings across all stations per hourly bucket."""
    return with_hour_timestamp(
        fact.groupBy(hour_number()).agg(F.count("*").alias("readings"))
    )


def bikes_per_hour(fact: DataFrame) -> DataFrame:
    """Compute the mean available bikes across all readings per hourly bucket."""
    return with_hour_timestamp(
        fact.groupBy(hour_number()).agg(F.avg(BIKES).alias("avg_bikes"))
    )


def occupancy_by_hour(
    fact: DataFrame, as_of: datetime, days: int = WEEK_DAYS
) -> DataFrame:
    """Compute the mean occupancy percentage per hour of day, weighting readings equally."""
    occupancy_pct = F.bround(round_for_comparison(F.avg("occupancy_rate") * 100), 1)
    return (
        filter_last_days(fact, as_of, days)
        .groupBy("hour")
        .agg(
            occupancy_pct.alias("taux_occupation_moyen_pct"),
            F.count("*").alias("nb_mesures"),
        )
        .orderBy("hour")
    )


def usage_pattern(
    hourly: DataFrame, as_of: datetime, days: int = WEEK_DAYS
) -> DataFrame:
    """Compute mean bikes and occupancy per hour of day, weighting station-hours equally."""
    return (
        hourly.filter(F.col("date") >= period_start_date(as_of, days))
        .groupBy("hour")
        .agg(
            F.avg("avg_bikes_available").alias("avg_bikes"),
            (F.avg("avg_occupancy_rate") * 100).alias("taux_occupation_pct"),
        )
        .orderBy("hour")
    )


def current_availability(
    fact: DataFrame,
    stations: DataFrame,
    as_of: datetime,
    minutes: int = 5,
    limit: int = 20,
) -> DataFrame:
    """Return known stations' latest readings in the last `minutes`, with occupancy in percent."""
    latest = (
        _recent_readings_with_names(fact, stations, as_of, minutes)
        .orderBy(F.desc("measurement_time"), "station_id", BIKES, DOCKS)
        .limit(limit)
    )
    # Divide last so that .5 values stay exact; `rint` then rounds half to even.
    capacity = places()
    per_mille = F.when(
        capacity > 0, F.rint(F.col(BIKES) * 1000.0 / capacity).cast("long")
    ).otherwise(0)
    return latest.withColumn("taux_occupation_pct", per_mille / 10)


def empty_stations(
    fact: DataFrame, stations: DataFrame, as_of: datetime, minutes: int = 10
) -> DataFrame:
    """Return all recent readings in which a known station had no bikes."""
    return _recent_readings_with_names(
        fact.filter(F.col(BIKES) == 0), stations, as_of, minutes
    )


def _recent_readings_with_names(
    fact: DataFrame, stations: DataFrame, as_of: datetime, minutes: int
) -> DataFrame:
    recent = filter_last_minutes(fact, "last_reported", as_of, minutes)
    enriched = join_current(recent, stations.select("station_id", "name"), "inner")
    return enriched.select("station_id", "name", "measurement_time", BIKES, DOCKS)


def most_saturated(daily: DataFrame, day: date, limit: int = 10) -> DataFrame:
    """Return the stations that were full the longest on the given date."""
    return (
        daily.filter(F.col("date") == day)
        .select("station_id", "avg_occupancy_rate", "hours_full", "hours_critical")
        .orderBy(F.desc("hours_full"), "station_id")
        .limit(limit)
    )


def most_popular(summary: DataFrame, limit: int = 10) -> DataFrame:
    """Return the hotspot stations with the highest mean occupancy."""
    return (
        summary.filter(F.col("is_hotspot") == 1)
        .orderBy(
            round_for_comparison("avg_occupancy_rate_alltime").desc(), "station_id"
        )
        .limit(limit)
        .select(
            "station_id",
            "station_name",
            "popularity_score",
            "avg_bikes_weekday",
            "avg_bikes_weekend",
        )
    )


def least_reliable(
    scored_summary: DataFrame, threshold: float = RELIABLE_SCORE, limit: int = 10
) -> DataFrame:
    """Return the stations with the lowest reliability scores below `threshold`."""
    return (
        scored_summary.filter(F.col("reliability_score") < threshold)
        .select(
            "station_id",
            "station_name",
            "days_empty_last_month",
            "days_full_last_month",
            (F.col("avg_operational_rate") * 100).alias("taux_operational_pct"),
            "reliability_score",
        )
        .orderBy("reliability_score", "station_id")
        .limit(limit)
    )
