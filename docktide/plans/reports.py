"""Operational reports on readings and stations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docktide.functions import clock
from docktide.jobs.rebuild import register_raw_status_views
from docktide.operators import dimension, joins, reports, summary
from docktide.operators.daily import daily_stats
from docktide.operators.fact import BIKES, DOCKS, filter_last_days, filter_by_date
from docktide.operators.hourly import hourly_stats
from docktide.operators.zones import assign_zones
from docktide.plans import inputs
from docktide.plans.inputs import AS_OF

_READING = ("station_id", "measurement_time", "ingestion_timestamp", BIKES, DOCKS)


def raw_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of raw row and distinct station counts per ingestion date."""
    register_raw_status_views(inputs.raw_status(spark, data_dir))
    return spark.table("v_raw_status_count_by_day")


def station_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SQL view of each station's latest ingestion time."""
    register_raw_status_views(inputs.raw_status(spark, data_dir))
    return spark.table("v_raw_status_latest")


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently ingested raw rows."""
    return reports.latest_readings(inputs.raw_status(spark, data_dir))


def raw_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return up to `rows` raw status rows, in no particular order."""
    return inputs.raw_status(spark, data_dir).limit(rows)


def readings_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings across all stations per hourly window."""
    return reports.readings_per_hour(inputs.raw_status(spark, data_dir))


def bikes_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean available bikes across all readings per hourly window."""
    return reports.bikes_per_hour(inputs.raw_status(spark, data_dir))


def occupancy_by_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute mean occupancy by hour of day over the last week."""
    return reports.occupancy_by_hour(inputs.fact(spark, data_dir), as_of)


def usage_pattern_by_hour(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute usage by hour of day over the last week, weighting each station-hour equally."""
    last_week_fact = filter_last_days(
        inputs.fact(spark, data_dir), as_of, reports.WEEK_DAYS
    )
    return reports.usage_pattern(hourly_stats(last_week_fact, as_of), as_of)


def current_availability(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest 20 readings in the last five minutes, with station name and occupancy."""
    return reports.current_availability(
        *_load_fact_and_station_names(spark, data_dir), as_of
    )


def empty_stations_now(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all readings in the last ten minutes with no bikes available."""
    return reports.empty_stations(*_load_fact_and_station_names(spark, data_dir), as_of)


def most_saturated_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten stations that were full the longest on the `as_of` date."""
    today = clock.to_utc_date(as_of)
    daily = daily_stats(filter_by_date(inputs.fact(spark, data_dir), today), as_of)
    return reports.most_saturated(daily, today)


def most_popular_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top ten hotspots by popularity score over the last 30 days."""
    return reports.most_popular(
        summary.station_summary(*_load_fact_and_station_names(spark, data_dir), as_of)
    )


def least_reliable_stations(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ten stations with the lowest reliability scores over the last 30 days."""
    return reports.least_reliable(
        summary.scored_summary(*_load_fact_and_station_names(spark, data_dir), as_of)
    )


def station_scores(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each station's reliability and data quality scores, and empty and full day counts."""
    return summary.station_scores(inputs.fact(spark, data_dir), as_of).select(
        "station_id",
        "reliability_score",
        "data_quality_score",
        "distinct_days_empty",
        "distinct_days_full",
    )


def best_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Each station's best hour of the day to take a bike and to return one."""
    return summary.best_hours(inputs.fact(spark, data_dir), as_of)


def latest_station_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name, position, capacity and payment flag for each station."""
    return dimension.get_latest_info(inputs.raw_info(spark, data_dir)).select(
        "station_id",
        "station_code",
        "name",
        "lat",
        "lon",
        "capacity",
        "has_creditcard",
        "ingestion_timestamp",
    )


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station a district and neighbourhood based on its current position."""
    positions = inputs.stations(spark, data_dir, "lat", "lon")
    return assign_zones(positions, inputs.zones(spark, data_dir), ["station_id"])


def readings_with_station_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its station's name, position and capacity using an as-of join."""
    attributes = ("name", "lat", "lon", "capacity")
    versions = dimension.station_changes(inputs.raw_info(spark, data_dir), attributes)
    readings = joins.join_as_of(inputs.fact(spark, data_dir), versions, attributes)
    return readings.select(*_READING, *attributes)


def capacity_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's occupancy and availability rates relative to declared capacity."""
    capacities = inputs.stations(spark, data_dir, "capacity")
    return joins.with_capacity_rates(inputs.fact(spark, data_dir), capacities).select(
        *_READING, "capacity", "capacity_occupancy_rate", "capacity_availability_rate"
    )


def _load_fact_and_station_names(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.fact(spark, data_dir), inputs.stations(spark, data_dir, "name")
