"""Plans that compute availability, demand and data quality indicators."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import audits, dimension, indicators, movements
from docktide.operators.zones import assign_zones
from docktide.plans import inputs, reports
from docktide.plans.inputs import AS_OF


def weekday_weekend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend availability by hour of day."""
    return indicators.weekday_weekend_profile(inputs.fact(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average available bikes and occupancy per month."""
    return indicators.seasonal_profile(inputs.fact(spark, data_dir))


def network_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentages of empty and full stations per five-minute window."""
    return indicators.network_availability(inputs.raw_status(spark, data_dir))


def shortage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the continuous periods during which a station was empty or full."""
    return indicators.shortage_episodes(inputs.raw_status(spark, data_dir))


def zone_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum available bikes and docks per zone and hour, using point-in-time station locations."""
    locations_df = dimension.station_changes(
        inputs.raw_info(spark, data_dir), ["lat", "lon"]
    )
    station_zones_df = assign_zones(
        locations_df, inputs.zones(spark, data_dir), ["station_id", "valid_from"]
    )
    return indicators.zone_hourly_availability(
        inputs.raw_status(spark, data_dir), station_zones_df
    )


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lower, median and upper occupancy quantiles over each station's full history."""
    return indicators.occupancy_quantiles(inputs.fact(spark, data_dir))


def station_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departures, arrivals and net flow per station and hour of day."""
    return movements.station_flows(inputs.raw_status(spark, data_dir))


def sources_and_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stations as source, sink or balanced by net flow during weekday rush hours."""
    names_df = inputs.stations(spark, data_dir, "name")
    return movements.sources_and_sinks(inputs.fact(spark, data_dir), names_df)


def local_rush_hours(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Paris"
) -> DataFrame:
    """Rank the hours of each day of the week by bike movements, in local time."""
    return movements.rush_hours(inputs.raw_status(spark, data_dir), zone)


def zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by total departures from their stations."""
    station_zones_df = reports.station_zones(spark, data_dir)
    return movements.zone_demand(inputs.raw_status(spark, data_dir), station_zones_df)


def fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily stock and departures of mechanical and electric bikes."""
    return movements.fleet_mix(inputs.fact(spark, data_dir))


def ingestion_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily statistics on the lag between event time and ingestion time."""
    return audits.ingestion_lag_by_day(inputs.raw_status(spark, data_dir))


def collection_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find ingestion gaps longer than ten minutes for each station."""
    return audits.collection_gaps(inputs.raw_status(spark, data_dir), as_of)


def station_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations present in only one feed and count inconsistent readings per station."""
    return audits.station_feed_audit(
        inputs.fact(spark, data_dir), inputs.raw_info(spark, data_dir)
    )


def approx_station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct station count per day and per trailing week."""
    return audits.station_coverage(inputs.raw_status(spark, data_dir))
