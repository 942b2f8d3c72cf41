"""Iterative and ML analyses: problem areas, trip flows, clustering and next-hour forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from docktide.functions import clock
from docktide.operators import areas, forecasts, profiles, summary, trips
from docktide.operators.fact import filter_last_days
from docktide.plans import inputs
from docktide.plans.inputs import AS_OF


def problem_station_areas(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group unreliable stations into connected components, linking those in walking distance."""
    recent_fact = filter_last_days(
        inputs.fact(spark, data_dir), as_of, summary.PERIOD_DAYS
    )
    positions = inputs.stations(spark, data_dir, "lat", "lon")
    return areas.find_problem_areas(summary.station_totals(recent_fact), positions)


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bike flows between stations, fitted to the observed departures and arrivals."""
    positions = inputs.stations(spark, data_dir, "lat", "lon")
    return trips.origin_destination_flows(inputs.raw_status(spark, data_dir), positions)


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by daily usage profile."""
    return profiles.profile_clusters(inputs.fact(spark, data_dir))


def occupancy_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast hourly occupancy per station for the `as_of` date, training on earlier days."""
    return forecasts.occupancy_forecast(
        inputs.fact(spark, data_dir), clock.to_utc_date(as_of)
    )


def stockout_risk(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict hourly stockout risk per station for the `as_of` date, training on earlier days."""
    return forecasts.stockout_risk(
        inputs.fact(spark, data_dir), clock.to_utc_date(as_of)
    )
