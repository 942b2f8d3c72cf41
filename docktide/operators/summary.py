"""Per-station summaries over a trailing period: averages, popularity, scores and best hours."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import ColumnOrName, clock, flag
from docktide.operators.daily import MINUTES_PER_DAY
from docktide.operators.fact import BIKES, DOCKS, period_start_date, filter_last_days
from docktide.operators.joins import with_station_name

PERIOD_DAYS = 30
HOTSPOT_OCCUPANCY = 0.7
RELIABLE_SCORE = 70

# Default values in the basic summary for the columns that only the scored summary computes.
PLACEHOLDERS = {
    "best_hour_to_take_bike": 0,
    "best_hour_to_return_bike": 0,
    "reliability_score": 100.0,
    "data_quality_score": 100.0,
}


def round_for_comparison(mean: ColumnOrName) -> Column:
    """Round a mean to nine decimals so that summation order cannot affect comparisons."""
    return F.round(mean, 9)


def station_totals(fact: DataFrame) -> DataFrame:
    """Aggregate all given readings by station and day, then roll them up into station metrics."""
    is_available = (F.col("is_operational") == 1) & (
        F.col("is_empty") + F.col("is_full") == 0
    )
    daily_totals = fact.groupBy("station_id", "measurement_date").agg(
        F.count("*").alias("readings"),
        F.sum(BIKES).alias("bikes"),
        F.sum("occupancy_rate").alias("occupancy"),
        F.sum("is_empty").alias("empty"),
        F.sum("is_full").alias("full"),
        F.sum("is_operational").alias("operational"),
        F.count_if(is_available).alias("serving"),
    )
    reliability = F.sum("serving") * 100 / F.sum("readings")
    return _aggregate_daily_totals(daily_totals, reliability.alias("reliability_score"))


def _aggregate_daily_totals(daily_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    def mean_bikes(weekend: int) -> Column:
        day_filter = clock.is_weekend("measurement_date") == weekend
        return F.sum(F.when(day_filter, F.col("bikes"))) / F.sum(
            F.when(day_filter, F.col("readings"))
        )

    readings = F.sum("readings")
    occupancy = F.sum("occupancy") / readings
    return daily_totals.groupBy("station_id").agg(
        (F.sum("bikes") / readings).alias("avg_bikes_available_alltime"),
        occupancy.alias("avg_occupancy_rate_alltime"),
        mean_bikes(weekend=0).alias("avg_bikes_weekday"),
        mean_bikes(weekend=1).alias("avg_bikes_weekend"),
        (occupancy * 100).alias("popularity_score"),
        flag(round_for_comparison(occupancy) > HOTSPOT_OCCUPANCY).alias("is_hotspot"),
        F.sum("empty").alias("days_empty_last_month"),
        F.sum("full").alias("days_full_last_month"),
        F.count_if(F.col("empty") > 0).alias("distinct_days_empty"),
        F.count_if(F.col("full") > 0).alias("distinct_days_full"),
        (F.sum("operational") / readings).alias("avg_operational_rate"),
        F.min("measurement_date").alias("first_seen"),
        F.max("measurement_date").alias("last_seen"),
        F.count("*").alias("nb_days_active"),
        *extra_aggs,
    )


def station_summary(
    fact: DataFrame, stations: DataFrame, as_of: datetime, days: int = PERIOD_DAYS
) -> DataFrame:
    """Build the summary refreshed on every scheduled run, with `PLACEHOLDERS` for costly columns.

    Despite their names, `*_alltime` and `first_seen` cover only the period, and `days_*_last_month`
    count readings. See `station_scores` for actual day counts.
    """
    totals = station_totals(filter_last_days(fact, as_of, days))
    return _finalize_summary(_with_placeholders(totals), stations, as_of)


def station_summary_from_hourly(
    hourly: DataFrame, stations: DataFrame, as_of: datetime, days: int = PERIOD_DAYS
) -> DataFrame:
    """Build the same result as `station_summary` from the much smaller hourly table."""
    readings = F.col("nb_measurements")
    daily_totals = (
        hourly.filter(F.col("date") >= period_start_date(as_of, days))
        .groupBy("station_id", F.col("date").alias("measurement_date"))
        .agg(
            F.sum(readings).alias("readings"),
            F.sum(F.rint(F.col("avg_bikes_available") * readings)).alias("bikes"),
            F.sum(F.col("avg_occupancy_rate") * readings).alias("occupancy"),
            *(
                F.sum(f"minutes_{state}").alias(state)
                for state in ("empty", "full", "operational")
            ),
        )
    )
    return _finalize_summary(
        _with_placeholders(_aggregate_daily_totals(daily_totals)), stations, as_of
    )


def _with_placeholders(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {name: F.lit(value) for name, value in PLACEHOLDERS.items()}
    )


def scored_summary(
    fact: DataFrame, stations: DataFrame, as_of: datetime, days: int = PERIOD_DAYS
) -> DataFrame:
    """Build the summary with computed scores and best hours instead of placeholders."""
    station_best_hours = best_hours(fact, as_of, days)
    scored = station_scores(fact, as_of, days).join(
        station_best_hours, "station_id", "left"
    )
    return _finalize_summary(scored, stations, as_of)


def _finalize_summary(
    totals: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    enriched = with_station_name(totals, stations).withColumn(
        "updated_at", clock.timestamp_literal(as_of)
    )
    return enriched.selectExpr(*schemas.SUMMARY)


def station_scores(
    fact: DataFrame, as_of: datetime, days: int = PERIOD_DAYS, sample_minutes: int = 1
) -> DataFrame:
    """Return the period's `station_totals` with reliability and data quality scores (0 to 100).

    Reliability is the percentage of readings at which a bike could be both taken and returned. Data
    quality is the percentage of expected reports, one per `sample_minutes`, that were received.
    """
    readings = filter_last_days(fact, as_of, days)
    report_counts = readings.groupBy("station_id").agg(
        F.count_distinct("last_reported").alias("reports")
    )
    num_days = (F.datediff("last_seen", "first_seen") + 1).cast("long")
    completeness = F.col("reports") * sample_minutes / (num_days * MINUTES_PER_DAY)
    scored = station_totals(readings).join(report_counts, "station_id", "left")
    quality_score = F.least(completeness, F.lit(1.0)) * 100
    return scored.withColumn("data_quality_score", quality_score).drop("reports")


def best_hours(fact: DataFrame, as_of: datetime, days: int = PERIOD_DAYS) -> DataFrame:
    """Find each station's hours of day with the most bikes and free docks, earliest on ties."""
    hourly_means = (
        filter_last_days(fact, as_of, days)
        .groupBy("station_id", "hour")
        .agg(F.avg(BIKES).alias("bikes"), F.avg(DOCKS).alias("docks"))
    )
    return hourly_means.groupBy("station_id").agg(
        F.max_by("hour", F.struct("bikes", -F.col("hour"))).alias(
            "best_hour_to_take_bike"
        ),
        F.max("bikes").alias("avg_bikes_then"),
        F.max_by("hour", F.struct("docks", -F.col("hour"))).alias(
            "best_hour_to_return_bike"
        ),
        F.max("docks").alias("avg_docks_then"),
    )
