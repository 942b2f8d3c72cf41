"""Daily aggregates per station: averages, peaks, hours in each state and estimated rotations."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock
from docktide.operators.fact import BIKES
from docktide.operators.hourly import MEANS
from docktide.operators.movements import RUSH_HOURS, CarriedAggregate, changes

KEY = ["station_id", "date"]
STATES = ("empty", "full", "critical", "operational")
MINUTES_PER_DAY = 1_440


def daily_stats(fact: DataFrame, as_of: datetime, sample_minutes: int = 1) -> DataFrame:
    """Aggregate readings into one `schemas.DAILY` row per station and date.

    Each reading represents `sample_minutes` minutes. All measures are computed in the ordered pass
    that rotations require, so the fact table is scanned once.
    """
    sum_columns = (*MEANS.values(), *(f"is_{name}" for name in STATES))
    tiebreaker = F.bitwise_not("last_reported").alias("earliest")
    aggregates = [
        *(CarriedAggregate(f"total_{name}", F.sum, name) for name in sum_columns),
        CarriedAggregate("fewest", F.min, BIKES),
        CarriedAggregate("most", F.max, BIKES),
        CarriedAggregate(
            "fullest", F.max, F.struct("occupancy_rate", tiebreaker, BIKES)
        ),
    ]
    reading_count = F.sum("readings")
    hourly = changes(fact, [BIKES], carry=aggregates)
    daily = hourly.groupBy(*KEY).agg(
        *(
            (F.sum(f"total_{source}") / reading_count).alias(name)
            for name, source in MEANS.items()
        ),
        F.min("fewest").alias("min_bikes_available"),
        F.max("most").alias("max_bikes_available"),
        *_peak_aggregates(),
        *(
            (F.sum(f"total_is_{s}") * sample_minutes / 60).alias(f"hours_{s}")
            for s in STATES
        ),
        F.sum(F.col(f"{BIKES}_falls") + F.col(f"{BIKES}_rises")).alias(
            "estimated_rotations"
        ),
        reading_count.alias("nb_measurements"),
    )
    return daily.withColumns(
        {
            "day_of_week": clock.day_of_week("date"),
            "is_weekend": clock.is_weekend("date"),
            "completeness_rate": F.col("nb_measurements")
            * sample_minutes
            / MINUTES_PER_DAY,
            "computed_at": clock.timestamp_literal(as_of),
        }
    ).selectExpr(*schemas.DAILY)


def _peak_aggregates() -> Iterator[Column]:
    """Yield the hour and bike count at peak occupancy per rush period, earliest first on ties."""
    reading = F.struct(
        "fullest.occupancy_rate", "fullest.earliest", f"fullest.{BIKES}", "hour"
    )
    for name, hour_range in RUSH_HOURS.items():
        peak = F.max(F.when(F.col("hour").between(*hour_range), reading))
        yield peak["hour"].alias(f"peak_hour_{name}")
        yield peak[BIKES].alias(f"peak_bikes_{name}")
