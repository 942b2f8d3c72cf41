"""Availability indicators: network state, shortages, occupancy profiles and zone totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock, flag
from docktide.operators import timeline
from docktide.operators.fact import BIKES, DOCKS
from docktide.operators.joins import join_as_of
from docktide.session import materialize

OCCUPANCY_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def last_reading_per_period(fact: DataFrame, seconds: int) -> DataFrame:
    """Return the latest reading per station and period, with a `period_start` column."""
    period_start = F.timestamp_seconds(clock.period_start("last_reported", seconds))
    return timeline.latest_version(
        fact.withColumn("period_start", period_start),
        ["period_start", "station_id"],
        ["last_reported", "ingestion_timestamp", BIKES, DOCKS],
    )


def network_availability(fact: DataFrame, seconds: int = 5 * clock.MINUTE) -> DataFrame:
    """Compute the percentages of reporting stations that ended each period empty or full."""
    station_count = F.count("*")
    return (
        last_reading_per_period(fact, seconds)
        .groupBy(F.col("period_start").alias("bucket_start"))
        .agg(
            station_count.alias("stations"),
            (F.count_if(F.col(BIKES) == 0) * 100 / station_count).alias("pct_empty"),
            (F.count_if(F.col(DOCKS) == 0) * 100 / station_count).alias("pct_full"),
        )
    )


def zone_hourly_availability(fact: DataFrame, zoned_versions: DataFrame) -> DataFrame:
    """Sum end-of-hour bikes and docks per zone, using each station's zone as of the reading."""
    latest = materialize(
        last_reading_per_period(fact, clock.HOUR).drop("ingestion_timestamp")
    )
    zoned = join_as_of(latest, zoned_versions, ["zone_id"]).filter(
        F.col("zone_id").isNotNull()
    )
    return zoned.groupBy("zone_id", F.col("period_start").alias("hour_timestamp")).agg(
        F.count("*").alias("stations"),
        F.sum(BIKES).alias("bikes"),
        F.sum(DOCKS).alias("docks"),
        F.count_if(F.col(BIKES) == 0).alias("empty_stations"),
        F.count_if(F.col(DOCKS) == 0).alias("full_stations"),
    )


def shortage_episodes(fact: DataFrame, max_gap: int = 10 * clock.MINUTE) -> DataFrame:
    """Find each station's runs of empty or full readings, split at gaps over `max_gap` seconds."""
    deduplicated = timeline.latest_version(
        fact, ["last_reported", "station_id"], ["ingestion_timestamp", BIKES, DOCKS]
    )
    # Finding the previous reading shuffles and sorts every row, so reduce counts to a 2-bit mask.
    shortage_mask = flag(F.col(BIKES) == 0) + 2 * flag(F.col(DOCKS) == 0)
    states = deduplicated.select(
        "station_id", "last_reported", shortage_mask.alias("shortage")
    )
    is_empty, is_full = (F.getbit("shortage", F.lit(bit)) == 1 for bit in (0, 1))
    has_shortage = is_empty | is_full
    shortages = timeline.with_previous(
        states, ["station_id"], "last_reported", keep=has_shortage
    )
    kinds = F.array(F.when(is_empty, "empty"), F.when(is_full, "full"))
    shortages = shortages.withColumn("kind", F.explode(kinds)).filter(
        F.col("kind").isNotNull()
    )

    previous_time = F.col("previous.last_reported")
    predecessor = F.when(
        F.try_subtract("last_reported", previous_time) <= max_gap, previous_time
    )
    return timeline.find_consecutive_runs(
        shortages, ["station_id", "kind"], "last_reported", predecessor
    ).select(
        "station_id",
        "kind",
        clock.epoch_to_timestamp("run_start").alias("started_at"),
        clock.epoch_to_timestamp("run_end").alias("ended_at"),
        (F.col("run_end") - F.col("run_start")).alias("duration_seconds"),
        F.col("run_rows").alias("readings"),
    )


def weekday_weekend_profile(fact: DataFrame) -> DataFrame:
    """Compute mean bikes and occupancy per hour of day, separately for weekdays and weekends."""
    return fact.groupBy("is_weekend", "hour").agg(
        F.count("*").alias("readings"), *_mean_levels()
    )


def seasonal_profile(fact: DataFrame) -> DataFrame:
    """Compute mean bikes and occupancy per calendar month."""
    return fact.groupBy(clock.month_key_column("measurement_date").alias("month")).agg(
        F.count("*").alias("readings"),
        F.count_distinct("station_id").alias("stations"),
        *_mean_levels(),
    )


def _mean_levels() -> list[Column]:
    return [
        F.avg(BIKES).alias("avg_bikes"),
        F.avg("occupancy_rate").alias("avg_occupancy_rate"),
    ]


def occupancy_quantiles(fact: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate each station's p10, p50 and p90 occupancy, with a rank error of `1 / accuracy`.

    Tasks shuffle mergeable sketches of bounded size rather than individual readings.
    """
    estimates = F.percentile_approx(
        "occupancy_rate", list(OCCUPANCY_QUANTILES.values()), accuracy
    )
    return fact.groupBy("station_id").agg(
        F.count("*").alias("readings"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(OCCUPANCY_QUANTILES)
        ),
    )
