"""Completeness and freshness audits: ingestion lag, gaps, coverage and layer reconciliation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.operators import timeline
from docktide.operators.dimension import get_latest_info
from docktide.operators.fact import BIKES, DOCKS, places
from docktide.operators.quality import FRESHNESS_MINUTES
from docktide.operators.ranking import exact_percentiles
from docktide.session import limit_task_size, materialize

FRESHNESS_SECONDS = FRESHNESS_MINUTES * clock.MINUTE
LAG_PERCENTILES = {"median_lag": 50, "p95_lag": 95}


def reconcile_row_counts(raw_status: DataFrame, fact: DataFrame) -> DataFrame:
    """Compare raw and fact row counts per measurement date to show where the fact table lags."""
    day = clock.epoch_to_date("last_reported").alias("measurement_date")
    raw_counts = raw_status.groupBy(day).agg(F.count("*").alias("raw_rows"))
    fact_counts = fact.groupBy("measurement_date").agg(F.count("*").alias("fact_rows"))
    daily_counts = raw_counts.join(fact_counts, "measurement_date", "full").fillna(0)
    missing_rows = F.col("raw_rows") - F.col("fact_rows")
    return daily_counts.withColumns(
        {"missing_rows": missing_rows, "in_step": missing_rows == 0}
    )


def ingestion_lag_by_day(
    raw_status: DataFrame, stale_after: int = FRESHNESS_SECONDS
) -> DataFrame:
    """Summarize the lag between measurement and polling for each poll date.

    Readings are pre-aggregated to a count per day and lag, from which exact percentiles are
    computed. A reading without a measurement time has a null lag.
    """
    day = clock.epoch_to_date("ingestion_timestamp")
    lag_seconds = F.try_subtract("ingestion_timestamp", F.nullifzero("last_reported"))
    lag_counts = materialize(
        raw_status.groupBy(day.alias("date"), lag_seconds.alias("lag")).agg(
            F.count("*").alias("count"),
            F.count_if(F.col("ingestion_date") > day).alias("loaded_late"),
        )
    )
    lag = F.col("lag")
    lag_categories = {
        "undated": lag.isNull(),
        "ahead": lag < 0,
        "stale": lag > stale_after,
    }
    daily_stats = lag_counts.groupBy("date").agg(
        F.sum("count").alias("readings"),
        *(
            _count_readings_where(condition).alias(name)
            for name, condition in lag_categories.items()
        ),
        F.max("lag").alias("max_lag"),
        F.sum("loaded_late").alias("loaded_late"),
    )
    percentiles = exact_percentiles(
        lag_counts.filter(lag.isNotNull()), ["date"], "lag", LAG_PERCENTILES
    )
    return daily_stats.join(percentiles, "date", "left").select(
        "date", "readings", *lag_categories, *LAG_PERCENTILES, "max_lag", "loaded_late"
    )


def _count_readings_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def collection_gaps(
    raw_status: DataFrame, as_of: datetime, threshold_seconds: int = FRESHNESS_SECONDS
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a station's polls or since its last poll.

    Such a gap cannot fit inside a time bucket of that length, so only the first and last poll of
    each bucket matter. Polls are pre-aggregated to those, in small tasks, before being ordered.
    """
    poll_time = clock.on_calendar("ingestion_timestamp")
    keys = ["station_id", "period"]
    polls = limit_task_size(
        raw_status.withColumn("period", F.floor(poll_time / threshold_seconds)), keys
    )
    periods = polls.groupBy(*keys).agg(
        F.min(poll_time).alias("first_poll"), F.max(poll_time).alias("last_poll")
    )
    is_gap = F.col("first_poll") - F.col("previous.last_poll") > threshold_seconds
    closed_gaps = timeline.with_previous(
        periods, ["station_id"], "first_poll", ["last_poll"], keep=is_gap
    ).select(
        "station_id",
        F.col("previous.last_poll").alias("start"),
        F.col("first_poll").alias("end"),
        F.lit(False).alias("is_open"),
    )
    gap_seconds = F.col("end") - F.col("start")
    open_gaps = (
        raw_status.groupBy("station_id")
        .agg(F.max(poll_time).alias("start"))
        .withColumns(
            {"end": F.lit(clock.to_epoch_seconds(as_of)), "is_open": F.lit(True)}
        )
        .filter(gap_seconds > threshold_seconds)
    )
    return closed_gaps.unionByName(open_gaps).select(
        "station_id",
        F.timestamp_seconds("start").alias("gap_start"),
        F.timestamp_seconds("end").alias("gap_end"),
        gap_seconds.alias("gap_seconds"),
        "is_open",
    )


def station_feed_audit(fact: DataFrame, raw_info: DataFrame) -> DataFrame:
    """Report which feeds contain each station and how many of its readings are inconsistent.

    Readings are pre-aggregated by station and `places` before the join to the declared capacity,
    so the join processes only a few rows per station.
    """
    flag_cols = ("is_installed", "is_renting", "is_returning")
    bike_type_total = F.col("num_bikes_mechanical").cast("long") + F.col(
        "num_bikes_electric"
    )
    violations = {
        "negative_rows": F.least(BIKES, DOCKS) < 0,
        "bad_flag_rows": (F.least(*flag_cols) < 0) | (F.greatest(*flag_cols) > 1),
        "type_mismatch_rows": bike_type_total != F.col(BIKES),
    }
    status_counts = fact.groupBy("station_id", places().alias("places")).agg(
        F.count("*").alias("status_rows"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )
    info_counts = raw_info.groupBy("station_id").agg(F.count("*").alias("info_rows"))
    info = info_counts.join(get_latest_info(raw_info, ["capacity"]), "station_id")

    is_over_capacity = (F.col("capacity") > 0) & (F.col("places") > F.col("capacity"))
    presence = (
        F.when(F.count("info_rows") == 0, "status_only")
        .when(F.count("status_rows") == 0, "info_only")
        .otherwise("both")
    )
    return (
        status_counts.join(info, "station_id", "full")
        .groupBy("station_id")
        .agg(
            presence.alias("presence"),
            F.sum("status_rows").alias("status_rows"),
            F.max("info_rows").alias("info_rows"),
            *(F.sum(name).alias(name) for name in violations),
            F.sum(F.when(is_over_capacity, F.col("status_rows"))).alias(
                "over_capacity_rows"
            ),
        )
        .fillna(0)
    )


def station_coverage(
    raw_status: DataFrame, window_days: int = 7, precision_bits: int = 14
) -> DataFrame:
    """Estimate the distinct stations polled per day and over a trailing window of `window_days`.

    Each day is aggregated into one HyperLogLog sketch, whose standard error is under 1 percent at
    the default precision, and each window is a union of daily sketches. Ids are hashed first
    because the sketch would skip an empty string.
    """
    sketches = raw_status.groupBy(
        clock.epoch_to_date("ingestion_timestamp").alias("polled_on")
    ).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64("station_id"), precision_bits).alias("stations"),
    )
    exploded = sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    is_same_day = F.col("age") == 0
    coverage = exploded.groupBy(F.date_add("polled_on", "age").alias("date")).agg(
        F.sum(F.when(is_same_day, F.col("readings"))).alias("readings"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("stations"))).alias(
            "stations_day"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("stations_week"),
    )
    return coverage.filter(F.col("readings").isNotNull())
