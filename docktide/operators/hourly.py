"""Hourly availability statistics per station and UTC hour.

Partial aggregates store sums rather than means, so they can be merged in any grouping with the
same result. The exact median is computed from a histogram of bike counts, which is also mergeable
and has one entry per distinct count, regardless of the number of readings.

The `minutes_*` columns count readings; they equal minutes when a station is polled once a minute.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.operators.fact import BIKES, DOCKS

KEY = ("station_id", "hour_timestamp")
CORE_MEASURES = (
    "nb_measurements",
    "avg_bikes_available",
    "min_bikes_available",
    "max_bikes_available",
    "avg_occupancy_rate",
    "minutes_empty",
    "minutes_full",
)

# Mappings from each output measure to its source column in the fact table.
_MEANS_OF_COUNTS = {
    "avg_bikes_available": BIKES,
    "avg_bikes_mechanical": "num_bikes_mechanical",
    "avg_bikes_electric": "num_bikes_electric",
    "avg_docks_available": DOCKS,
}
MEANS = {
    **_MEANS_OF_COUNTS,
    "avg_occupancy_rate": "occupancy_rate",
    "avg_availability_rate": "availability_rate",
}
_STATE_COUNTS = {
    "minutes_empty": "is_empty",
    "minutes_full": "is_full",
    "minutes_critical": "is_critical",
    "minutes_operational": "is_operational",
}
_SUMS = _STATE_COUNTS | {f"total_{source}": source for source in MEANS.values()}
_MINIMA = {
    "min_bikes_available": BIKES,
    "min_docks_available": DOCKS,
    "first_measurement": "measurement_time",
}
_MAXIMA = {
    "max_bikes_available": BIKES,
    "max_docks_available": DOCKS,
    "last_measurement": "measurement_time",
}
_AGGREGATIONS = ((F.sum, _SUMS), (F.min, _MINIMA), (F.max, _MAXIMA))


def hour_number() -> Column:
    """Return a reading's hour since the Unix epoch, a faster grouping key than a timestamp."""
    return clock.period_index("last_reported", clock.HOUR).alias("hour_number")


def with_hour_timestamp(hourly: DataFrame) -> DataFrame:
    """Replace `hour_number` with `hour_timestamp`, the start of the hour."""
    hour_start = F.timestamp_seconds(F.col("hour_number") * clock.HOUR)
    return hourly.withColumn("hour_number", hour_start).withColumnRenamed(
        "hour_number", "hour_timestamp"
    )


def hourly_stats(fact: DataFrame, as_of: datetime, *extra_keys: str) -> DataFrame:
    """Compute the `schemas.HOURLY` columns, plus a `bike_histogram` for incremental merges.

    The histogram uses a separate three-column scan, so the other measures are pre-aggregated to one
    row per hour before any shuffle. Spark prunes that scan when the median is not selected. With
    `extra_keys`, each hour has one partial aggregate per distinct value of those columns.
    """
    keys = ["station_id", "hour_number", *extra_keys]
    bins = fact.groupBy("station_id", hour_number(), *extra_keys, BIKES).count()
    # An hour's bins are spread across tasks, so map-side aggregation would only wrap single bins.
    bins = bins.repartition(*keys)
    hourly = _aggregate_totals(fact, *extra_keys).join(
        bins.groupBy(*keys).agg(_histogram()), keys, "left"
    )
    hourly = _with_median(_finalize_stats(with_hour_timestamp(hourly)))
    return hourly.withColumn("computed_at", clock.timestamp_literal(as_of))


def hourly_partials(fact: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute partial aggregates grouped by station, hour and `extra_keys`."""
    return with_hour_timestamp(_aggregate_totals(fact, *extra_keys))


def _aggregate_totals(fact: DataFrame, *extra_keys: str) -> DataFrame:
    return fact.groupBy("station_id", hour_number(), *extra_keys).agg(
        F.count("*").alias("nb_measurements"),
        *(
            agg_fn(source).alias(name)
            for agg_fn, columns in _AGGREGATIONS
            for name, source in columns.items()
        ),
    )


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per station and hour; `partial_rows` counts them."""
    merged = partials.groupBy(*KEY).agg(
        F.count("*").alias("partial_rows"),
        F.sum("nb_measurements").alias("nb_measurements"),
        *(
            agg_fn(name).alias(name)
            for agg_fn, columns in _AGGREGATIONS
            for name in columns
        ),
    )
    return _finalize_stats(merged)


def fold_hours(parts: DataFrame) -> DataFrame:
    """Merge `hourly_stats` rows per station and hour, as if recomputed from all their readings.

    An hour has at most one partial aggregate per load, so whole rows are shuffled once and their
    histograms are exploded only after the shuffle.
    """
    parts = parts.repartition(*KEY)
    totals = {}
    for name, source in MEANS.items():
        total = F.col(name) * F.col("nb_measurements")
        totals[f"total_{source}"] = F.rint(total) if name in _MEANS_OF_COUNTS else total
    bins = parts.withColumns(totals).select(
        "*", F.posexplode("bike_histogram").alias("bar", BIKES, "count")
    )
    # Keep each row's sums on its first bin only, so one scan merges both sums and histograms.
    bins = bins.withColumns(
        {name: F.when(F.col("bar") == 0, F.col(name)) for name in _SUMS}
    )
    measures = [
        agg_fn(name).alias(name)
        for agg_fn, columns in _AGGREGATIONS
        for name in columns
    ]
    measures.append(F.max("computed_at").alias("computed_at"))
    hourly = (
        bins.groupBy(*KEY, BIKES)
        .agg(F.sum("count").alias("count"), *measures)
        .groupBy(*KEY)
        .agg(F.sum("count").alias("nb_measurements"), _histogram(), *measures)
    )
    return _with_median(_finalize_stats(hourly))


def _histogram() -> Column:
    return F.map_from_entries(F.collect_list(F.struct(BIKES, "count"))).alias(
        "bike_histogram"
    )


def _with_median(hourly: DataFrame) -> DataFrame:
    median = _median(F.col("bike_histogram"), F.col("nb_measurements"))
    return hourly.withColumn("median_bikes_available", median)


def _finalize_stats(totals: DataFrame) -> DataFrame:
    """Convert totals to means and add calendar columns."""
    hour_start = F.unix_seconds("hour_timestamp")
    day = clock.epoch_to_date(hour_start)
    reading_count = F.col("nb_measurements")
    return totals.withColumns(
        {
            "date": day,
            "hour": clock.hour_of_day(hour_start),
            "day_of_week": clock.day_of_week(day),
            "is_weekend": clock.is_weekend(day),
            **{
                name: F.col(f"total_{source}") / reading_count
                for name, source in MEANS.items()
            },
        }
    ).drop(*(f"total_{source}" for source in MEANS.values()))


def _median(histogram: Column, reading_count: Column) -> Column:
    """Return the mean of the histogram's two middle readings, which coincide for an odd count."""

    def make_state(remaining: Column, low: Column, high: Column) -> Column:
        return F.struct(remaining.alias("ahead"), low.alias("low"), high.alias("high"))

    def update_state(acc: Column, entry: Column) -> Column:
        """Consume one bin. `ahead` is twice the number of readings left before the midpoint."""
        remaining, bikes = acc["ahead"], entry["key"]
        return make_state(
            remaining - entry["value"] * 2,
            F.when(remaining > 0, bikes).otherwise(acc["low"]),
            F.when(remaining >= 0, bikes).otherwise(acc["high"]),
        )

    return F.aggregate(
        F.sort_array(F.map_entries(histogram)),
        make_state(reading_count, F.lit(0), F.lit(0)),
        update_state,
        lambda acc: acc["low"] / 2 + acc["high"] / 2,
    )
