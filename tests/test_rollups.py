import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from docktide import schemas
from docktide.operators import hourly, reports, summary
from docktide.operators.daily import daily_stats
from docktide.operators.dimension import get_latest_info
from docktide.plans.inputs import AS_OF
from tests.builders import (
    DAY,
    HOUR,
    NOW,
    T0,
    make_fact_df,
    make_station_info,
    raw_info,
    make_reading,
    collect_records,
    values,
)
from tests.comparison import assert_same_rows
from tests.odd_extracts import EdgeCaseRowGenerator

FILLING_STATION_READINGS = [
    make_reading(time=T0 + 8 * HOUR + 60 * index, bikes=bikes, docks=20 - bikes)
    for index, bikes in enumerate((0, 5, 10, 20))
]


@pytest.fixture
def stations(spark):
    return get_latest_info(raw_info(spark, [make_station_info()]))


def test_hourly_stats_aggregate_readings(spark):
    (row,) = collect_records(
        hourly.hourly_stats(make_fact_df(spark, FILLING_STATION_READINGS), NOW)
    )
    assert (row["avg_bikes_available"], row["median_bikes_available"]) == (8.75, 7.5)
    assert (row["avg_occupancy_rate"], row["nb_measurements"], row["hour"]) == (
        0.4375,
        4,
        8,
    )
    assert (row["minutes_empty"], row["minutes_full"], row["minutes_critical"]) == (
        1,
        1,
        1,
    )


def test_medians_are_exact(spark):
    rng = random.Random(1)
    counts_by_station = {
        f"{size:02}": [rng.randint(-1, 4) for _ in range(size)] for size in range(1, 30)
    }
    rows = [
        make_reading(station, bikes=bikes)
        for station, counts in counts_by_station.items()
        for bikes in counts
    ]
    hourly_df = hourly.hourly_stats(make_fact_df(spark, rows), NOW)
    assert values(hourly_df, "station_id", "median_bikes_available") == [
        (station, median(counts)) for station, counts in counts_by_station.items()
    ]


def test_merged_partial_hourly_stats_match_full_aggregation(spark):
    rng = random.Random(2)
    rows = [
        make_reading(
            rng.choice("ab"), T0 + rng.randrange(3 * HOUR), *rng.choices(range(9), k=2)
        )
        for _ in range(120)
    ]
    first_df, second_df = (
        hourly.hourly_stats(make_fact_df(spark, batch), NOW)
        for batch in (rows[:41], rows[41:])
    )
    histogram_json = F.to_json(F.sort_array(F.map_entries("bike_histogram")))
    merged_df, expected_df = (
        hourly_df.select(*schemas.HOURLY, histogram_json.alias("bars"))
        for hourly_df in (
            hourly.fold_hours(first_df.union(second_df)),
            hourly.hourly_stats(make_fact_df(spark, rows), NOW),
        )
    )
    assert_same_rows(merged_df, expected_df)


def test_summary_from_hourly_matches_summary_from_fact(spark, stations):
    fact_df = make_fact_df(spark, EdgeCaseRowGenerator(seed=3).raw_station_status())
    assert_same_rows(
        summary.station_summary_from_hourly(
            hourly.hourly_stats(fact_df, AS_OF), stations, AS_OF
        ),
        summary.station_summary(fact_df, stations, AS_OF),
    )


def test_daily_stats_count_rotations_and_scale_with_polling_interval(spark):
    (row,) = collect_records(
        daily_stats(
            make_fact_df(spark, FILLING_STATION_READINGS), NOW, sample_minutes=5
        )
    )
    assert (row["estimated_rotations"], row["hours_empty"]) == (20, 5 / 60)
    assert row["completeness_rate"] == 20 / 1440
    assert (row["peak_hour_morning"], row["peak_bikes_morning"]) == (8, 20)
    assert (row["peak_hour_evening"], row["peak_bikes_evening"]) == (None, None)


def test_rotations_are_counted_when_last_reported_is_stale_for_days(spark):
    rng = random.Random(12)
    rows = [
        make_reading(
            "1",
            T0 + rng.randrange(3),
            rng.randrange(9),
            polled=T0 + 1_200 * rng.randrange(150),
        )
        for _ in range(600)
    ]
    sort_columns = ("last_reported", "ingestion_timestamp", "num_bikes_available")
    bikes = [
        sort_key[-1]
        for sort_key in sorted([row[name] for name in sort_columns] for row in rows)
    ]
    expected_rotations = sum(abs(curr - prev) for prev, curr in zip(bikes, bikes[1:]))
    assert values(
        daily_stats(make_fact_df(spark, rows), NOW), "estimated_rotations"
    ) == [(expected_rotations,)]


def test_millisecond_epochs_keep_distinct_hour_and_day_buckets(spark, warehouse):
    times = (-(2**63), T0 * 1000, T0 * 1000 + HOUR, T0 * 1000 + DAY, 2**63 - 1)
    fact_df = make_fact_df(spark, [make_reading(time=time) for time in times])
    assert hourly.hourly_stats(fact_df, NOW).count() == 5
    for _ in range(2):
        warehouse.daily.upsert(daily_stats(fact_df, NOW))
    assert values(warehouse.daily.read(), "nb_measurements") == [(1,), (1,), (1,), (2,)]


def test_peak_ties_break_by_earliest_time_then_most_bikes(spark):
    levels = [(15, 9, 0), (16, 1, 1), (16, 3, 3), (21, 8, 8), (22, 9, 0)]
    rows = [
        make_reading("1", T0 + hour * HOUR, bikes, docks)
        for hour, bikes, docks in levels
    ]
    daily_df = daily_stats(make_fact_df(spark, rows), NOW)
    assert values(daily_df, "peak_hour_evening", "peak_bikes_evening") == [(16, 3)]


def test_summary_counts_readings_while_scores_count_distinct_days(spark, stations):
    fact_df = make_fact_df(
        spark, [make_reading("unlisted", T0 + index, bikes=0) for index in range(3)]
    )
    (row,) = collect_records(summary.station_summary(fact_df, stations, NOW))
    assert (row["days_empty_last_month"], row["avg_bikes_weekend"]) == (3, None)
    assert (row["station_name"], row["reliability_score"]) == ("", 100)
    (row,) = collect_records(summary.station_scores(fact_df, NOW))
    assert (row["distinct_days_empty"], row["reliability_score"]) == (1, 0)
    assert row["data_quality_score"] == pytest.approx(100 * 3 / 1440)


def test_hotspot_threshold_excludes_exactly_seventy_percent(spark, stations):
    rows = [
        make_reading(str(size), bikes=14, docks=6)
        for size in range(1, 61)
        for _ in range(size)
    ]
    summary_df = summary.station_summary(make_fact_df(spark, rows), stations, NOW)
    assert reports.most_popular(summary_df).isEmpty()


def test_best_hour_ties_break_by_earliest_hour(spark):
    levels = enumerate((4, 7, 2, 7, 2))
    rows = [
        make_reading("1", T0 + hour * HOUR, bikes, 9 - bikes) for hour, bikes in levels
    ]
    best_hours_df = summary.best_hours(make_fact_df(spark, rows), NOW)
    assert values(best_hours_df, *best_hours_df.columns) == [("1", 1, 7.0, 2, 7.0)]


def test_occupancy_differs_when_weighted_by_reading_or_station_hour(spark):
    fact_df = make_fact_df(
        spark, [*[make_reading(bikes=0)] * 3, make_reading(time=T0 - DAY, docks=0)]
    )
    assert values(
        reports.occupancy_by_hour(fact_df, NOW), "taux_occupation_moyen_pct"
    ) == [(25.0,)]
    pattern_df = reports.usage_pattern(hourly.hourly_stats(fact_df, NOW), NOW)
    assert values(pattern_df, "taux_occupation_pct") == [(50.0,)]


def test_current_availability_rounds_half_to_even(spark, stations):
    now = int(NOW.timestamp())
    rows = [
        make_reading("1", now, *counts)
        for counts in ((1, 15), (3, 13), (23, 57), (0, 0))
    ]
    fact_df = make_fact_df(spark, [*rows, make_reading("2", now)])
    availability_df = reports.current_availability(fact_df, stations, NOW)
    assert values(availability_df, "taux_occupation_pct") == [
        (0.0,),
        (6.2,),
        (18.8,),
        (28.8,),
    ]
