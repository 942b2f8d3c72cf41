import random
from collections import Counter
from zoneinfo import ZoneInfo

import pytest

from docktide.operators import audits, indicators, movements
from tests.builders import (
    DAY,
    HOUR,
    T0,
    at,
    make_fact_df,
    raw_status,
    make_reading,
    values,
)


def test_delta_is_attributed_to_later_hour_and_never_crosses_midnight(spark):
    bikes_by_offset = {10: 5, 20: 2, 30: 6, 5 * HOUR: 1, DAY - 1: 3, DAY: 9}
    rows = [
        make_reading(time=T0 + offset, bikes=bikes)
        for offset, bikes in bikes_by_offset.items()
    ]
    flows_df = movements.station_flows(make_fact_df(spark, rows * 3))
    assert values(flows_df, "hour", "departures", "arrivals") == [
        (0, 3, 4),
        (5, 5, 0),
        (23, 0, 2),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Chatham"])
def test_movements_match_global_sort_for_readings_repolled_in_later_hours(spark, zone):
    # DST ended on the Chatham Islands at this timestamp (03:45 to 02:45 on 7 April 2024).
    rng, dst_end, polls = random.Random(1), 1_712_412_000, []
    for event_time in rng.sample(range(dst_end - 5 * HOUR, dst_end + 2 * HOUR), 60):
        lags = rng.choices(range(-HOUR, 3 * HOUR, 600), k=rng.choice((1, 2, 25)))
        polls += [(event_time, event_time + lag, rng.randrange(9)) for lag in lags]

    departures = Counter()
    arrivals = Counter()
    previous_bikes = {}
    for event_time, _, bikes in sorted(polls):
        local_time = at(event_time).astimezone(ZoneInfo(zone))
        delta = bikes - previous_bikes.get(local_time.date(), bikes)
        previous_bikes[local_time.date()] = bikes
        departures[local_time.date(), local_time.hour] += max(-delta, 0)
        arrivals[local_time.date(), local_time.hour] += max(delta, 0)

    rows = [
        make_reading(time=event_time, polled=poll_time, bikes=bikes)
        for event_time, poll_time, bikes in polls
    ]
    movements_df = movements.hourly_movements(make_fact_df(spark, rows), zone)
    assert values(movements_df, "date", "hour", "departures", "arrivals") == [
        (*date_hour, departures[date_hour], arrivals[date_hour])
        for date_hour in sorted(departures)
    ]


def test_repeated_dst_hour_is_grouped_as_one_local_hour(spark):
    first_occurrence = (
        1_729_987_200  # 02:00 summer time in Paris on Sunday 27 October 2024
    )
    rows = [
        make_reading(time=first_occurrence + n * HOUR, bikes=bikes)
        for n, bikes in enumerate((9, 5, 6))
    ]
    hours_df = movements.rush_hours(make_fact_df(spark, rows), "Europe/Paris")
    assert values(hours_df, *hours_df.columns) == [
        (7, 2, 2, 4, 0, 1),
        (7, 3, 1, 0, 1, 2),
    ]


def test_local_hours_support_fractional_utc_offsets(spark):
    rows = [
        make_reading(time=T0 + 60 * minute, bikes=minute) for minute in (10, 29, 30, 70)
    ]
    hours_df = movements.rush_hours(make_fact_df(spark, rows), "Asia/Kolkata")
    assert values(hours_df, "hour", "arrivals") == [(5, 19), (6, 41)]


def test_shortages_span_midnight_and_end_on_long_gap_or_recovery(spark):
    counts_by_offset = {
        -600: (0, 9),
        0: (0, 0),
        600: (0, 9),
        1201: (0, 9),
        1300: (1, 8),
        1400: (0, 9),
    }
    rows = [
        make_reading("1", T0 + offset, *counts)
        for offset, counts in counts_by_offset.items()
    ]
    superseded_row = make_reading("1", T0 + 1300, 0, 9, polled=T0)
    episodes_df = indicators.shortage_episodes(
        make_fact_df(spark, [*rows, *rows, superseded_row])
    )
    assert values(
        episodes_df, "kind", "started_at", "duration_seconds", "readings"
    ) == [
        ("empty", at(T0 - 600), 1200, 3),
        ("empty", at(T0 + 1201), 0, 1),
        ("empty", at(T0 + 1400), 0, 1),
        ("full", at(T0), 0, 1),
    ]


def test_collection_gap_must_exceed_ten_minutes(spark):
    rows = [make_reading(polled=T0 + offset) for offset in (-1, 599, 1200, 1201, 1799)]
    rows.append(make_reading("2", T0 + 1800))
    gaps_df = audits.collection_gaps(raw_status(spark, rows), at(T0 + 2400))
    assert values(gaps_df, "gap_start", "gap_seconds", "is_open") == [
        (at(T0 + 599), 601, False),
        (at(T0 + 1799), 601, True),
    ]


def test_readings_without_event_time_have_no_lag(spark):
    rows = [make_reading(time=T0 - lag, polled=T0) for lag in (-5, 10, 600, 601)]
    rows += [make_reading(time=0, polled=T0), make_reading(time=0, polled=T0 - 1)]
    lag_df = audits.ingestion_lag_by_day(raw_status(spark, rows))
    assert values(lag_df, *lag_df.columns[1:]) == [
        (1, 1, 0, 0, None, None, None, 1),
        (5, 1, 1, 1, 10, 601, 601, 0),
    ]


def test_coverage_counts_empty_id_as_station(spark):
    rows = [
        make_reading("", polled=T0),
        make_reading("1", polled=T0 + 6 * DAY),
        make_reading("2", T0 + 7 * DAY),
    ]
    coverage_df = audits.station_coverage(raw_status(spark, rows))
    assert values(coverage_df, "stations_day", "stations_week") == [
        (1, 1),
        (1, 2),
        (1, 2),
    ]


def test_shares_are_null_when_total_is_zero(spark):
    mix_df = movements.fleet_mix(make_fact_df(spark, [make_reading(bikes=4)]))
    assert values(
        mix_df, "bike_type", "stock_share", "departure_share", "turnover"
    ) == [
        ("electric", 0.25, None, 0.0),
        ("mechanical", 0.75, None, 0.0),
    ]
