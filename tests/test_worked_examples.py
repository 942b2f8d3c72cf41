"""Tests with hand-calculated expected results for ties, boundary values and nulls."""

from datetime import timedelta

import pytest

from docktide import schemas
from docktide.operators import (
    audits,
    collectors,
    dashboard,
    fetches,
    hourly,
    indicators,
    movements,
    reports,
    summary,
)
from docktide.operators.daily import daily_stats
from docktide.operators.dimension import get_latest_info, station_changes
from docktide.operators.fact import build_fact
from docktide.operators.zones import assign_zones
from tests import builders
from tests.builders import (
    DAY,
    DAY0,
    HOUR,
    NOW,
    T0,
    at,
    make_fact_df,
    make_station_info,
    raw_info,
    make_reading,
    values,
)


def events(spark, *rows):
    columns = ("event_id", "run_id", "metric", "amount")
    records = [
        dict(zip(columns, row)) | {"ts": at(T0), "labels": row[4:]} for row in rows
    ]
    return builders.make_df(spark, schemas.COLLECTOR_EVENTS, records)


@pytest.fixture
def three_calls(spark):
    entries = ({"station_id": 1}, {"station_id": "1"}, {"station_id": ""})
    rows = [
        builders.call(builders.document(*entries), 1, fetched_at=T0 + 10),
        builders.call(
            None, 2, fetched_at=T0 + 11, http_status=None, fetch_error="timeout"
        ),
        builders.call("[]", 3, builders.INFO_URL, fetched_at=T0 + 21),
    ]
    return builders.calls(spark, rows)


@pytest.fixture
def strips(spark):
    return builders.zones(
        spark, [builders.zone(n, 40.0 + n, 41.0 + n, 2.0, 3.0) for n in range(3)]
    )


def test_reconciliation_reports_missing_and_extra_rows_across_day_boundaries(spark):
    raw_rows = [
        make_reading(time=T0 - 1),
        make_reading(),
        make_reading(),
        make_reading(time=T0 + DAY),
    ]
    fact_df = make_fact_df(spark, [*raw_rows[:2], make_reading(time=T0 + 2 * DAY)])
    result_df = audits.reconcile_row_counts(
        builders.raw_status(spark, raw_rows), fact_df
    )
    assert values(result_df, *result_df.columns) == [
        (DAY0 - timedelta(1), 1, 1, 0, True),
        (DAY0, 2, 1, 1, False),
        (DAY0 + timedelta(1), 1, 0, 1, False),
        (DAY0 + timedelta(2), 0, 1, -1, False),
    ]


def test_api_call_is_counted_in_first_sample_at_or_after_fetch_time(three_calls):
    events_df = collectors.producer_events(fetches.fetch_log(three_calls))
    result_df = collectors.counter_series(events_df, at(T0), at(T0 + 20))
    assert values(result_df, "metric", "ts", "counter_value") == [
        ("api_calls_total", at(T0 + 10), 1),
        ("api_calls_total", at(T0 + 20), 2),
        ("api_errors_total", at(T0 + 20), 1),
        ("messages_produced_total", at(T0 + 10), 2),
        ("messages_produced_total", at(T0 + 20), 2),
    ]


def test_last_valid_time_is_null_for_feed_without_valid_fetch(three_calls):
    result_df = fetches.publication_report(
        fetches.fetch_log(three_calls), fetches.station_messages(three_calls)
    )
    assert values(result_df, *result_df.columns[1:]) == [
        ("station-info", 1, 1, 0, 0, None),
        ("station-status", 2, 1, 2, 1, T0 + 10),
    ]


def test_run_totals_deduplicate_events_and_count_batches_with_null_amount(spark):
    events_df = events(
        spark,
        *[(1, 7, "rows_inserted_total", 40.0)] * 2,
        (2, 7, "rows_inserted_total", None),
        (3, 7, "messages_produced_total", 3.0, ("status", "error")),
        (4, None, "messages_consumed_total", 9.0),
    )
    result_df = collectors.run_totals(events_df)
    assert values(result_df, *result_df.columns) == [(7, 0, 3, 0, 40, 2, 0)]


def test_latency_bucket_upper_bound_is_inclusive(spark):
    timings = ((1, 0.25), (1, 0.25), (2, 10.5), (3, None))
    events_df = events(
        spark,
        *(
            (event_id, 7, "api_response_seconds", latency)
            for event_id, latency in timings
        ),
    )
    result_df = collectors.latency_histograms(events_df)
    buckets = dict(values(result_df, "le", "bucket_count"))
    assert [buckets[bound] for bound in ("0.1", "0.25", "10.0", "+Inf")] == [0, 1, 1, 2]
    assert set(values(result_df, "total_count", "total_seconds")) == {(2, 10.75)}


def test_exactly_one_error_per_minute_is_flagged_red(spark):
    increments = {
        "api_errors_total": 1,
        "insertion_errors_total": 0.5,
        "rows_inserted_total": 9,
    }
    rows = [
        builders.sample(60 * n, 5 + n * increment, metric)
        for metric, increment in increments.items()
        for n in (0, 1)
    ]
    result_df = dashboard.throughput_per_minute(builders.samples(spark, rows))
    assert values(result_df, "target", "per_minute", "is_red") == [
        ("api_errors", pytest.approx(1), True),
        ("inserted", pytest.approx(9), False),
        ("insertion_errors", pytest.approx(0.5), False),
    ]


def test_network_availability_uses_latest_reading_per_station_and_period(spark):
    rows = [
        make_reading(bikes=0),
        make_reading(time=T0 + 299, docks=0),
        make_reading(time=T0 + 300, bikes=0),
    ]
    result_df = indicators.network_availability(
        make_fact_df(spark, [*rows, make_reading("2", bikes=0), make_reading("2")])
    )
    assert values(result_df, *result_df.columns) == [
        (at(T0), 2, 0, 50),
        (at(T0 + 300), 1, 100, 0),
    ]


def test_month_ends_at_midnight_and_zero_capacity_gives_zero_occupancy(spark):
    december_start = T0 + 17 * DAY
    rows = [
        make_reading(bikes=0, docks=0),
        make_reading(time=december_start - 1),
        make_reading("2", december_start),
    ]
    result_df = indicators.seasonal_profile(make_fact_df(spark, rows))
    assert values(result_df, *result_df.columns) == [
        (202311, 2, 1, 2.5, 0.125),
        (202312, 1, 1, 5, 0.25),
    ]


def test_zones_with_equal_departures_share_a_rank(spark, strips):
    stations_df = get_latest_info(
        raw_info(spark, [make_station_info(str(n), lat=40.0 + n) for n in range(4)])
    )
    rows = [make_reading(str(n)) for n in range(4)]
    rows += [
        make_reading(str(n), T0 + 1, bikes) for n, bikes in enumerate((2, 2, 6, 0))
    ]
    result_df = movements.zone_demand(
        make_fact_df(spark, rows), assign_zones(stations_df, strips, ["station_id"])
    )
    assert values(result_df, "zone_id", "departures", "demand_rank") == [
        (0, 3, 1),
        (1, 3, 1),
        (2, 0, 3),
    ]


def test_relocated_station_uses_zone_as_of_reading_time(spark, strips):
    station_info_df = raw_info(
        spark,
        [make_station_info(lat=40.5), make_station_info(polled=T0 + HOUR, lat=41.5)],
    )
    versions_df = assign_zones(
        station_changes(station_info_df, ["lat", "lon"]),
        strips,
        ["station_id", "valid_from"],
    )
    rows = [
        make_reading("1", T0 + time, bikes)
        for time, bikes in ((-1, 9), (0, 4), (HOUR - 1, 0), (HOUR, 7))
    ]
    result_df = indicators.zone_hourly_availability(
        make_fact_df(spark, rows), versions_df
    )
    assert values(result_df, *result_df.columns) == [
        (0, at(T0), 1, 0, 15, 1, 0),
        (1, at(T0 + HOUR), 1, 7, 15, 0, 0),
    ]


def test_movement_is_attributed_to_rush_period_of_later_reading(spark):
    rows = [
        make_reading("1", T0 + hour * HOUR, bikes)
        for hour, bikes in ((5, 9), (6, 4), (12, 7), (21, 7))
    ]
    result_df = movements.sources_and_sinks(
        make_fact_df(spark, rows), get_latest_info(raw_info(spark, []))
    )
    assert values(result_df, "period", "station_name", "net_flow", "flow_role") == [
        ("evening", "", 0, "balanced"),
        ("morning", "", -5, "source"),
    ]


def test_over_capacity_excludes_readings_at_capacity_or_with_unknown_capacity(spark):
    rows = [
        make_reading(),
        make_reading(bikes=6),
        make_reading("2", bikes=-1, docks=99, is_renting=2),
    ]
    result_df = audits.station_feed_audit(
        make_fact_df(spark, rows),
        raw_info(spark, [make_station_info(), make_station_info("3")]),
    )
    violation_columns = ("over_capacity_rows", "negative_rows", "bad_flag_rows")
    assert values(result_df, "station_id", "presence", *violation_columns) == [
        ("1", "both", 1, 0, 0),
        ("2", "status_only", 0, 1, 1),
        ("3", "info_only", 0, 0, 0),
    ]


def test_hourly_partials_are_weighted_by_reading_count(spark):
    rows = [
        *[make_reading(bikes=0)] * 3,
        make_reading(time=T0 + HOUR - 1, bikes=8, ingestion_date=DAY0 + timedelta(1)),
    ]
    fact_df = build_fact(builders.raw_status(spark, rows), carry=["ingestion_date"])
    result_df = hourly.merge_hourly_partials(
        hourly.hourly_partials(fact_df, "ingestion_date")
    )
    assert values(
        result_df, "partial_rows", "avg_bikes_available", "minutes_empty"
    ) == [(2, 2, 3)]


def test_latest_readings_breaks_ties_by_lexicographic_station_id(spark):
    rows = [
        make_reading("900"),
        make_reading("1200"),
        make_reading("0", polled=T0 - 1),
        make_reading("z", polled=T0 + 1),
    ]
    result_df = reports.latest_readings(builders.raw_status(spark, rows), limit=2)
    assert [row.station_id for row in result_df.collect()] == ["z", "1200"]


def test_most_saturated_breaks_ties_by_station_id_and_excludes_previous_day(spark):
    rows = [make_reading(station, docks=0) for station in "bacc"] + [
        make_reading("b", T0 - 1, docks=0)
    ] * 5
    result_df = reports.most_saturated(
        daily_stats(make_fact_df(spark, rows), NOW), DAY0, limit=2
    )
    assert [(row.station_id, row.hours_full) for row in result_df.collect()] == [
        ("c", 2 / 60),
        ("a", 1 / 60),
    ]


def test_score_of_exactly_seventy_is_reliable(spark):
    empty_counts = {"a": 3, "c": 4, "b": 4}
    rows = [
        make_reading(station, bikes=int(n >= empty_count))
        for station, empty_count in empty_counts.items()
        for n in range(10)
    ]
    scored_df = summary.scored_summary(
        make_fact_df(spark, rows), get_latest_info(raw_info(spark, [])), NOW
    )
    result_rows = reports.least_reliable(scored_df).collect()
    assert [(row.station_id, row.reliability_score) for row in result_rows] == [
        ("b", 60),
        ("c", 60),
    ]
