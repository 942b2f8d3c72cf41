"""Streaming results match batch results despite restarts, crashes, duplicates and late data."""

import random

import pytest
from pyspark.sql import functions as F

from docktide import schemas
from docktide.operators import alerts as alert_rules
from docktide.operators import feeds, messages
from docktide.operators.dimension import build_dimension, get_latest_info
from docktide.operators.fact import build_fact
from docktide.operators.hourly import hourly_stats
from docktide.streaming import alerts, closed_hours, ingest, stations
from docktide.streaming.replay import replay_in_batches
from docktide.streaming.runner import finish, run_for
from tests import builders
from tests.builders import (
    DAY,
    HOUR,
    NOW,
    T0,
    LandingDir,
    at,
    make_reading,
    sample,
    values,
)
from tests.comparison import assert_same_rows
from tests.faults import crash_after_writing


@pytest.fixture
def polls(spark, tmp_path):
    return LandingDir(spark, tmp_path / "landing", schemas.RAW_STATUS)


def generate_random_readings(count):
    rng = random.Random(10)
    times = (
        -(2**62),
        0,
        T0 - 90 * DAY,
        T0,
        T0 + 7,
        T0 + HOUR,
        T0 + 900 * DAY,
        T0 * 1000,
    )
    return [
        make_reading(rng.choice("ab"), rng.choice(times), rng.randrange(9))
        for _ in range(count)
    ]


def test_consumer_writes_each_layer_exactly_once_after_crash(
    spark, warehouse, tmp_path
):
    payloads = [
        {key: row[key] for key in list(row)[:9]} for row in generate_random_readings(40)
    ]
    rows = [
        builders.message(value, offset)
        for offset, value in enumerate([*payloads, b"{", None])
    ]
    for offset, (polled, name) in enumerate([(1, "A"), (2, "B"), (3, "A"), (4, "A")]):
        station_info = {
            "station_id": "a",
            "name": name,
            "ingestion_timestamp": T0 + polled,
        }
        rows.append(builders.message(station_info, offset, "station-info"))
    rows.append(builders.message({}, 0, "heartbeat"))
    landing = LandingDir(spark, tmp_path / "log", schemas.TOPIC_MESSAGES)

    def consume(stream):
        finish(ingest.start_consumer(stream, warehouse, now=lambda: NOW))

    consume(landing.deliver(rows[::2]))
    with crash_after_writing("agg_hourly_stats"):
        consume(landing.deliver(rows[1::2]))
    consume(landing.stream())
    consume(landing.stream())

    decoded_df = messages.decode_messages(builders.logged(spark, rows))
    fact_df = build_fact(messages.raw_rows(decoded_df, feeds.STATUS, NOW))
    assert_same_rows(warehouse.fact.read(), fact_df)
    assert_same_rows(
        warehouse.hourly.read(), hourly_stats(fact_df, NOW).select(*schemas.HOURLY)
    )
    dimension_df = build_dimension(messages.raw_rows(decoded_df, feeds.INFO, NOW))
    assert_same_rows(warehouse.dimension.read(), dimension_df)
    report_df = messages.consumption_report(
        warehouse.raw_status.scan(),
        warehouse.raw_info.scan(),
        warehouse.unloaded_messages.read(),
    )
    assert values(report_df, "topic", "inserted", "rejected", "ignored") == [
        ("heartbeat", 0, 0, 1),
        ("station-info", 4, 0, 0),
        ("station-status", 40, 2, 0),
    ]


def test_hourly_stats_are_exact_when_every_batch_is_retried(spark, warehouse, polls):
    rows = generate_random_readings(90)
    for batch in (rows[:5], rows[5:50], rows[50:]):
        with crash_after_writing("agg_hourly_stats"):
            finish(
                ingest.start_hourly_stream(polls.deliver(batch), warehouse, lambda: NOW)
            )
        finish(ingest.start_hourly_stream(polls.stream(), warehouse, lambda: NOW))
    expected_df = hourly_stats(builders.make_fact_df(spark, rows), NOW).select(
        *schemas.HOURLY
    )
    assert_same_rows(warehouse.hourly.read(), expected_df)


def test_running_stream_picks_up_new_files(warehouse, polls):
    query = ingest.start_fact_stream(
        polls.deliver([make_reading()]), warehouse, drain=False
    )
    try:
        polls.deliver([make_reading(time=0)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.fact.read(), "last_reported") == [(0,), (T0,)]


def test_timed_run_writes_pending_rows_before_stopping(spark, warehouse, tmp_path):
    landing = LandingDir(spark, tmp_path / "log", schemas.TOPIC_MESSAGES)
    stream = landing.deliver(builders.message({"station_id": n}, n) for n in range(3))
    run_for(
        lambda drain: ingest.start_consumer(stream, warehouse, drain=drain), seconds=1.5
    )
    assert warehouse.raw_status.read().count() == 3
    assert values(warehouse.hourly.read(), "nb_measurements") == [(1,)] * 3


def test_reports_are_deduplicated_without_a_time_limit(warehouse, polls):
    first_batch = [make_reading(), make_reading(time=0)] * 2
    finish(stations.start_distinct_reports(polls.deliver(first_batch), warehouse))
    later_batch = [
        make_reading(polled=T0 + 200 * DAY, bikes=9),
        make_reading(""),
        make_reading(time=0),
        make_reading(time=5),
    ]
    with crash_after_writing("station_reports"):
        finish(stations.start_distinct_reports(polls.deliver(later_batch), warehouse))
    finish(stations.start_distinct_reports(polls.stream(), warehouse))
    reports_df = warehouse.table(stations.REPORTS).read()
    assert values(reports_df, "station_id", "last_reported") == [
        ("", T0),
        *(("1", time) for time in (0, 5, T0)),
    ]


def test_late_row_is_counted_but_does_not_overwrite_live_state(warehouse, polls):
    finish(
        stations.start_live_state(
            polls.deliver([make_reading(bikes=7), make_reading("2")]), warehouse
        )
    )
    with crash_after_writing("live_station_state"):
        finish(
            stations.start_live_state(
                polls.deliver([make_reading(time=T0 - 1, bikes=9)]), warehouse
            )
        )
    finish(stations.start_live_state(polls.stream(), warehouse))
    live_state_df = warehouse.table(stations.LIVE_STATE).read()
    assert values(
        live_state_df, "station_id", "num_bikes_available", "readings_seen"
    ) == [
        ("1", 7, 2),
        ("2", 5, 1),
    ]


def test_station_state_persists_across_inactivity_and_crash(spark, warehouse, polls):
    station_info_df = get_latest_info(
        builders.raw_info(spark, [builders.make_station_info()])
    )

    def run_state_changes(stream):
        finish(stations.start_state_changes(stream, lambda: station_info_df, warehouse))

    run_state_changes(
        polls.deliver([make_reading(), make_reading(time=T0 + 1, bikes=0, docks=0)])
    )
    run_state_changes(polls.deliver([make_reading("2", T0 + 2, docks=0)]))
    later_batch = [
        make_reading(),
        make_reading(time=T0 + 50 * DAY, bikes=0),
        make_reading(time=T0 + 51 * DAY),
    ]
    with crash_after_writing("even", "odd"):
        run_state_changes(polls.deliver(later_batch))
    run_state_changes(polls.stream())
    changes_df = warehouse.table(stations.STATE_CHANGES).read()
    assert values(
        changes_df, "changed_at", "station_name", "old_state", "new_state"
    ) == [
        (at(T0 + 1), "Mill Lane", "normal", "empty"),
        (at(T0 + 2), "", "normal", "full"),
        (at(T0 + 51 * DAY), "Mill Lane", "empty", "normal"),
    ]


def test_hourly_window_closes_exactly_two_hours_after_its_end(warehouse, polls):
    def ingest_and_get_closed_hours(*rows):
        finish(*closed_hours.start_closed_hours(polls.deliver(rows), warehouse))
        closed_df = warehouse.table(closed_hours.CLOSED_HOURS).read()
        return values(closed_df, "hour_timestamp", "nb_measurements")

    close_time = T0 + 3 * HOUR
    future_reading = make_reading(time=T0 + 900 * DAY, polled=T0)
    assert (
        ingest_and_get_closed_hours(
            make_reading(), future_reading, make_reading(time=close_time - 1)
        )
        == []
    )
    on_time_reading = make_reading(time=T0 + HOUR - 1, polled=close_time - 1)
    late_reading = make_reading(polled=close_time)
    assert ingest_and_get_closed_hours(
        on_time_reading, late_reading, make_reading("2", close_time)
    ) == [(at(T0), 2)]
    assert ingest_and_get_closed_hours(make_reading(time=close_time + 1)) == [
        (at(T0), 2)
    ]
    assert warehouse.table(closed_hours.UNTIMELY_READINGS).read().count() == 2


def test_streaming_alerts_match_batch_incidents(spark, warehouse, tmp_path):
    rng, rows = random.Random(11), []
    for series in range(30):
        idle_start = rng.randrange(1500)
        idle_duration = rng.choice((560, 600, 620, 700, 3000))
        for time in range(rng.randrange(15), 2400, rng.choice((10, 15, 140))):
            value = min(time, idle_start) + max(0, time - idle_start - idle_duration)
            rows.append(sample(time, value, instance=str(series)))
    landing = LandingDir(spark, tmp_path / "samples", schemas.METRIC_SAMPLES)
    for start, end in ((0, 900), (900, 916), (916, 1500), (1500, 2400)):
        stream = landing.deliver(
            row for row in rows if at(T0 + start) <= row["ts"] < at(T0 + end)
        )
        if start == 916:
            with crash_after_writing("even", "odd"):
                finish(alerts.start_alerts(stream, warehouse))
        finish(alerts.start_alerts(stream, warehouse))

    monitored_df = alert_rules.select_monitored_samples(
        builders.samples(spark, rows), alert_rules.RULES
    )
    expected = (
        alert_rules.find_incidents_in_monitored_samples(monitored_df, alert_rules.RULES)
        .join(
            monitored_df.groupBy("series").agg(F.max("ts").alias("last_sample")),
            "series",
        )
        .filter("fired_at < last_sample")
        .select(*alerts.FIRED_ALERTS.schema)
        .toArrow()
    )
    assert expected.num_rows > 10
    assert_same_rows(warehouse.table(alerts.FIRED_ALERTS).read(), expected)


def test_replay_writes_all_rows_in_time_ordered_batches(spark, tmp_path):
    df = spark.range(90).selectExpr("id DIV 10 AS time")
    reader = spark.read.schema(df.schema).option("recursiveFileLookup", True)
    snapshots = [
        values(reader.parquet(str(tmp_path / "landing")), "time")
        for _ in replay_in_batches(df, F.col("time"), str(tmp_path), 3)
    ]
    assert snapshots == [values(df, "time")[:size] for size in (30, 60, 90)]
