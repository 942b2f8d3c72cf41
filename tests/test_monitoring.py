import random
from itertools import pairwise

import pytest

from docktide import schemas
from docktide.operators import alerts, collectors, dashboard, rates
from tests.builders import (
    HOUR,
    T0,
    at,
    make_df,
    collect_records,
    sample,
    samples,
    values,
)


def reference_rate(points, end, width):
    """Compute the expected sample count, increase and extrapolated rate for one window."""
    window_points = [
        (time, value) for time, value in points if end - width <= time <= end
    ]
    if len(window_points) < 2:
        return None
    increase = sum(
        curr - prev if curr >= prev else curr
        for (_, prev), (_, curr) in pairwise(window_points)
    )
    span = window_points[-1][0] - window_points[0][0]
    avg_interval = span / (len(window_points) - 1)
    boundary_gaps = [window_points[0][0] - (end - width), end - window_points[-1][0]]
    if increase > 0:
        boundary_gaps[0] = min(boundary_gaps[0], span * window_points[0][1] / increase)
    extrapolation = sum(
        avg_interval / 2 if gap >= 1.1 * avg_interval else gap for gap in boundary_gaps
    )
    return (
        len(window_points),
        increase,
        pytest.approx(increase * (span + extrapolation) / span / width),
    )


def test_counter_reset_adds_post_reset_value_to_increase(spark):
    rows = [sample(*point) for point in ((5, 100), (20, 110), (35, 5), (50, 15))]
    rate_rows = collect_records(rates.counter_rates(samples(spark, rows), width=60))
    (row,) = (row for row in rate_rows if row["eval_time"] == at(T0 + 60))
    assert (row["samples"], row["increase"], row["rate"]) == (
        4,
        25,
        pytest.approx(25 / 45),
    )


@pytest.mark.parametrize("width", [15, 60, 300])
def test_rates_match_reference_across_window_boundaries_gaps_and_blocks(spark, width):
    rng, points, time, value = random.Random(width), [], -2000, 0
    for _ in range(150):
        time += rng.choice(
            (0.5, 2, 2.5, 10, 15, 15 - time % 15, 15 - time % 15, 45, width)
        )
        value = rng.choice((value, value + 1, value + 7, value + 7, rng.randrange(3)))
        points.append((time, value))
    rows = [sample(*point, a="1", b="2") for point in points]
    rows += [sample(time, value - 1, b="2", a="1") for time, value in points[::3]]
    rows += [sample(time + 0.25, None, a="1", b="2") for time, _ in points[::5]]

    rates_df = rates.counter_rates(samples(spark, rows), width)
    expected = (
        (end, reference_rate(points, end, width)) for end in range(-2010, 4 * HOUR, 15)
    )
    assert values(rates_df, "series", "eval_time", "samples", "increase", "rate") == [
        ("a=1,b=2", at(T0 + end), *stats) for end, stats in expected if stats
    ]


@pytest.mark.parametrize("spike", [1e20, float("inf")])
def test_outlier_affects_only_windows_containing_it(spark, spike):
    rows = [
        sample(time, spike if time == 100 else time / 10) for time in range(0, 1500, 10)
    ]
    increases = dict(
        values(rates.counter_rates(samples(spark, rows)), "eval_time", "increase")
    )
    assert increases[at(T0 + 390)] >= spike
    assert {increases[at(T0 + end)] for end in range(420, 1500, 30)} == {30}
    assert alerts.compute_alert_states(
        samples(spark, rows), alerts.CONSUMER_INACTIVE
    ).isEmpty()


def test_window_width_must_be_multiple_of_step(spark):
    with pytest.raises(ValueError, match="multiple"):
        rates.counter_rates(samples(spark, []), width=100)


def test_quantiles_are_interpolated_within_their_bucket(spark):
    histograms = {
        "busy": {"0.1": 20, "0.25": 60, "0.5": 90, "+Inf": 100},
        "idle": {"0.1": 0, "+Inf": 0},
        "no total": {"0.1": 1},
        "only total": {"+Inf": 1},
    }
    rows = [
        {"series": series, "eval_time": 0, "le": le, "rate": rate}
        for series, buckets in histograms.items()
        for le, rate in buckets.items()
    ]
    schema = {"series": "string", "eval_time": "int", "le": "string", "rate": "double"}
    quantiles_df = dashboard.bucket_quantiles(make_df(spark, schema, rows))
    assert values(quantiles_df, "series", "p50", "p95") == [
        ("busy", pytest.approx(0.2125), 0.5),
        ("idle", None, None),
    ]


def test_alert_is_pending_until_hold_duration_elapses(spark):
    rows = [
        sample(time, 1000 + time * rate, metric, table=table)
        for time in range(-75, 301, 15)
        for metric, table, rate in (
            ("insertion_errors_total", "failing", 1),
            ("rows_inserted_total", "failing", 3),
            ("insertion_errors_total", "at the limit", 1),
            ("rows_inserted_total", "at the limit", 9),
            ("insertion_errors_total", "unmatched", 1),
        )
    ]
    states = collect_records(
        alerts.compute_alert_states(samples(spark, rows), alerts.HIGH_ERROR_RATE),
        "eval_time",
    )
    activations = {(row["series"], row["active_since"]) for row in states}
    assert activations == {("table=failing", at(T0 - 60))}
    assert [row["state"] for row in states[:10]] == ["pending"] * 8 + ["firing"] * 2
    assert states[0]["error_ratio"] == pytest.approx(0.25)


def test_reason_change_does_not_resolve_incident(spark):
    rows = [
        sample(time, max(time, 200), "api_calls_total") for time in range(0, 600, 10)
    ]
    rows += [sample(time, time, "api_errors_total") for time in range(100, 600, 10)]
    states_df = alerts.compute_alert_states(samples(spark, rows), alerts.API_DOWN)
    assert values(
        states_df.select("reason", "active_since").distinct(), "reason", "active_since"
    ) == [
        ("errors", at(T0 + 15)),
        ("no_calls", at(T0 + 15)),
    ]
    incidents_df = alerts.alert_incidents(samples(spark, rows))
    assert values(incidents_df, "alert", "fired_at") == [("APIDown", at(T0 + 315))]


def test_stale_series_does_not_trigger_alert(spark):
    rows = [sample(time, time if time < 100 else None) for time in range(0, 900, 10)]
    assert alerts.compute_alert_states(
        samples(spark, rows), alerts.CONSUMER_INACTIVE
    ).isEmpty()


def test_counters_deduplicate_events_and_forward_fill_when_idle(spark):
    events = [(1, -50, 2.0), (1, -50, 2.0), (2, 10, 3.0), (3, 10.5, None), (4, 31, 9.0)]
    rows = [
        sample(time, None, "api_calls_total") | {"event_id": event_id, "amount": amount}
        for event_id, time, amount in events
    ]
    events_df = make_df(spark, schemas.COLLECTOR_EVENTS, rows)
    series_df = collectors.counter_series(events_df, at(T0), at(T0 + 30))
    assert [row["counter_value"] for row in collect_records(series_df, "ts")] == [
        2,
        5,
        5,
        5,
    ]


def test_buffer_colour_thresholds_are_inclusive(spark):
    rows = [
        sample(0, size, "buffer_size", buffer_type=str(size))
        for size in (49, 50, 89, 90)
    ]
    future_sample = sample(1, 0, "buffer_size", buffer_type="90")
    levels = collect_records(
        dashboard.buffer_levels(samples(spark, [*rows, future_sample]), at(T0)),
        "series",
    )
    assert [row["colour"] for row in levels] == ["green", "yellow", "yellow", "red"]
