from datetime import date

from docktide.operators.fact import build_fact, filter_last_days, filter_last_minutes
from tests.builders import (
    DAY,
    DAY0,
    HOUR,
    NOW,
    T0,
    at,
    make_fact_df,
    raw_status,
    make_reading,
    collect_records,
    values,
)


def column(spark, rows, *columns):
    indexed_rows = [
        row | {"ingestion_timestamp": index} for index, row in enumerate(rows)
    ]
    records = collect_records(make_fact_df(spark, indexed_rows), "ingestion_timestamp")
    return [tuple(row[name] for name in columns) for row in records]


def test_calendar_columns_default_to_utc(spark):
    timestamps = (1_700_000_000, T0 + 4 * DAY, T0 + 6 * DAY - 1, 0, -1)
    columns = ("measurement_date", "hour", "day_of_week", "is_weekend")
    assert column(
        spark, [make_reading(time=timestamp) for timestamp in timestamps], *columns
    ) == [
        (DAY0, 22, 2, 0),
        (date(2023, 11, 18), 0, 6, 1),
        (date(2023, 11, 19), 23, 7, 1),
        (date(1970, 1, 1), 0, 4, 0),
        (date(1969, 12, 31), 23, 3, 0),
    ]


def test_calendar_columns_support_local_time_zone(spark):
    fact_df = build_fact(
        raw_status(spark, [make_reading(time=T0 - HOUR)]), zone="Europe/Paris"
    )
    assert values(fact_df, "measurement_time", "measurement_date", "hour") == [
        (at(T0 - HOUR), DAY0, 0)
    ]


def test_bike_type_counts_sum_integer_values_of_exact_keys(spark):
    # The malformed strings are synthetic test data.
    cases = {
        '[{"mechanical": 3}, {"ebike": 2}]': (3, 2),
        '[{"mechanical":80,"ebike":0}]': (80, 0),
        '[{"mechanical": 9999}, {"ebike": 1234}]': (9999, 1234),
        '[{"mechanical":10000},{"ebike":9999}]': (10000, 9999),
        '[{"mechanical":9999},{"ebike":9999}]': (9999, 9999),
        '{"ebike":4,"mechanical":1}': (1, 4),
        '[{"ebike": 1}, 7, null, {"ebike": 2, "cargo": 9}, {"mechanical": -1}]': (
            -1,
            3,
        ),
        '[{"mechanical": "3"}, {"ebike": 2.0}, {"ebike": true}, {"ebike": 1}]': (0, 1),
        '[{"mechanical": 03}, {"ebike": 2}]': (0, 0),
        '[{"mechanical": 3}, {"ebike": 2}]x': (0, 0),
        '[{"mechanical": 3}, {"eb': (0, 0),
        '[{"Mechanical": 3, "EBIKE": 2}]': (0, 0),
        '[{"mechanical": 99999999999}, {"ebike": 2}]': (0, 2),
        **dict.fromkeys(("[]", "", "null", "unknown", '[[{"ebike": 1}]]'), (0, 0)),
    }
    rows = [make_reading(num_bikes_available_types=text) for text in cases]
    assert column(spark, rows, "num_bikes_mechanical", "num_bikes_electric") == [
        *cases.values()
    ]


def test_rates_and_state_flags(spark):
    cases = {
        (5, 15): (0.25, 0.75, 0, 0, 0),
        (0, 20): (0.0, 1.0, 1, 0, 0),
        (0, 0): (0.0, 0.0, 1, 1, 0),
        (16, 4): (0.8, 0.2, 0, 0, 0),
        (17, 3): (0.85, 0.15, 0, 0, 1),
        (1, -2): (0.0, 0.0, 0, 0, 0),
        (-1, 5): (-0.25, 1.25, 0, 0, 0),
    }
    rows = [make_reading(bikes=bikes, docks=docks) for bikes, docks in cases]
    columns = (
        "occupancy_rate",
        "availability_rate",
        "is_empty",
        "is_full",
        "is_critical",
    )
    assert column(spark, rows, *columns) == [*cases.values()]


def test_station_is_operational_when_renting_and_returning(spark):
    rows = [
        make_reading(is_installed=0),
        make_reading(is_renting=0),
        make_reading(is_returning=2),
    ]
    assert column(spark, rows, "is_operational") == [(1,), (0,), (0,)]


def test_extreme_values_do_not_fail_job(spark):
    max_int = 2**31 - 1
    rows = [
        make_reading(time=2**63 - 1, bikes=max_int, docks=max_int),
        make_reading(time=-(2**63)),
    ]
    fact_table = (
        make_fact_df(spark, rows)
        .selectExpr("*", "string(measurement_date) AS day")
        .toArrow()
    )
    assert fact_table["day"].to_pylist() == ["+294246-01-09", "-290307-12-22"]
    assert fact_table["occupancy_rate"].to_pylist() == [0.5, 0.25]


def test_date_cutoffs_are_inclusive_and_time_cutoffs_exclusive(spark):
    cutoff = int(NOW.timestamp()) - 300
    timestamps = (T0 - 7 * DAY - 1, T0 - 7 * DAY, cutoff, cutoff + 1, T0 + 900 * DAY)
    fact_df = make_fact_df(
        spark, [make_reading(time=timestamp) for timestamp in timestamps]
    )
    assert filter_last_days(fact_df, NOW, 7).count() == 4
    assert filter_last_minutes(fact_df, "last_reported", NOW, 5).count() == 2
