import math
import random

import pytest

from docktide.operators import dimension, joins
from docktide.operators.zones import assign_zones
from tests.builders import (
    DAY,
    T0,
    at,
    make_fact_df,
    make_station_info,
    raw_info,
    make_reading,
    values,
    zone,
    zones,
)

OPEN_VALID_TO = at(4_102_358_400)


def test_reverted_name_creates_third_version(spark):
    rows = [
        make_station_info(polled=T0 + index * DAY, name=name)
        for index, name in enumerate("AABA")
    ]
    history_df = dimension.station_history(raw_info(spark, rows * 2))
    assert values(history_df, "valid_from", "valid_to", "name", "is_current") == [
        (at(T0), at(T0 + 2 * DAY), "A", 0),
        (at(T0 + 2 * DAY), at(T0 + 3 * DAY), "B", 0),
        (at(T0 + 3 * DAY), OPEN_VALID_TO, "A", 1),
    ]


def test_same_poll_ties_select_whole_row_by_code_point_order(spark):
    rows = [
        make_station_info(name="Z", capacity=50),
        make_station_info(name="Ａ", capacity=40),
        make_station_info(name="\U0001f6b2", capacity=10),
        make_station_info(polled=T0 - 1, name="\U0001f6b3"),
    ]
    assert values(
        dimension.get_latest_info(raw_info(spark, rows), ["capacity"]), "capacity"
    ) == [(10,)]


def test_payment_flag_requires_exact_array_element(spark):
    # The malformed strings are synthetic test data.
    matching = ['["CREDITCARD"]', '[ "KEY", 1, {}, "CREDITCARD" ]']
    non_matching = [
        '["creditcard"]',
        '["NO_CREDITCARD"]',
        '"CREDITCARD"',
        '["CREDITCARD"',
        "",
        "[null]",
    ]
    info_df = raw_info(
        spark,
        [make_station_info(rental_methods=text) for text in matching + non_matching],
    )
    flags = dict(
        values(dimension.with_payment_flag(info_df), "rental_methods", "has_creditcard")
    )
    assert flags == dict.fromkeys(matching, 1) | dict.fromkeys(non_matching, 0)


@pytest.mark.parametrize("span", [8, 50, DAY])
def test_as_of_join_matches_version_valid_at_reading_time(spark, span):
    rng = random.Random(5)
    starts = {
        "busy": range(20, 90),
        "calm": sorted(rng.sample(range(200), 4)),
        "unlisted": [],
    }
    info_rows = [
        make_station_info(key, T0 + start, str(start))
        for key in starts
        for start in starts[key]
    ]
    rows = [
        make_reading(key, T0 + offset) for key in starts for offset in range(-3, 220)
    ]
    versions_df = dimension.station_history(raw_info(spark, info_rows))
    joined_df = joins.join_as_of(
        make_fact_df(spark, rows), versions_df, ["name"], span=span
    )

    def get_expected_name(row):
        prior_starts = [
            start
            for start in starts[row["station_id"]]
            if T0 + start <= row["last_reported"]
        ]
        return str(prior_starts[-1]) if prior_starts else None

    assert values(joined_df, "station_id", "last_reported", "name") == [
        (row["station_id"], row["last_reported"], get_expected_name(row))
        for row in rows
    ]


def test_capacity_rates_are_null_for_zero_or_missing_capacity(spark):
    info_rows = [make_station_info(capacity=30), make_station_info("2", capacity=0)]
    stations_df = dimension.get_latest_info(raw_info(spark, info_rows))
    fact_df = make_fact_df(
        spark, [make_reading(station_id, bikes=0, docks=20) for station_id in "123"]
    )
    rates_df = joins.with_capacity_rates(fact_df, stations_df)
    assert values(rates_df, "station_id", "capacity_availability_rate") == [
        ("1", 2 / 3),
        ("2", None),
        ("3", None),
    ]


def test_assign_zones_matches_brute_force_for_any_zone_size(spark):
    rng = random.Random(6)
    boxes = [
        (-math.inf, math.inf, 0.0, 600.0),
        (1.0, 0.0, 0.0, 1.0),
        (0.0, 1e-12, 0.0, 1e-12),
    ]
    for size in [0.125, 0.25, 0.3, 1.0, 5.0] * 8:
        lat, lon = rng.randint(-16, 16) / 8, rng.randint(-16, 16) / 8
        boxes += [(lat, lat + size, lon, lon + size / 2)] * rng.randint(1, 2)
    rng.shuffle(boxes)
    points = [(rng.randint(-20, 20) / 8, rng.randint(-20, 20) / 8) for _ in range(200)]
    points += [(0.0, 0.0), (1e9, 599.0), (1e9, 600.0)]

    def get_expected_assignment(index, lat, lon):
        contains_point = [
            south <= lat < north and west <= lon < east
            for south, north, west, east in boxes
        ]
        zone_ids = [
            zone_id for zone_id, is_inside in enumerate(contains_point) if is_inside
        ]
        return str(index), len(zone_ids), min(zone_ids, default=None)

    info_rows = [
        make_station_info(str(index), lat=lat, lon=lon)
        for index, (lat, lon) in enumerate(points)
    ]
    zones_df = zones(spark, [zone(index, *box) for index, box in enumerate(boxes)])
    assigned_df = assign_zones(raw_info(spark, info_rows), zones_df, ["station_id"])
    assert values(assigned_df, "station_id", "matching_zones", "zone_id") == sorted(
        get_expected_assignment(index, *point) for index, point in enumerate(points)
    )


def test_district_is_null_without_zones(spark):
    dimension_df = dimension.build_dimension(
        raw_info(spark, [make_station_info()]), zones(spark, [])
    )
    assert values(dimension_df, "station_id", "arrondissement") == [("1", None)]
