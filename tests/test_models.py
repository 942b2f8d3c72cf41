import math
import random

import numpy as np
import pytest

from docktide.operators import forecasts, profiles, trips
from docktide.operators.areas import assign_walking_areas
from docktide.operators.components import connected_components
from tests.builders import (
    DAY,
    DAY0,
    HOUR,
    T0,
    at,
    make_fact_df,
    make_station_info,
    raw_info,
    make_reading,
    collect_records,
    values,
)

DEGREES_PER_METRE = 1 / 111_194.93  # along a great circle


def make_stations_df(spark, points):
    rows = [
        make_station_info(f"{index:04}", lat=lat, lon=lon)
        for index, (lat, lon) in enumerate(points)
    ]
    return raw_info(spark, rows)


def reference_areas(points):
    """Compute the expected areas using pairwise haversine distances and min-label propagation."""
    lat, lon = np.radians(points).T
    haversines = np.sin((lat[:, None] - lat) / 2) ** 2
    haversines += (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    adjacency = 2 * 6_371_000 * np.arcsin(np.sqrt(haversines.clip(0, 1))) <= 500
    areas = np.arange(len(points))
    while (
        (next_areas := np.where(adjacency, areas, len(points)).min(axis=1)) != areas
    ).any():
        areas = next_areas
    return [
        (f"{n:04}", f"{area:04}", (areas == area).sum()) for n, area in enumerate(areas)
    ]


def test_walking_areas_match_brute_force_reference(spark):
    rng = random.Random(7)
    points = [(48 + rng.random() * 0.06, 2 + rng.random() * 0.09) for _ in range(200)]
    points += [
        (10.0, 179.999),
        (10.0, -179.999),
        (89.999, 0.0),
        (89.999, 180.0),
        points[0],
    ]
    points += [(-30 + metres * DEGREES_PER_METRE, 5.0) for metres in (0, 499.9, 1000)]
    areas_df = assign_walking_areas(
        make_stations_df(spark, [*points, (0.0, 0.0), (91.0, 2.0), (math.nan, 2.0)])
    )
    assert values(areas_df, *areas_df.columns) == reference_areas(points)


@pytest.mark.parametrize("radius", [503.0, 512.0])
def test_walking_areas_handle_dense_clusters_near_distance_threshold(spark, radius):
    def make_ring_points(metres, count):
        angles = np.linspace(0, 2 * math.pi, count, endpoint=False)
        return [
            (
                metres * DEGREES_PER_METRE * math.sin(a),
                20 + metres * DEGREES_PER_METRE * math.cos(a),
            )
            for a in angles
        ]

    points = make_ring_points(4.0, 400) + make_ring_points(radius, 400)
    areas_df = assign_walking_areas(make_stations_df(spark, points))
    assert values(areas_df, *areas_df.columns) == reference_areas(points)


def test_long_chain_forms_single_component(spark):
    edges_df = (
        spark.range(300).where("id <> 200").selectExpr("id AS one", "id + 1 AS other")
    )
    sizes_df = connected_components(edges_df).groupBy("component").count()
    assert values(sizes_df, "count") == [(100,), (201,)]


def make_bike_change_readings(station_id, delta):
    return [
        make_reading(station_id, T0, 50),
        make_reading(station_id, T0 + 60, 50 + delta),
    ]


def collect_flows(spark, readings, points):
    flows_df = trips.origin_destination_flows(
        make_fact_df(spark, readings), make_stations_df(spark, points)
    )
    return values(flows_df, "origin_id", "destination_id", "bikes")


def test_flows_prefer_nearby_stations_and_leave_only_net_imbalance_unmatched(spark):
    points = [
        (45 + metres * DEGREES_PER_METRE, 3.0) for metres in (0, 1, 9000, 9001, 90_000)
    ]
    points += [(10 + metres * DEGREES_PER_METRE, 3.0) for metres in (0, 3_100)] + [
        (20.0, 3.0)
    ] * 5
    deltas = [-10, 10, 10, -10, -4, -10, 10, -12, 3, 3, 3, 3]
    rows = [
        row
        for n, delta in enumerate(deltas)
        for row in make_bike_change_readings(f"{n:04}", delta)
    ]
    assert collect_flows(
        spark, rows + make_bike_change_readings("unlisted", 3), points
    ) == [
        (None, "unlisted", 3),
        ("0000", "0001", 10),
        ("0003", "0002", 10),
        ("0004", None, 4),
        ("0005", "0006", 10),
        *(("0007", f"{n:04}", 3) for n in range(8, 12)),
    ]


def test_flows_maximise_matched_bikes_per_town(spark):
    rng, points, counts, max_matches = random.Random(13), [], [], 0
    for town in range(60):
        town_counts = [
            rng.choices((0, 1, 2, 5, 9, 40), k=2) for _ in range(rng.randint(1, 7))
        ]
        departures, arrivals = map(sum, zip(*town_counts))
        max_matches += min(
            departures, arrivals, departures + arrivals - max(map(sum, town_counts))
        )
        points += [
            (1 + town + rng.choice((0, 5, 2000, 9000)) * DEGREES_PER_METRE, 3.0)
            for _ in town_counts
        ]
        counts += town_counts
    rows = [
        make_reading(f"{n:04}", T0 + step, bikes)
        for n, (departures, arrivals) in enumerate(counts)
        for step, bikes in enumerate((50, 50 - departures, 50 - departures + arrivals))
    ]
    flows = collect_flows(spark, rows, points)
    assert (
        sum(bikes for origin, destination, bikes in flows if origin and destination)
        == max_matches
    )
    assert len({flow[:2] for flow in flows if flow[0] != flow[1]}) == len(flows)
    for n, observed in enumerate(counts):
        assert [
            sum(flow[2] for flow in flows if flow[endpoint] == f"{n:04}")
            for endpoint in (0, 1)
        ] == observed


def test_flows_avoid_all_pairs_matching_for_dense_stations(spark):
    rows = [
        row
        for n in range(1600)
        for row in make_bike_change_readings(f"{n:04}", 10 if n % 2 else -10)
    ]
    stations_df = make_stations_df(spark, [(45.0, 3.0), (45.01, 3.0)] * 800)
    flows_pdf = (
        trips.origin_destination_flows(make_fact_df(spark, rows), stations_df)
        .toPandas()
        .dropna()
    )
    assert len(flows_pdf) < 1600
    for endpoint in ("origin_id", "destination_id"):
        np.testing.assert_allclose(flows_pdf.groupby(endpoint).bikes.sum(), [10] * 800)


def test_clustering_separates_home_and_office_stations(spark):
    rows = [
        make_reading(
            f"{kind} {n}",
            T0 + hour * HOUR,
            15 + n if (9 <= hour < 21) == daytime_peak else n,
            10,
        )
        for kind, daytime_peak in (("home", False), ("office", True))
        for n in range(4)
        for hour in range(24)
    ]
    assignments = collect_records(
        profiles.profile_clusters(make_fact_df(spark, rows), clusters=2), "station_id"
    )
    assert [row["cluster_id"] for row in assignments] in (
        [0] * 4 + [1] * 4,
        [1] * 4 + [0] * 4,
    )


@pytest.mark.parametrize("stations", [0, 1, 3])
def test_fewer_stations_than_clusters(spark, stations):
    clusters_df = profiles.profile_clusters(
        make_fact_df(spark, [make_reading(str(n)) for n in range(stations)])
    )
    assert values(clusters_df, "distance") == [(0.0,)] * stations


@pytest.mark.parametrize(
    "predict", [forecasts.occupancy_forecast, forecasts.stockout_risk]
)
def test_prediction_has_no_leakage_from_target_hour_or_later(spark, predict):
    rng, noon = random.Random(8), T0 + 12 * HOUR
    times = range(T0 - 5 * DAY, T0 + 2 * DAY, 900)
    rows = [make_reading("1", time, rng.randrange(6)) for time in times]
    overrides = {"num_bikes_available": 30}
    modified_rows = [
        row | overrides if row["last_reported"] >= noon else row for row in rows
    ]

    def predict_through_noon(readings):
        predictions_df = predict(make_fact_df(spark, readings), DAY0)
        return [
            value
            for _, value in values(
                predictions_df, "hour_timestamp", predictions_df.columns[-1]
            )[:13]
        ]

    assert predict_through_noon(modified_rows) == pytest.approx(
        predict_through_noon(rows)
    )


@pytest.mark.parametrize(
    "predict", [forecasts.occupancy_forecast, forecasts.stockout_risk]
)
@pytest.mark.parametrize("history", [[], [3, 3, 3], [3, 3, 0], [0, 3, 0, 3]])
def test_prediction_handles_sparse_or_empty_history(spark, predict, history):
    rows = [
        make_reading("1", T0 - DAY + n * HOUR, bikes) for n, bikes in enumerate(history)
    ]
    predictions_df = predict(
        make_fact_df(
            spark, [*rows, make_reading(bikes=-1), make_reading(time=T0 + HOUR)]
        ),
        DAY0,
    )
    ((hour, prediction),) = values(
        predictions_df, "hour_timestamp", predictions_df.columns[-1]
    )
    assert hour == at(T0 + HOUR) and 0 <= prediction <= 1
