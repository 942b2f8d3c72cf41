"""Validate each named plan against its reference SQL or, for estimates, its error bounds."""

import importlib
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from docktide.plans import (
    feeds,
    indicators,
    inputs,
    layers,
    layers_sql,
    models,
    monitoring,
    reports,
    streams,
)
from docktide.plans.catalog import discover_plans
from docktide.plans.inputs_sql import CHANGES, READINGS
from docktide.plans.streams_sql import DISTINCT_REPORTS
from docktide.sources.extract import read_extract
from tests.comparison import assert_same_rows, data_dir, run_sql
from tests.odd_extracts import write_edge_case_extracts

PLANS = discover_plans()
READ_ONLY = discover_plans(reports, indicators, monitoring)


def get_reference_sql(name):
    return getattr(
        importlib.import_module(f"{PLANS[name].__module__}_sql"), name.upper(), None
    )


@pytest.fixture
def small():
    return data_dir("sf0.001")


@pytest.fixture
def medium():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory):
    return write_edge_case_extracts(spark, tmp_path_factory.mktemp("odd"))


def table(sql, input_dir):
    return run_sql(sql, input_dir).to_pandas()


def assert_rank_within(estimate, population, quantile, relative_error):
    population = np.asarray(population)
    assert estimate in population
    assert (population < estimate).sum() <= (quantile + relative_error) * len(
        population
    ) + 1
    assert (population <= estimate).sum() >= (quantile - relative_error) * len(
        population
    ) - 1


@pytest.mark.parametrize(
    "name", [name for name in READ_ONLY if get_reference_sql(name)]
)
def test_report_matches_reference_sql(spark, small, name):
    assert_same_rows(PLANS[name](spark, small), run_sql(get_reference_sql(name), small))


@pytest.mark.parametrize("name", [name for name in PLANS if get_reference_sql(name)])
def test_plan_matches_reference_sql_on_edge_cases(spark, odd, name, tmp_path):
    if name == "self_monitoring_run":
        # Counters are sampled every ten seconds, so compress decades of fetch times into an hour.
        fetches_df = read_extract(spark, odd, "feed_fetches")
        fetches_df = fetches_df.withColumn(
            "fetched_at", F.pmod("fetched_at", F.lit(3_001))
        )
        fetches_df.write.parquet(f"{tmp_path}/feed_fetches.parquet")
        ignore_fetches = shutil.ignore_patterns("feed_fetches.parquet")
        odd = str(
            shutil.copytree(odd, tmp_path, ignore=ignore_fetches, dirs_exist_ok=True)
        )
    assert_same_rows(PLANS[name](spark, odd), run_sql(get_reference_sql(name), odd))


def test_plans_without_reference_sql_have_dedicated_tests():
    plans_without_sql = [name for name in PLANS if not get_reference_sql(name)]
    untested_plans = [
        name for name in plans_without_sql if f"test_{name}" not in globals()
    ]
    assert untested_plans == []


def test_station_dimension_build(spark, small):
    dimension_df = layers.station_dimension_build(spark, small)
    expected = run_sql(layers_sql.STATION_DIMENSION_WITHOUT_KEY, small)
    assert_same_rows(dimension_df.drop("station_key"), expected)
    assert (
        dimension_df.agg(F.count_distinct("station_key")).first()[0]
        == expected.num_rows
    )


def test_reading_dedup_stream(spark, small):
    deduped_df = streams.reading_dedup_stream(spark, small)
    assert_same_rows(
        deduped_df.select("station_id", "last_reported"),
        run_sql(DISTINCT_REPORTS, small),
    )
    assert deduped_df.exceptAll(
        inputs.raw_status(spark, small).select(*deduped_df.columns)
    ).isEmpty()


def test_raw_preview(spark, small):
    preview_df = reports.raw_preview(spark, small)
    assert preview_df.count() == 10
    assert preview_df.exceptAll(inputs.raw_status(spark, small)).isEmpty()


def test_approx_station_coverage(spark, medium):
    exact_pdf = table(
        """
        WITH polls AS (
            SELECT station_id, make_timestamp(ingestion_timestamp * 1000000)::DATE AS date
            FROM raw_station_status
        )
        SELECT date, count(*) AS readings, count(DISTINCT station_id) AS stations_day,
               (SELECT count(DISTINCT station_id) FROM polls AS week
                WHERE week.date BETWEEN polls.date - 6 AND polls.date) AS stations_week
        FROM polls GROUP BY date ORDER BY date
        """,
        medium,
    )
    approx_pdf = (
        indicators.approx_station_coverage(spark, medium).orderBy("date").toPandas()
    )
    assert approx_pdf[["date", "readings"]].equals(exact_pdf[["date", "readings"]])
    for name in ("stations_day", "stations_week"):
        assert (
            abs(approx_pdf[name] - exact_pdf[name])
            <= np.maximum(2, 0.05 * exact_pdf[name])
        ).all()


def test_approx_occupancy_quantiles(spark, medium):
    readings_pdf = table(
        f"WITH {READINGS} SELECT station_id, occupancy FROM readings", medium
    )
    occupancy_by_station = dict(list(readings_pdf.groupby("station_id").occupancy))
    estimates = indicators.approx_occupancy_quantiles(spark, medium).collect()
    assert len(estimates) == len(occupancy_by_station)
    for row in estimates:
        assert row.readings == len(occupancy_by_station[row.station_id])
        for name, quantile in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            assert_rank_within(
                row[name], occupancy_by_station[row.station_id], quantile, 0.01
            )


def test_approx_latency_percentiles(spark, medium):
    fetches_pdf = table(
        """SELECT contains(url, 'status') AS is_status, fetched_at // 3600 * 3600 AS hour,
                  elapsed_seconds FROM feed_fetches WHERE elapsed_seconds IS NOT NULL""",
        medium,
    )
    groups = dict(list(fetches_pdf.groupby(["is_status", "hour"]).elapsed_seconds))
    estimates = feeds.approx_latency_percentiles(spark, medium).toArrow().to_pylist()
    assert len(estimates) == len(groups)
    for row in estimates:
        latencies = groups[
            row["endpoint"] == "station_status", row["hour_timestamp"].timestamp()
        ]
        assert row["calls"] == len(latencies)
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert_rank_within(row[name], latencies, quantile, 0.005)


def test_origin_destination_flows(spark, medium):
    observed_pdf = table(
        f"""WITH {CHANGES}
        SELECT station_id, sum(greatest(-change, 0))::DOUBLE AS origin_id,
               sum(greatest(change, 0))::DOUBLE AS destination_id FROM changes GROUP BY 1""",
        medium,
    ).set_index("station_id")
    flows_pdf = models.origin_destination_flows(spark, medium).toPandas()
    for endpoint in ("origin_id", "destination_id"):
        totals = (
            flows_pdf.groupby(endpoint)
            .bikes.sum()
            .reindex(observed_pdf.index, fill_value=0)
        )
        np.testing.assert_allclose(totals, observed_pdf[endpoint], atol=1e-6)
    matched_pdf = flows_pdf.dropna()
    assert (flows_pdf.bikes > 0).all() and (
        matched_pdf.origin_id != matched_pdf.destination_id
    ).all()

    # Matches within a town (a connected component of flows) are bounded by its departures, by its
    # arrivals, and by the constraint that its busiest station cannot be matched to itself.
    towns = []
    for origin, destinations in matched_pdf.groupby("origin_id").destination_id:
        town = {origin, *destinations}
        town = town.union(*(other for other in towns if other & town))
        towns = [town, *(other for other in towns if not other & town)]
    town_counts = [observed_pdf.loc[list(town)] for town in towns]
    max_matches = sum(
        min(*pdf.sum(), pdf.values.sum() - pdf.sum(axis=1).max()) for pdf in town_counts
    )
    assert sum(map(len, towns)) > 0.9 * len(observed_pdf)
    assert matched_pdf.bikes.sum() == max_matches


def test_station_profile_clusters(spark, medium):
    readings_pdf = table(
        f"WITH {READINGS} SELECT station_id, hour, occupancy FROM readings", medium
    )
    station_means = readings_pdf.groupby("station_id").occupancy.mean()
    hourly_pdf = readings_pdf.pivot_table("occupancy", "station_id", "hour")
    profiles_pdf = hourly_pdf.apply(lambda column: column.fillna(station_means))
    clusters_pdf = (
        models.station_profile_clusters(spark, medium)
        .toPandas()
        .set_index("station_id")
    )
    clusters_pdf = clusters_pdf.loc[profiles_pdf.index]

    centroids_pdf = profiles_pdf.groupby(clusters_pdf.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        profiles_pdf.values - centroids_pdf.loc[clusters_pdf.cluster_id].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles_pdf.values[:, None] - centroids_pdf.values, axis=2
    ).min(axis=1)
    quartiles = np.array_split(
        profiles_pdf.loc[station_means.sort_values(kind="stable").index].values, 4
    )
    np.testing.assert_allclose(clusters_pdf.avg_occupancy_rate, station_means)
    np.testing.assert_allclose(clusters_pdf.distance, assigned_dist, atol=1e-9)
    assert set(clusters_pdf.cluster_id) <= {0, 1, 2, 3}
    assert (assigned_dist <= nearest_dist + 1e-9).mean() >= 0.95
    assert (assigned_dist**2).sum() <= sum(
        ((group - group.mean(axis=0)) ** 2).sum() for group in quartiles
    )


def get_train_test_examples(input_dir):
    """Split station-hours with a preceding hour into train (earlier days) and test (last day)."""
    examples_pdf = table(
        f"""WITH {READINGS},
        hours AS (
            SELECT station_id, hour_timestamp, avg(occupancy) AS mean, max(bikes = 0)::INT AS empty
            FROM readings GROUP BY 1, 2
        )
        SELECT this.*, before.mean AS previous, this.hour_timestamp::DATE::VARCHAR AS day
        FROM hours AS this JOIN hours AS before ON this.station_id = before.station_id
        AND this.hour_timestamp = before.hour_timestamp + INTERVAL 1 HOUR ORDER BY 1, 2""",
        input_dir,
    )
    return (
        examples_pdf[examples_pdf.day < "2025-04-30"],
        examples_pdf[examples_pdf.day == "2025-04-30"],
    )


def test_occupancy_forecast(spark, medium):
    _, test_pdf = get_train_test_examples(medium)
    forecast = models.occupancy_forecast(spark, medium).orderBy(
        "station_id", "hour_timestamp"
    )
    forecast = forecast.toPandas()
    np.testing.assert_allclose(forecast.actual_occupancy, test_pdf["mean"], atol=1e-12)
    np.testing.assert_allclose(
        forecast.previous_occupancy, test_pdf.previous, atol=1e-12
    )
    assert forecast.predicted_occupancy.between(0, 1).all()
    model_error = np.linalg.norm(
        forecast.predicted_occupancy - forecast.actual_occupancy
    )
    assert model_error <= 0.95 * np.linalg.norm(
        forecast.previous_occupancy - forecast.actual_occupancy
    )


def test_stockout_risk(spark, medium):
    train_pdf, test_pdf = get_train_test_examples(medium)
    risk_pdf = (
        models.stockout_risk(spark, medium)
        .orderBy("station_id", "hour_timestamp")
        .toPandas()
    )
    assert list(risk_pdf.ran_empty) == list(test_pdf["empty"])
    assert risk_pdf.risk.between(0, 1).all()
    baseline_brier_score = (
        (train_pdf["empty"].mean() - risk_pdf.ran_empty) ** 2
    ).mean()
    assert (
        (risk_pdf.risk - risk_pdf.ran_empty) ** 2
    ).mean() <= 0.8 * baseline_brier_score
