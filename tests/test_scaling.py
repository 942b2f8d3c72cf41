"""Test the physical plan properties required to scale to large and skewed inputs."""

import io
import re
from contextlib import contextmanager, redirect_stdout

import pytest

from docktide.operators import feeds, fetches
from docktide.operators.daily import daily_stats
from docktide.operators.dimension import get_latest_info, station_changes
from docktide.operators.fact import BIKES, build_fact
from docktide.operators.joins import join_as_of, join_current
from docktide.operators.movements import changes, aggregate_reading_segments
from docktide.plans import indicators, inputs, monitoring, reports
from docktide.plans.catalog import discover_plans
from tests.builders import T0, call, calls, document, make_station_info, raw_info
from tests.comparison import data_dir

PLANS = discover_plans(reports, indicators, monitoring)


def get_explain_output(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def explain_named_plan(spark, name) -> str:
    return get_explain_output(PLANS[name](spark, data_dir("sf0.001")))


@contextmanager
def configured(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, name):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "EvalPython|InPandas|Cartesian|Broadcast", explain_named_plan(spark, name)
        )


@pytest.mark.parametrize(
    "name",
    [
        "occupancy_by_hour",
        "best_hours",
        "empty_stations_now",
        "most_saturated_stations",
    ],
)
def test_lookback_filters_are_pushed_down_to_scan(spark, name):
    assert re.search(
        r"PushedFilters: .*GreaterThan\w*\(last_reported",
        explain_named_plan(spark, name),
    )


@pytest.mark.parametrize(
    "name",
    ["usage_pattern_by_hour", "most_saturated_stations", "least_reliable_stations"],
)
def test_report_scans_once_and_prunes_unused_rollup_columns(spark, name):
    plan = explain_named_plan(spark, name)
    assert len(re.findall(r"Location: .*raw_station_status", plan)) == 1
    assert "num_bikes_available_types" not in plan and "raw_message" not in plan


def test_daily_stats_use_one_scan_two_shuffles_and_no_join(spark):
    plan = get_explain_output(
        daily_stats(inputs.fact(spark, data_dir("sf0.001")), inputs.AS_OF)
    )
    assert [plan.count(marker) for marker in ("Location: ", ") Exchange", "Join")] == [
        1,
        2,
        0,
    ]


def test_station_stuck_at_epoch_zero_is_aggregated_across_tasks(spark):
    readings_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "'' AS station_id",
        "0L AS last_reported",
        "id * 10 AS ingestion_timestamp",
        f"id % 2 AS {BIKES}",
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        segments_df = aggregate_reading_segments(readings_df, [BIKES])
        task_totals_df = (
            segments_df.selectExpr("spark_partition_id() AS task", "readings")
            .groupBy("task")
            .sum()
        )
        assert max(row["sum(readings)"] for row in task_totals_df.collect()) < 20_000
        assert segments_df.selectExpr("count(*)", "max(size(edges))").first() == (
            250,
            2,
        )
        assert changes(readings_df, [BIKES]).selectExpr(
            f"sum({BIKES}_rises)"
        ).first() == (45_000,)


def test_all_alert_rules_share_one_scan(spark):
    assert (
        len(re.findall(r"Location: ", explain_named_plan(spark, "alert_incidents")))
        == 1
    )


def test_building_fact_from_fetches_requires_no_shuffle(spark):
    raw_df = fetches.station_records(
        calls(spark, [call(document({"station_id": 1}))]), feeds.STATUS
    )
    assert "Exchange" not in get_explain_output(build_fact(raw_df))


@pytest.mark.parametrize(
    "join",
    [
        lambda df, info_df: join_current(df, get_latest_info(info_df, ["capacity"])),
        lambda df, info_df: join_as_of(df, station_changes(info_df), ["capacity"]),
    ],
    ids=["current", "as of"],
)
def test_skewed_join_key_is_split_across_tasks(spark, join):
    readings_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "string(IF(id % 3 = 0, 1, id + 2)) AS station_id",
        f"{T0}L AS last_reported",
        "rand(1) AS x",
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_settings):
        joined_df = join(
            readings_df, raw_info(spark, [make_station_info()])
        ).selectExpr("count(capacity)", "max(x)")
        assert joined_df.collect()[0][0] == 30_000
        assert "skew=true" in get_explain_output(joined_df)
