"""Tasks and shuffles must stay small as the input grows. All test data is synthetic."""

import uuid

import pytest

from docktide.operators import hourly, movements, rates
from docktide.operators.fact import BIKES
from docktide.plans import feeds, indicators, layers
from docktide.session import apply_defaults
from tests import builders
from tests.builders import HOUR, NOW, T0, make_reading, values
from tests.test_scaling import get_explain_output

NOISE_EXPR = "array_join(transform(sequence(1, 256), n -> base64(unhex(sha2(id || ':' || n, 384)))), '')"


@pytest.fixture(scope="module")
def large_files(spark, tmp_path_factory):
    """Write extracts with the status and message files padded with noise to about 32 MB each."""
    data_dir = tmp_path_factory.mktemp("large")
    noise_df = spark.range(2_000, numPartitions=1).selectExpr(f"{NOISE_EXPR} AS noise")
    status_df = noise_df.crossJoin(
        builders.raw_status(spark, [make_reading(bikes=0)]).hint("broadcast")
    )
    messages_df = noise_df.crossJoin(
        builders.logged(spark, [builders.message({})]).hint("broadcast")
    )
    tables = {
        "raw_station_status": status_df.withColumn("raw_message", status_df["noise"]),
        "topic_messages": messages_df.withColumn(
            "msg_key", messages_df["noise"].cast("binary")
        ),
        "raw_station_info": builders.raw_info(spark, [builders.make_station_info()]),
        "city_zones": builders.zones(spark, [builders.zone(1, 48.0, 49.0, 2.0, 3.0)]),
    }
    for name, df in tables.items():
        writer = (
            df.drop("noise").coalesce(1).write.option("parquet.block.size", 1 << 20)
        )
        writer.parquet(f"{data_dir}/{name}.parquet", compression="none")
    return str(data_dir)


@pytest.fixture
def one_core(spark):
    """Return a session that partitions input by size alone, as Spark does for large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def get_max_stage_tasks(session, plan, data_dir) -> int:
    """Run a plan and return the highest task count of any stage. The plan must return one row."""
    context = session.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert len(plan(session, data_dir).collect()) == 1
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_daily_upsert_sorts_large_file_in_multiple_tasks(one_core, large_files):
    assert get_max_stage_tasks(one_core, layers.daily_stats_upsert, large_files) >= 4


def test_defaults_preserve_custom_max_partition_bytes(one_core):
    one_core.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    assert (
        apply_defaults(one_core).conf.get("spark.sql.files.maxPartitionBytes") == "64m"
    )


def test_data_files_are_compressed_with_zstd(spark, warehouse):
    warehouse.raw_status.replace(builders.raw_status(spark, [make_reading()]))
    (data_file,) = warehouse.raw_status.read().inputFiles()
    assert data_file.endswith(".zstd.parquet")


def test_poll_just_after_hour_boundary_does_not_start_new_segment(spark):
    rows = [
        make_reading(time=T0 + second, polled=T0 + second + 90)
        for second in (0, HOUR - 30)
    ]
    assert values(
        movements.aggregate_reading_segments(builders.raw_status(spark, rows), [BIKES]),
        "readings",
    ) == [(2,)]


def test_encoded_and_unencoded_polls_are_sorted_together(spark):
    times = (T0, T0 + HOUR - 1, T0 + HOUR)
    delays = (-(2**62), -HOUR - 1, -1, 0, 1, HOUR - 1, HOUR, 2**62)
    bike_counts = (0, 127, 128, -1, 2**31 - 1, 5, 126)
    pairs = [(time, time + delay) for time in times for delay in delays] * 2
    polls = sorted((*pair, bike_counts[index % 7]) for index, pair in enumerate(pairs))
    rows = [
        make_reading(time=time, polled=polled, bikes=bikes)
        for time, polled, bikes in polls
    ]
    deltas = [curr[2] - prev[2] for prev, curr in zip(polls, polls[1:])]
    result_df = movements.hourly_movements(builders.raw_status(spark, rows[::-1]))
    assert result_df.agg(*movements.movement_aggregates()).first() == (
        sum(-delta for delta in deltas if delta < 0),
        sum(delta for delta in deltas if delta > 0),
    )


def test_histograms_are_built_only_after_last_shuffle(spark):
    plan = get_explain_output(
        hourly.hourly_stats(builders.make_fact_df(spark, [make_reading()]), NOW)
    )
    _, between_partial_and_final, *_ = plan.split("ObjectHashAggregate")
    assert "Exchange" not in between_partial_and_final


def test_samples_are_not_aggregated_or_sorted_before_first_shuffle(spark):
    rates_df = rates.counter_rates(builders.samples(spark, [builders.sample(0, 1)]))
    *later_stages, scan = (
        get_explain_output(rates_df).partition("\n\n")[0].split("Exchange")
    )
    assert len(later_stages) == 2 and "Aggregate" not in scan and "Sort" not in scan


def test_sliding_windows_do_not_reaggregate_panes_per_window(spark):
    rates_df = rates.counter_rates(builders.samples(spark, [builders.sample(0, 1)]))
    assert "Aggregate" not in get_explain_output(rates_df).partition("Exchange")[0]


def test_hourly_partials_are_merged_with_one_shuffle(spark, warehouse):
    for load_index, bikes in enumerate((2, 5)):
        fact_df = builders.make_fact_df(spark, [make_reading(bikes=bikes)])
        warehouse.hourly.append(hourly.hourly_stats(fact_df, NOW), f"load-{load_index}")
    merged_df = warehouse.hourly.read()
    assert get_explain_output(merged_df).count(") Exchange") == 1
    assert values(merged_df, "nb_measurements", "median_bikes_available") == [(2, 3.5)]


def test_collection_gaps_aggregates_large_file_in_multiple_tasks(one_core, large_files):
    assert get_max_stage_tasks(one_core, indicators.collection_gaps, large_files) >= 4


def test_network_availability_sorts_large_file_in_multiple_tasks(one_core, large_files):
    assert (
        get_max_stage_tasks(one_core, indicators.network_availability, large_files) >= 4
    )


def test_zone_availability_sorts_large_file_in_multiple_tasks(one_core, large_files):
    assert (
        get_max_stage_tasks(one_core, indicators.zone_hourly_availability, large_files)
        >= 4
    )


def test_consumer_decodes_large_file_in_multiple_tasks(one_core, large_files):
    loaded_df = feeds.load_raw_status(one_core, large_files)
    assert loaded_df.count() == 2_000 and len(loaded_df.inputFiles()) >= 4


def test_shortage_episodes_sorts_large_file_in_multiple_tasks(one_core, large_files):
    assert get_max_stage_tasks(one_core, indicators.shortage_episodes, large_files) >= 4
