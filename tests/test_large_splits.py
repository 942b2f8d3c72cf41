"""Test that tasks stay small when the session reads large file splits. All rows are synthetic."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from docktide.jobs import loads
from docktide.operators import audits, indicators
from docktide.session import cached, limit_task_size, materialize
from tests import builders
from tests.builders import NOW, T0, at, make_reading, values
from tests.test_scaling import configured, get_explain_output


@pytest.fixture(autouse=True)
def large_splits(spark):
    conf_key = "spark.sql.files.maxPartitionBytes"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "128m")
    yield
    spark.conf.set(conf_key, original_value)


def buffers_before_shuffle(df) -> bool:
    """Return whether the plan's first scan stage sorts or aggregates before the shuffle."""
    scan_stage = get_explain_output(df).partition("Scan")[0].rpartition("Exchange")[2]
    return "Sort" in scan_stage or "Aggregate" in scan_stage


def test_large_splits_are_repartitioned_into_small_tasks_despite_key_skew(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    skewed_df = session.range(0, 90_000, numPartitions=6).selectExpr(
        "id", "id * (id % 2) AS key"
    )
    repartitioned_df = limit_task_size(skewed_df, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    task_stats = (
        repartitioned_df.groupBy("task").agg(F.count("*"), F.sum("id")).collect()
    )
    assert max(task[1] for task in task_stats) < 15_000
    assert sum(task[2] for task in task_stats) == sum(range(90_000))
    with configured(session, {"spark.sql.files.maxPartitionBytes": "8m"}):
        assert "Exchange" not in get_explain_output(limit_task_size(skewed_df, ["key"]))


def test_collection_gaps_does_not_buffer_before_shuffle(spark):
    rows = [make_reading(polled=T0 + offset) for offset in (0, 0, 300, 900, 1_501)]
    gaps_df = audits.collection_gaps(builders.raw_status(spark, rows), at(T0 + 2_400))
    assert not buffers_before_shuffle(gaps_df)
    assert values(gaps_df, "gap_seconds", "is_open") == [(601, False), (899, True)]


def test_network_availability_does_not_buffer_before_shuffle(spark):
    rows = [
        make_reading(),
        make_reading(time=T0 + 60, bikes=0),
        make_reading("2"),
        make_reading("2", bikes=0),
    ]
    availability_df = indicators.network_availability(builders.raw_status(spark, rows))
    assert not buffers_before_shuffle(availability_df)
    assert values(availability_df, "stations", "pct_empty", "pct_full") == [
        (2, 50.0, 0.0)
    ]


def test_zone_availability_does_not_buffer_before_shuffle_or_materialize_poll_times(
    spark, monkeypatch
):
    materialize_calls = []

    def spy_materialize(df):
        materialize_calls.append(
            (buffers_before_shuffle(df), "ingestion_timestamp" in df.columns)
        )
        return materialize(df)

    monkeypatch.setattr(indicators, "materialize", spy_materialize)
    status_df = builders.raw_status(
        spark, [make_reading(bikes=9), make_reading(polled=T0 + 60, bikes=2)]
    )
    versions_df = spark.sql(
        "SELECT '1' station_id, timestamp_seconds(0) valid_from, 7L zone_id"
    )
    availability_df = indicators.zone_hourly_availability(status_df, versions_df)
    assert materialize_calls == [(False, False)]
    assert values(availability_df, "zone_id", "stations", "bikes") == [(7, 1, 2)]


def test_load_caches_raw_payloads_only_for_rejected_messages(
    spark, warehouse, monkeypatch
):
    cached_sizes = []

    def get_cached_bytes_by_rdd():
        storage_infos = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {info.id(): info.memSize() + info.diskSize() for info in storage_infos}

    @contextmanager
    def spy_cached(df):
        existing_rdds = get_cached_bytes_by_rdd()
        with cached(df):
            yield df
            cached_sizes.extend(
                size
                for rdd_id, size in get_cached_bytes_by_rdd().items()
                if rdd_id not in existing_rdds
            )

    monkeypatch.setattr(loads, "cached", spy_cached)
    padded_payload = {"station_id": 1, "num_bikes_available": 3, "remark": "x" * 5_000}
    valid_messages = [builders.message(padded_payload, offset) for offset in range(200)]
    batch_df = builders.logged(
        spark, [*valid_messages, builders.message(b"{cut off", 200)]
    )
    loads.load_messages(batch_df, warehouse, "load-0", NOW, derive=())
    assert 0 < sum(cached_sizes) < 100_000
    loaded_df = warehouse.raw_status.read()
    rejected_df = warehouse.unloaded_messages.read()
    assert values(loaded_df, "station_id", "num_bikes_available") == [("1", 3)] * 200
    assert values(rejected_df, "msg_value", "outcome") == [(b"{cut off", "bad_json")]


def test_shortage_episodes_does_not_buffer_before_shuffle(spark):
    counts = [(0, 9), (0, 0), (None, 0), (4, None), (0, 5)]
    rows = [make_reading("1", T0 + 300 * step) for step in range(len(counts))]
    for row, (bikes, docks) in zip(rows, counts):
        row.update(num_bikes_available=bikes, num_docks_available=docks)
    episodes_df = indicators.shortage_episodes(builders.raw_status(spark, rows * 2))
    assert not buffers_before_shuffle(episodes_df)
    assert values(episodes_df, "kind", "readings") == [
        ("empty", 1),
        ("empty", 2),
        ("full", 2),
    ]
