"""Test exactly-once message loading and counting across crashes, replays and compaction."""

import json
import os
import random
import time

import pytest
from pyspark.sql import functions as F

from docktide.functions.labels import series_name
from docktide.jobs import compaction, loads, maintenance, monitoring, recovery
from docktide.operators.collectors import counter_samples
from docktide.sources.archive import read_fetches
from docktide.sources.message_log import FolderLog
from docktide.sources.warehouse import CONSUMER_COUNTS, UnfinishedBatchError
from docktide.streaming import ingest
from docktide.streaming.runner import finish
from tests.builders import (
    DAY,
    NOW,
    T0,
    at,
    call,
    document,
    make_df,
    logged,
    message,
    values,
)
from tests.faults import crash_after_writing, crash_inside_write


@pytest.fixture
def log(spark, warehouse):
    return FolderLog(spark, warehouse.root)


def readings(spark, offsets):
    return logged(
        spark, [message({"station_id": 1, "last_reported": T0 + n}, n) for n in offsets]
    )


def consume(log, warehouse):
    finish(ingest.start_consumer(log.stream(), warehouse, now=lambda: NOW))


def produce(archive_dir, log, warehouse):
    fetches_df = read_fetches(warehouse.spark, str(archive_dir), streaming=True)
    finish(ingest.start_producer(fetches_df, log, warehouse))


def write_fetch_file(archive_dir, fetch_id, days_old=0):
    archive_dir.mkdir(exist_ok=True)
    path = archive_dir / f"{fetch_id}.json"
    path.write_text(
        json.dumps(call(document({"station_id": 1}, {"station_id": 2}), fetch_id))
    )
    os.utime(path, (time.time() - days_old * DAY,) * 2)


def count_layer_rows(warehouse):
    measurement_count = warehouse.hourly.read().agg(F.sum("nb_measurements")).first()[0]
    return (
        warehouse.raw_status.read().count(),
        warehouse.fact.read().count(),
        measurement_count,
    )


def test_month_old_file_is_published_after_restart(log, warehouse, tmp_path):
    for fetch_id, days_old in ((1, 0), (2, 30)):
        write_fetch_file(tmp_path / "archive", fetch_id, days_old)
        produce(tmp_path / "archive", log, warehouse)
    assert values(log.read(), "partition_id") == [(1,), (1,), (2,), (2,)]


def test_republishing_consumed_batch_is_idempotent(log, warehouse, tmp_path):
    write_fetch_file(tmp_path / "archive", 1)
    with crash_after_writing("fetch_log"):
        produce(tmp_path / "archive", log, warehouse)
    consume(log, warehouse)
    assert count_layer_rows(warehouse) == (2, 2, 2)
    produce(tmp_path / "archive", log, warehouse)
    consume(log, warehouse)
    assert count_layer_rows(warehouse) == (2, 2, 2)


def test_batch_retry_in_next_month_is_idempotent(spark, warehouse):
    for load_time in (NOW, at(T0 + 30 * DAY)):
        loads.load_messages(
            readings(spark, range(2)), warehouse, "consumer-0", load_time
        )
    assert count_layer_rows(warehouse) == (2, 2, 2)


def test_month_replay_before_batch_retry_creates_no_duplicates(spark, log, warehouse):
    log.send(readings(spark, range(5)), "sent")
    with crash_after_writing("agg_hourly_stats"):
        consume(log, warehouse)
    with pytest.raises(UnfinishedBatchError):
        maintenance.replay_months(warehouse, [202311], NOW, warehouse.raw_status.read())
    maintenance.replay_months(warehouse, [202311], NOW)
    consume(log, warehouse)
    assert count_layer_rows(warehouse) == (5, 5, 5)


def test_interrupted_log_replay_restores_missing_messages_exactly_once(
    spark, warehouse
):
    loads.load_messages(readings(spark, [0, 3, 6]), warehouse, "damaged", NOW)
    full_log_df = readings(spark, range(7)).union(logged(spark, [message(b"{", 7)]))
    with crash_inside_write("fact_station_availability"):
        recovery.replay_log(full_log_df, warehouse, at(T0 + 2), NOW)
    for restored_count in (3, 0):
        totals_df = recovery.compute_station_totals(
            warehouse, recovery.replay_log(full_log_df, warehouse, at(T0 + 2), NOW)
        )
        assert values(totals_df, *totals_df.columns) == [
            ("1", 6, 0, restored_count, 6, 0, 1, 6)
        ]
    assert values(warehouse.unloaded_messages.read(), "msg_offset") == [(7,)]


def test_log_is_compacted_only_after_consumption_and_not_reprocessed(
    spark, log, warehouse
):
    for batch_id in range(3):
        log.send(readings(spark, [batch_id]), f"producer-{batch_id}")
    assert not compaction.compact_log(log, warehouse, [202311])
    consume(log, warehouse)
    assert compaction.compact_log(log, warehouse, [202311])
    for batch_id in (2, 3):
        log.send(readings(spark, [batch_id]), f"producer-{batch_id}")
    consume(log, warehouse)
    assert log.read().count() == 4 and count_layer_rows(warehouse) == (4, 4, 4)


def test_small_batches_load_all_rows_and_retry_only_adds_error_count(spark, warehouse):
    log = FolderLog(spark, warehouse.root, batch_size=2)
    log.send(
        readings(spark, [0, 1, 10, 31]).union(logged(spark, [message(b"", 11)])), "sent"
    )
    with crash_after_writing("raw_station_status"):
        consume(log, warehouse)
    consume(log, warehouse)
    assert (
        count_layer_rows(warehouse) == (4, 4, 4)
        and len(warehouse.consumer_counts.loads()) == 3 + 1
    )

    monitoring.store_samples(warehouse)
    samples_df = warehouse.own_samples.read().withColumn("series", series_name())
    series = {}
    for metric, name, _, value in values(
        samples_df, "metric", "series", "ts", "sample_value"
    ):
        series.setdefault((metric, name), []).append(value)
    assert {key: totals[:5] for key, totals in series.items()} == {
        ("insertion_errors_total", "table=raw_station_status"): [1],
        ("messages_consumed_total", "topic=station-status"): [1, 3, 4, 4, 5],
        ("rows_inserted_total", "table=raw_station_status"): [1, 3, 3, 3, 4],
    }
    assert values(
        monitoring.find_pipeline_incidents(warehouse),
        "alert",
        "subject",
        "active_since",
    ) == [("ConsumerInactive", "station-status", at(T0 + 345))]


def test_counter_samples_carry_forward_across_day_boundaries_and_idle_days(spark):
    rng = random.Random(14)
    times = [
        DAY - 10,
        DAY - 0.5,
        DAY,
        DAY + 0.5,
        3 * DAY + 1,
        *(rng.uniform(0, DAY) for _ in range(9)),
    ]
    rows = [
        {"metric": "x_total", "labels": [], "ts": at(T0 + t), "amount": 1.0}
        for t in times
    ]
    actual = values(
        counter_samples(make_df(spark, CONSUMER_COUNTS.schema, rows)),
        "ts",
        "sample_value",
    )
    totals = (
        (at(T0 + end), sum(t <= end for t in times))
        for end in range(0, 3 * DAY + 11, 10)
    )
    assert actual == [(timestamp, total) for timestamp, total in totals if total]
