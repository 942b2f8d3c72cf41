"""Replay full extracts through the streaming jobs and return their output tables.

Rows are replayed in time order, and the streaming query is stopped and restarted between batches.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.operators import feeds
from docktide.operators.alerts import INACTIVITY_RULES
from docktide.operators.feeds import Feed
from docktide.operators.rates import filter_by_selectors
from docktide.plans import inputs
from docktide.plans.inputs import AS_OF
from docktide.sources.extract import read_extract, stream_extract
from docktide.sources.warehouse import Warehouse
from docktide.streaming import alerts, closed_hours, ingest, stations
from docktide.streaming.replay import replay_in_batches
from docktide.streaming.runner import finish


def availability_fact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from a stream of raw status rows."""
    warehouse = inputs.create_warehouse(spark, "fact-stream")
    raw_status = stream_extract(spark, data_dir, "raw_station_status")
    finish(ingest.start_fact_stream(raw_status, warehouse))
    return warehouse.fact.read()


def hourly_upsert_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Upsert hourly aggregates from streaming readings, including arbitrarily late data."""
    warehouse = inputs.create_warehouse(spark, "hourly-stream")
    for stream in _replay_polls(inputs.raw_status(spark, data_dir), warehouse, count=3):
        finish(ingest.start_hourly_stream(stream, warehouse, now=lambda: as_of))
    return warehouse.hourly.read()


def hourly_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each station-hour once, after the watermark passes the end of its window."""
    warehouse = inputs.create_warehouse(spark, "closed-hours")
    for stream in _replay_polls(inputs.raw_status(spark, data_dir), warehouse):
        finish(*closed_hours.start_closed_hours(stream, warehouse))
    return warehouse.table(closed_hours.CLOSED_HOURS).read()


def reading_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of station reports."""
    warehouse = inputs.create_warehouse(spark, "distinct-reports")
    for stream in _replay_polls(_counts(spark, data_dir), warehouse):
        finish(stations.start_distinct_reports(stream, warehouse))
    return warehouse.table(stations.REPORTS).read().drop("measurement_date")


def live_station_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table with the latest state of each station."""
    warehouse = inputs.create_warehouse(spark, "live-state")
    for stream in _replay_polls(_counts(spark, data_dir), warehouse):
        finish(stations.start_live_state(stream, warehouse))
    return warehouse.table(stations.LIVE_STATE).read()


def station_state_changes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an event with the station name whenever a station becomes empty or full, or recovers."""
    warehouse = inputs.create_warehouse(spark, "state-changes")
    station_names = inputs.stations(spark, data_dir, "name")
    for stream in _replay_polls(_counts(spark, data_dir), warehouse):
        finish(stations.start_state_changes(stream, lambda: station_names, warehouse))
    return warehouse.table(stations.STATE_CHANGES).read()


def messages_to_hourly_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream status messages into the raw, fact and hourly tables, and return the hourly stats."""
    return (
        _consume_feed(spark, data_dir, feeds.STATUS, as_of)
        .hourly.read()
        .select(
            "station_id",
            "hour_timestamp",
            "nb_measurements",
            "avg_bikes_available",
            "min_bikes_available",
            "max_bikes_available",
            "median_bikes_available",
            "avg_occupancy_rate",
            "minutes_empty",
            "minutes_full",
        )
    )


def messages_to_dimension_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Stream info messages into the raw and dimension tables, and return the station history."""
    warehouse = _consume_feed(spark, data_dir, feeds.INFO, as_of)
    return warehouse.dimension.read().select(*schemas.STATION_HISTORY)


def alert_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate inactivity rules on streaming samples and emit each alert as soon as it fires."""
    warehouse = inputs.create_warehouse(spark, "alerts")
    selectors = [selector for rule in INACTIVITY_RULES for selector in rule.selectors]
    samples = filter_by_selectors(
        read_extract(spark, data_dir, "metric_samples"), selectors
    )
    for stream in replay_in_batches(samples, F.unix_micros("ts"), warehouse.root):
        finish(alerts.start_alerts(stream, warehouse))
    return warehouse.table(alerts.FIRED_ALERTS).read()


def _replay_polls(
    raw_status: DataFrame, warehouse: Warehouse, count: int = 2
) -> Iterator[DataFrame]:
    return replay_in_batches(
        raw_status, F.col("ingestion_timestamp"), warehouse.root, count
    )


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw status rows without their two large text columns."""
    return inputs.raw_status(spark, data_dir).drop(
        "num_bikes_available_types", "raw_message"
    )


def _consume_feed(
    spark: SparkSession, data_dir: str, feed: Feed, as_of: datetime
) -> Warehouse:
    warehouse = inputs.create_warehouse(spark, f"live-{feed.topic}")
    messages = read_extract(spark, data_dir, "topic_messages").filter(
        F.col("topic") == feed.topic
    )
    for stream in replay_in_batches(
        messages, F.unix_micros("appended_at"), warehouse.root
    ):
        finish(
            ingest.start_consumer(stream, warehouse, derive=[feed], now=lambda: as_of)
        )
    return warehouse
