"""Collector metrics: counters, rates, dashboard panels and alerts."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from docktide.functions.labels import series_name
from docktide.jobs import monitoring
from docktide.operators import alerts, collectors, dashboard, fetches, rates
from docktide.plans import inputs
from docktide.plans.inputs import AS_OF
from docktide.sources.extract import read_extract, stream_extract
from docktide.sources.message_log import FolderLog
from docktide.streaming.ingest import start_consumer
from docktide.streaming.runner import finish


def counter_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Sum logged increments into counters, sampled every ten seconds over the last hour."""
    return collectors.counter_series(
        _read_collector_events(spark, data_dir), as_of - timedelta(hours=1), as_of
    )


def producer_counters(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Derive the producer's call, error and message counters per feed from the fetch log."""
    fetch_log = fetches.fetch_log(read_extract(spark, data_dir, "feed_fetches"))
    events = collectors.producer_events(fetch_log)
    return collectors.counter_series(events, as_of - timedelta(hours=1), as_of)


def consumer_counters(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    batch_size: int = 1_000_000,
) -> DataFrame:
    """Consume the whole log in batches, and sample the consumer's counters every ten seconds."""
    warehouse = inputs.create_warehouse(spark, "consumer-counters")
    message_log = FolderLog(spark, warehouse.root, batch_size)
    message_log.send(read_extract(spark, data_dir, "topic_messages"), "extract")
    finish(
        start_consumer(message_log.stream(), warehouse, derive=(), now=lambda: as_of)
    )
    monitoring.store_samples(warehouse)
    counters = (collectors.MESSAGES_CONSUMED, collectors.ROWS_INSERTED)
    samples = rates.filter_by_selectors(warehouse.own_samples.read(), counters)
    return samples.select("metric", series_name().alias("series"), "ts", "sample_value")


def self_monitoring_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the producer and consumer, and return the alert incidents raised by their counters."""
    feed_fetches, messages = (
        stream_extract(spark, data_dir, name)
        for name in ("feed_fetches", "topic_messages")
    )
    return monitoring.run_monitored(
        feed_fetches, messages, inputs.create_warehouse(spark, "monitored"), as_of
    )


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message, batch and error totals for each collector run."""
    return collectors.run_totals(_read_collector_events(spark, data_dir))


def latency_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build cumulative histograms of feed response times and batch insert times."""
    return collectors.latency_histograms(_read_collector_events(spark, data_dir))


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's per-second rate over a five-minute sliding window."""
    return rates.counter_rates(_read_metric_samples(spark, data_dir))


def throughput_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-minute rates for the dashboard's throughput and error panels."""
    return dashboard.throughput_per_minute(_read_metric_samples(spark, data_dir))


def buffer_levels(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest size and threshold colour of each consumer buffer."""
    return dashboard.buffer_levels(_read_metric_samples(spark, data_dir), as_of)


def api_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 feed latency over time from histogram buckets."""
    return dashboard.latency_quantiles(_read_metric_samples(spark, data_dir))


def producer_inactive_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for producers with no successful sends in five minutes."""
    return alerts.compute_alert_states(
        _read_metric_samples(spark, data_dir), alerts.PRODUCER_INACTIVE
    )


def consumer_inactive_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for consumers that read no messages from a topic in five minutes."""
    return alerts.compute_alert_states(
        _read_metric_samples(spark, data_dir), alerts.CONSUMER_INACTIVE
    )


def high_error_rate_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for insertion errors exceeding 10% of inserted rows plus errors."""
    return alerts.compute_alert_states(
        _read_metric_samples(spark, data_dir), alerts.HIGH_ERROR_RATE
    )


def api_down_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alert states for feeds with no API calls or with persistent errors."""
    return alerts.compute_alert_states(
        _read_metric_samples(spark, data_dir), alerts.API_DOWN
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all incidents fired by the four alert rules."""
    return alerts.alert_incidents(_read_metric_samples(spark, data_dir))


def _read_collector_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "collector_events")


def _read_metric_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "metric_samples")
