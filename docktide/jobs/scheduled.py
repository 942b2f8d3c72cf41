"""Scheduled job that ingests new feed fetches and refreshes the summary every few minutes."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.jobs.gate import failed_checks
from docktide.jobs.loads import find_stale_days, refresh_stale_days
from docktide.jobs.rebuild import refresh_summary
from docktide.operators import quality, reports
from docktide.operators.fact import period_start_date, filter_last_minutes
from docktide.operators.messages import decode_messages
from docktide.session import materialize, run_concurrently
from docktide.sources.message_log import FolderLog
from docktide.sources.warehouse import Warehouse
from docktide.streaming.ingest import start_consumer, start_producer
from docktide.streaming.runner import finish


@dataclass(frozen=True)
class RunResult:
    """The checks that blocked the summary refresh, if any, and one row of statistics."""

    failed_checks: list[str]
    statistics: DataFrame


def run_once(
    fetches: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    zones: DataFrame | None = None,
    min_stations: int = quality.MIN_STATIONS,
    batch_size: int | None = None,
) -> RunResult:
    """Publish and load the records in the `fetches` stream that no earlier run has processed.

    Both steps checkpoint to the warehouse, so an interrupted run can simply be restarted.
    The daily table and the summary are refreshed only if the quality gate passes. A run does not
    scan historical months of readings, and `batch_size` rate-limits the loading of a backlog.
    """
    warehouse.create_tables()
    log = FolderLog(warehouse.spark, warehouse.root, batch_size)
    finish(start_producer(fetches, log, warehouse))
    finish(start_consumer(log.stream(), warehouse, zones=zones, now=lambda: as_of))

    stats_df = statistics(warehouse, as_of)
    failures = failed_checks(
        run_warehouse_checks(warehouse, stats_df, log, as_of, min_stations)
    )
    if not failures:
        summary_row_count, _ = run_concurrently(
            warehouse.spark,
            lambda: refresh_summary(warehouse, as_of),
            lambda: refresh_stale_days(warehouse, as_of),
        )
        stats_df = stats_df.withColumn(
            "summary_rows", F.lit(summary_row_count).cast("long")
        )
    return RunResult(failures, stats_df.withColumn("gate_passed", F.lit(not failures)))


def run_warehouse_checks(
    warehouse: Warehouse,
    stats_df: DataFrame,
    log: FolderLog,
    as_of: datetime,
    min_stations: int = quality.MIN_STATIONS,
) -> DataFrame:
    """Run quality checks on `stats_df`, the last hour of messages and fetches since yesterday."""
    last_hour_df = decode_messages(log.read(since=as_of - timedelta(hours=1)))
    fetch_log_df = warehouse.fetch_log.create().read(since=period_start_date(as_of, 1))
    return (
        quality.check_warehouse_statistics(stats_df, min_stations)
        .unionByName(quality.check_missing_counts(last_hour_df, as_of))
        .unionByName(quality.check_feed_health(fetch_log_df))
    )


def statistics(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return one row with each layer's row count, the all-time station count and recent activity.

    Stations are counted from the daily table and the loads not yet rolled up into it. A reading is
    loaded after it is polled, so only recent loads are scanned for recent readings.
    """
    layers = {
        "raw_status_rows": warehouse.raw_status,
        "raw_info_rows": warehouse.raw_info,
        "fact_rows": warehouse.fact,
        "hourly_rows": warehouse.hourly,
        "summary_rows": warehouse.summary,
    }
    recent_df = warehouse.raw_status.read(
        since=clock.to_utc_date(as_of - timedelta(hours=1))
    )
    fresh_df = filter_last_minutes(
        recent_df, "ingestion_timestamp", as_of, quality.FRESHNESS_MINUTES
    )
    daily_df = warehouse.daily.read()
    stale_days_df = find_stale_days(warehouse)
    station_ids_df = daily_df.select("station_id").union(
        stale_days_df.select("station_id")
    )
    activity_df = reports.layer_counts(
        {"fresh_rows": fresh_df},
        station_ids_df.agg(F.count_distinct("station_id").alias("stations")),
        reports.recent_activity(recent_df, as_of),
    )
    count_tasks = (table.row_count for table in layers.values())
    activity_df, *row_counts = run_concurrently(
        warehouse.spark, lambda: materialize(activity_df), *count_tasks
    )
    return activity_df.select(
        *(F.lit(n).cast("long").alias(name) for name, n in zip(layers, row_counts)), "*"
    )
