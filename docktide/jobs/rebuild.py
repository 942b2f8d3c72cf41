"""Fully refresh warehouse tables from their upstream layers."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from docktide.jobs import loads, retention
from docktide.operators import reports, summary
from docktide.operators.daily import daily_stats
from docktide.operators.dimension import build_dimension, get_current_versions
from docktide.operators.fact import build_fact, period_start_date
from docktide.operators.hourly import hourly_stats
from docktide.session import run_concurrently
from docktide.sources.table import Table, TableSpec
from docktide.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

RAW_STATUS_VIEWS = {
    "v_raw_status_count_by_day": reports.raw_counts_by_day,
    "v_raw_status_latest": reports.last_update,
}


def rebuild_warehouse(
    warehouse: Warehouse,
    raw_status: DataFrame,
    raw_info: DataFrame,
    zones: DataFrame | None,
    as_of: datetime,
) -> None:
    """Rebuild all seven tables from external raw data, and register the views."""
    warehouse.create_tables()
    loads.save_zones(warehouse, zones)
    zones = loads.read_stored_zones(warehouse)

    def rebuild_fact_and_rollups() -> None:
        warehouse.fact.replace(build_fact(raw_status))
        fact_df = warehouse.fact.read()
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.hourly.replace(hourly_stats(fact_df, as_of)),
            lambda: warehouse.daily.replace(daily_stats(fact_df, as_of)),
        )

    run_concurrently(
        warehouse.spark,
        rebuild_fact_and_rollups,
        lambda: warehouse.dimension.replace(build_dimension(raw_info, zones)),
        lambda: warehouse.raw_status.replace(raw_status),
        lambda: warehouse.raw_info.replace(raw_info),
    )
    loads.mark_days_current(warehouse)
    retention.reset_purge_state(warehouse)
    refresh_summary(warehouse, as_of)
    register_views(warehouse)


def refresh_summary(warehouse: Warehouse, as_of: datetime, scored: bool = False) -> int:
    """Replace the plain or the scored summary, and return the number of stations written.

    The plain one reads only the hourly table, which makes it cheap enough for every scheduled run.
    Scores need the readings themselves.
    """
    since = period_start_date(as_of, summary.PERIOD_DAYS)
    stations_df = get_current_versions(warehouse.dimension.read())
    if scored:
        df = summary.scored_summary(warehouse.fact.read(since), stations_df, as_of)
        return store_summary(warehouse.scored_summary, df)
    df = summary.station_summary_from_hourly(
        warehouse.hourly.read(since), stations_df, as_of
    )
    return store_summary(warehouse.summary, df)


def store_summary(table: Table, df: DataFrame) -> int:
    """Replace a whole summary table, or else keep the old one. Return the stations written."""
    table.rewrite(df)
    station_count = table.read().count()
    logger.info("%s now holds %d stations", table.spec.name, station_count)
    return station_count


def register_views(warehouse: Warehouse, *extra_specs: TableSpec) -> None:
    """Register the existing tables and the two raw status views as temporary views.

    Views see only the files present at registration, so register them again after a load.
    """
    for table in (*warehouse.tables, *map(warehouse.table, extra_specs)):
        if table.exists():
            table.read().createOrReplaceTempView(table.spec.name)
    if warehouse.raw_status.exists():
        register_raw_status_views(warehouse.raw_status.read())


def register_raw_status_views(raw_status: DataFrame) -> None:
    """Register each of the `RAW_STATUS_VIEWS` as a temporary view over `raw_status`."""
    for name, build_view in RAW_STATUS_VIEWS.items():
        build_view(raw_status).createOrReplaceTempView(name)
