"""Plans that build, update, purge and validate the warehouse layers."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock
from docktide.jobs import loads, rebuild, retention
from docktide.operators import dimension, hourly, quality, reports, summary
from docktide.operators.daily import daily_stats
from docktide.operators.fact import (
    BIKES,
    DOCKS,
    build_fact,
    period_start_date,
    filter_last_days,
)
from docktide.operators.messages import decode_messages
from docktide.plans import inputs
from docktide.plans.inputs import AS_OF
from docktide.session import run_concurrently
from docktide.sources.extract import read_extract


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Create and populate all seven tables, register them as SQL views and return their sizes."""
    warehouse = inputs.create_warehouse(spark, "rebuild")
    raw_status_df = inputs.raw_status(spark, data_dir)
    raw_info_df = inputs.raw_info(spark, data_dir)
    rebuild.rebuild_warehouse(
        warehouse, raw_status_df, raw_info_df, inputs.zones(spark, data_dir), as_of
    )
    return reports.table_sizes(
        {table.spec.name: table.read() for table in warehouse.layers}
    )


def availability_fact_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the availability fact table: calendar columns, bike types, rates and state flags."""
    table = inputs.create_warehouse(spark, "fact").fact
    table.replace(inputs.fact(spark, data_dir))
    return table.read()


def fact_scan_since(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = reports.WEEK_DAYS,
) -> DataFrame:
    """Write the fact table, register its SQL view and read recent days, pruning earlier months."""
    warehouse = inputs.create_warehouse(spark, "fact-scan")
    warehouse.fact.replace(inputs.fact(spark, data_dir))
    rebuild.register_views(warehouse)
    return warehouse.fact.read(since=period_start_date(as_of, days)).select(
        "station_id",
        "measurement_time",
        "measurement_date",
        BIKES,
        DOCKS,
        "occupancy_rate",
    )


def hourly_stats_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the hourly table: availability statistics per station and hour."""
    table = inputs.create_warehouse(spark, "hourly").hourly
    table.replace(hourly.hourly_stats(inputs.fact(spark, data_dir), as_of))
    return table.read()


def hourly_partials_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute partial hourly aggregates per ingestion date and merge them by station and hour."""
    fact_df = build_fact(inputs.raw_status(spark, data_dir), carry=["ingestion_date"])
    return hourly.merge_hourly_partials(
        hourly.hourly_partials(fact_df, "ingestion_date")
    ).select(
        *hourly.KEY,
        "partial_rows",
        *hourly.CORE_MEASURES,
        "first_measurement",
        "last_measurement",
    )


def daily_stats_build(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the daily table: averages, peaks, hours in each state, rotations and completeness."""
    table = inputs.create_warehouse(spark, "daily").daily
    table.replace(daily_stats(inputs.fact(spark, data_dir), as_of))
    return table.read()


def daily_stats_upsert(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the daily table as of midnight, then upsert the days affected by today's batch."""
    warehouse = inputs.create_warehouse(spark, "daily-upsert")
    today = clock.to_utc_date(as_of)
    initial_df, incremental_df = _split_into_loads(
        inputs.raw_status(spark, data_dir), [today]
    )
    fact_df = build_fact(initial_df)
    midnight = datetime.combine(today, time.min)
    run_concurrently(
        spark,
        lambda: warehouse.fact.replace(fact_df),
        lambda: warehouse.daily.replace(daily_stats(fact_df, midnight)),
    )
    loads.load_daily(warehouse, incremental_df, "latest", as_of)
    return warehouse.daily.read().select(
        "station_id",
        "date",
        "nb_measurements",
        "avg_bikes_available",
        "min_bikes_available",
        "max_bikes_available",
        "avg_occupancy_rate",
        "hours_empty",
        "hours_full",
        "estimated_rotations",
        "computed_at",
    )


def station_dimension_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the station dimension with full history (SCD Type 2), payment flag and district."""
    table = inputs.create_warehouse(spark, "dimension").dimension
    raw_info_df = inputs.raw_info(spark, data_dir)
    table.replace(dimension.build_dimension(raw_info_df, inputs.zones(spark, data_dir)))
    return table.read()


def station_dimension_merge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_back: Sequence[int] = (3, 0),
) -> DataFrame:
    """Load the station history incrementally, starting a new batch at each `days_back` offset."""
    warehouse = inputs.create_warehouse(spark, "dimension-merge")
    start_dates = [period_start_date(as_of, days) for days in days_back]
    for index, batch_df in enumerate(
        _split_into_loads(inputs.raw_info(spark, data_dir), start_dates)
    ):
        loads.load_station_info(warehouse, batch_df, f"load-{index}")
    return warehouse.dimension.read().select(*schemas.STATION_HISTORY)


def raw_info_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw info table, deduplicated to one row per station and poll."""
    table = inputs.create_warehouse(spark, "info-compaction").raw_info
    table.replace(dimension.compact_raw_info(inputs.raw_info(spark, data_dir)))
    return table.read()


def station_summary_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Overwrite the per-station summary table with statistics for the last 30 days."""
    warehouse = inputs.create_warehouse(spark, "summary")
    fact_df = inputs.fact(spark, data_dir)
    names_df = inputs.stations(spark, data_dir, "name")
    rebuild.store_summary(
        warehouse.summary, summary.station_summary(fact_df, names_df, as_of)
    )
    return warehouse.summary.read()


def scored_station_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Overwrite the scored summary, with computed scores and best hours instead of placeholders."""
    warehouse = inputs.create_warehouse(spark, "scored-summary")
    fact_df = inputs.fact(spark, data_dir)
    names_df = inputs.stations(spark, data_dir, "name")
    rebuild.store_summary(
        warehouse.scored_summary, summary.scored_summary(fact_df, names_df, as_of)
    )
    return warehouse.scored_summary.read().select(
        "station_id",
        "station_name",
        "popularity_score",
        "is_hotspot",
        *summary.PLACEHOLDERS,
        "first_seen",
        "last_seen",
        "nb_days_active",
    )


def retention_purge(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days_ahead: Sequence[int] = (0, 15),
) -> DataFrame:
    """Write the raw and fact tables, then purge expired data at each `days_ahead` offset."""
    warehouse = inputs.create_warehouse(spark, "retention")
    run_concurrently(
        spark,
        lambda: warehouse.raw_status.replace(inputs.raw_status(spark, data_dir)),
        lambda: warehouse.raw_info.replace(inputs.raw_info(spark, data_dir)),
        lambda: warehouse.fact.replace(inputs.fact(spark, data_dir)),
    )
    purge_dates = (
        clock.to_utc_date(as_of) + timedelta(days=days) for days in days_ahead
    )
    return reduce(
        DataFrame.unionByName, (retention.purge(warehouse, day) for day in purge_dates)
    )


def quality_gate(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run data quality checks: freshness, station coverage, non-empty fact and missing counts."""
    decoded_df = decode_messages(read_extract(spark, data_dir, "topic_messages"))
    raw_status_df = inputs.raw_status(spark, data_dir)
    return quality.quality_report(
        raw_status_df, build_fact(raw_status_df), decoded_df, as_of
    )


def layer_statistics(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Report the row count of each layer and the activity in the last hour."""
    raw_status_df = inputs.raw_status(spark, data_dir)
    fact_df = inputs.fact(spark, data_dir)
    layers = {
        "raw_status_rows": raw_status_df,
        "raw_info_rows": inputs.raw_info(spark, data_dir),
        "fact_rows": fact_df,
        "hourly_rows": hourly.hourly_partials(fact_df),
        "summary_rows": summary.station_totals(
            filter_last_days(fact_df, as_of, summary.PERIOD_DAYS)
        ),
    }
    return reports.layer_counts(layers, reports.recent_activity(raw_status_df, as_of))


def _split_into_loads(
    raw_df: DataFrame, start_dates: Sequence[date]
) -> list[DataFrame]:
    """Split the raw rows by `ingestion_date` into `len(start_dates) + 1` batches."""
    batch_index = sum(
        (F.col("ingestion_date") >= start).cast("int") for start in start_dates
    )
    return [
        raw_df.filter(batch_index == index) for index in range(len(start_dates) + 1)
    ]
