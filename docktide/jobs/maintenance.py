"""Backfill months of the derived tables from raw rows after a faulty transformation."""

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.jobs.retention import require_within_retention
from docktide.operators.daily import daily_stats
from docktide.operators.fact import build_fact
from docktide.operators.hourly import hourly_stats
from docktide.session import run_concurrently
from docktide.sources import load_ids
from docktide.sources.table import BULK_LOAD
from docktide.sources.warehouse import Warehouse


def replay_months(
    warehouse: Warehouse,
    months: Iterable[int],
    as_of: datetime,
    raw_status: DataFrame | None = None,
) -> None:
    """Rebuild the given months (`year * 100 + month`) of the fact table and its existing rollups.

    Readings are assigned to months by event time, not load time. Other months are neither read
    nor written. Raw rows come from the warehouse unless `raw_status` is given.

    Rows from a retryable batch keep its load id so that a retry overwrites them. External rows
    have no such id and are rejected while any batch is unfinished.
    """
    months = sorted(set(months))
    if months:
        require_within_retention(warehouse, clock.month_epoch_bounds(months[0])[0])
    if raw_status is None:
        raw_status = warehouse.raw_status.stored()
        load_id = load_ids.compacted_load_id(
            raw_id for _, raw_id in warehouse.raw_status.loads()
        )
    else:
        warehouse.require_finished_streams()
        load_id = F.lit(BULK_LOAD)

    raw_status = raw_status.withColumn("load_id", load_id)
    tasks = []
    for month in months:
        in_month = F.col("last_reported").between(*clock.month_epoch_bounds(month))
        fact_df = build_fact(raw_status.filter(in_month), carry=["load_id"])
        layers = (
            (warehouse.fact.create(), fact_df),
            (warehouse.hourly, hourly_stats(fact_df, as_of, "load_id")),
            (warehouse.daily, daily_stats(fact_df, as_of)),
        )
        existing_layers = (
            (table.resume(), df) for table, df in layers if table.exists()
        )
        tasks += [
            partial(table.replace_month, month, df) for table, df in existing_layers
        ]
    run_concurrently(warehouse.spark, *tasks)


def compute_monthly_totals(warehouse: Warehouse) -> DataFrame:
    """Return monthly fact and hourly row counts and bike-type totals, to verify a backfill."""
    fact_by_month = warehouse.fact.scan().groupBy("month")
    hourly_by_month = warehouse.hourly.scan().groupBy("month")
    totals_df = fact_by_month.agg(
        F.count("*").alias("fact_rows"),
        F.sum("num_bikes_mechanical").alias("mechanical_bikes"),
        F.sum("num_bikes_electric").alias("electric_bikes"),
    ).join(
        hourly_by_month.agg(
            F.count("*").alias("hourly_rows"),
            F.sum("avg_bikes_electric").alias("hourly_electric"),
        ),
        "month",
        "full",
    )
    return totals_df.fillna(0).select(
        "month",
        "fact_rows",
        "hourly_rows",
        "mechanical_bikes",
        "electric_bikes",
        "hourly_electric",
    )
