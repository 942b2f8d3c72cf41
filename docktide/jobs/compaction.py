"""Compact each month's small load partitions, which otherwise slow down file listing.

Months are rewritten through a staging copy, so an interrupted job loses no data and the next write
completes the rewrite. Do not run compaction concurrently with other writers.
"""

from collections.abc import Collection, Iterable
from datetime import datetime

from pyspark.sql import functions as F

from docktide.jobs.loads import refresh_stale_days
from docktide.operators.collectors import MESSAGES_CONSUMED
from docktide.sources import load_ids
from docktide.sources.message_log import FolderLog
from docktide.sources.table import BULK_LOAD, Table, TableSpec
from docktide.sources.warehouse import Warehouse


def compact_warehouse(
    warehouse: Warehouse,
    months: Collection[int],
    as_of: datetime,
    extra_specs: Iterable[TableSpec] = (),
) -> None:
    """Compact the given months of every table partitioned by `load_id`.

    The daily table is refreshed first because it relies on load IDs to detect new readings.
    """
    if warehouse.fact.exists() and warehouse.daily.exists():
        refresh_stale_days(warehouse, as_of)
    for table in (*warehouse.tables, *map(warehouse.table, extra_specs)):
        if "load_id" in table.spec.partitions and table.exists():
            for month in months:
                compact_month(table, month)


def compact_month(table: Table, month: int) -> None:
    """Rewrite one month of a `load_id`-partitioned table into fewer files, preserving its data."""
    partitions = table.resume().partition_values({"month": month})
    if len(partitions) < 2:
        return
    df = table.stored([month]).withColumn(
        "load_id", load_ids.compacted_load_id(partitions)
    )
    if merge_fn := table.spec.fold:
        is_bulk = F.col("load_id") == BULK_LOAD
        df = df.filter(~is_bulk).unionByName(
            table.as_stored(merge_fn(df.filter(is_bulk)))
        )
    table.rewrite(df, within={"month": month})


def compact_log(log: FolderLog, warehouse: Warehouse, months: Collection[int]) -> bool:
    """Compact the given months of a log only if it is fully consumed, and return whether it was."""
    counts_df = (
        warehouse.consumer_counts.create().read().filter(MESSAGES_CONSUMED.matches())
    )
    consumed_count = counts_df.agg(F.sum("amount")).first()[0] or 0
    is_drained = (
        consumed_count == log.read().count() and not warehouse.unfinished_streams()
    )
    if is_drained:
        log.compact(months)
    return is_drained
