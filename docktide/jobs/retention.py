"""Expire raw and fact rows once they are six months old.

Only the month partition containing the cutoff is rewritten, which bounds the cost. Earlier
partitions are moved out as whole directories. Afterwards, any Parquet reader sees only retained
rows in the table. No data is deleted: expired rows stay in the warehouse archive,
`expired/<table>/`, until its owner removes them.
"""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.session import materialize, run_concurrently
from docktide.sources import files
from docktide.sources.table import Table
from docktide.sources.warehouse import Warehouse

RETENTION_MONTHS = 6


def get_retention_cutoff(as_of: date, months: int = RETENTION_MONTHS) -> date:
    """Return the earliest date that falls after `as_of` once `months` are added to it.

    Adding months clamps to the month's end: 31 August plus six months is the last day of February.
    """
    next_day = as_of + timedelta(days=1)
    year, month_index = divmod(next_day.year * 12 + next_day.month - 1 - months, 12)
    month_start = date(year, month_index + 1, 1)
    next_month_start = (month_start + timedelta(days=31)).replace(day=1)
    return min(month_start + timedelta(days=next_day.day - 1), next_month_start)


def get_tables_with_retention(warehouse: Warehouse) -> tuple[Table, ...]:
    """Return the tables with a retention period. The dimension and rollups never expire."""
    return (warehouse.raw_status, warehouse.raw_info, warehouse.fact)


def purge(
    warehouse: Warehouse, as_of: date, months: int = RETENTION_MONTHS
) -> DataFrame:
    """Expire rows by each table's own date column, and report dropped and kept counts per month."""
    cutoff = get_retention_cutoff(as_of, months)
    tasks = (
        partial(_purge_table, warehouse, table, cutoff)
        for table in get_tables_with_retention(warehouse)
    )
    report_df = reduce(DataFrame.unionByName, run_concurrently(warehouse.spark, *tasks))
    return report_df.select(F.lit(as_of).alias("as_of"), "*")


def get_archive_path(warehouse: Warehouse, table: Table) -> str:
    """Return a table's archive path. Each purge gets a subdirectory partitioned like the table."""
    return f"{warehouse.root}/expired/{table.spec.name}"


def kept_from(table: Table) -> date | None:
    """Return the first date from which the table is complete, or None if it was never purged."""
    iso_date = table.note("retention").get("kept_from")
    return iso_date and date.fromisoformat(iso_date)


def reset_purge_state(warehouse: Warehouse) -> None:
    """Clear the recorded retention cutoffs, marking the tables as complete after a rebuild."""
    for table in get_tables_with_retention(warehouse):
        table.set_note("retention", {})


def require_within_retention(warehouse: Warehouse, epoch: int) -> None:
    """Raise if raw rows at `epoch` have expired. Their rollups remain but cannot be rebuilt."""
    cutoff = kept_from(warehouse.raw_status)
    if cutoff and epoch < clock.to_epoch_seconds(cutoff):
        raise ValueError(
            f"cannot replay that far back: raw rows before {cutoff} have expired"
        )


def _purge_table(warehouse: Warehouse, table: Table, cutoff: date) -> DataFrame:
    def count_by_month(alias: str) -> DataFrame:
        return materialize(
            table.stored().groupBy("month").agg(F.count("*").alias(alias))
        )

    table.resume().set_note(
        "retention", {"kept_from": str(max(cutoff, kept_from(table) or cutoff))}
    )
    initial_counts_df = count_by_month("rows_before")
    archive_path = get_archive_path(warehouse, table)
    archive_path += f"/purge={len(files.list_dir(table.spark, archive_path))}"
    cutoff_month = clock.to_month_key(cutoff)
    is_retained = table.day >= cutoff

    month_df = table.stored([cutoff_month])
    if not month_df.filter(~is_retained).isEmpty():
        month_df.filter(~is_retained).write.partitionBy(*table.spec.partitions).parquet(
            archive_path
        )
        table.rewrite(month_df.filter(is_retained), within={"month": cutoff_month})
    for month in table.partition_values():
        if int(month) < cutoff_month:
            files.move(
                table.spark,
                table.folder_of({"month": month}),
                f"{archive_path}/month={month}",
            )

    counts_df = initial_counts_df.join(
        count_by_month("rows_kept"), "month", "left"
    ).fillna(0)
    rows_dropped = F.col("rows_before") - F.col("rows_kept")
    table_name = F.lit(table.spec.name)
    return counts_df.select(
        table_name.alias("table_name"), "*", rows_dropped.alias("rows_dropped")
    )
