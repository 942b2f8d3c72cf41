"""Publish archived feed fetches as station messages."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators.fetches import fetch_log, run_report, station_messages
from docktide.session import run_concurrently
from docktide.sources.message_log import MessageLog
from docktide.sources.table import BULK_LOAD
from docktide.sources.warehouse import Warehouse


def publish(
    fetches: DataFrame, log: MessageLog, warehouse: Warehouse, load_id: str = BULK_LOAD
) -> None:
    """Publish the messages from all valid fetches, and record every fetch in the fetch log.

    A rejected fetch is logged with its reason and response body and does not block the others.
    """
    run_concurrently(
        warehouse.spark,
        lambda: log.send(station_messages(fetches), load_id),
        lambda: warehouse.fetch_log.append(fetch_log(fetches), load_id),
    )


def find_failed_runs(
    warehouse: Warehouse, earlier_loads: Collection[tuple[str, str]]
) -> DataFrame:
    """Find runs where a feed yielded no data, among those with a fetch outside `earlier_loads`."""
    table = warehouse.fetch_log
    new_loads = {*table.loads()} - {*earlier_loads}
    new_df = table.scan_partitions(
        [dict(zip(table.spec.partitions, load)) for load in new_loads]
    )
    # A run's other fetches may be in an earlier load, even one from the end of the previous month.
    months = {int(month) for month, _ in new_loads}
    lookback_df = table.stored(
        months | {month - (89 if month % 100 == 1 else 1) for month in months}
    )
    return run_report(lookback_df.join(new_df, "run_id", "semi")).filter(
        ~F.col("passed")
    )
