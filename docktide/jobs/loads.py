"""Apply incremental loads to a warehouse, updating only the affected data.

Loads are idempotent, so a stream can safely retry a partially written batch.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.jobs.retention import kept_from
from docktide.operators import collectors, daily, dimension, feeds, hourly, messages
from docktide.operators.fact import build_fact
from docktide.operators.feeds import Feed
from docktide.session import cached, materialize, run_concurrently
from docktide.sources import load_ids
from docktide.sources.table import BULK_LOAD, Partition, Table
from docktide.sources.warehouse import RAW_INFO, RAW_STATUS, Warehouse

_RAW_TABLES = {feeds.STATUS.topic: RAW_STATUS.name, feeds.INFO.topic: RAW_INFO.name}


def load_messages(
    batch_df: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    as_of: datetime,
    derive: Sequence[Feed] = feeds.FEEDS,
) -> None:
    """Decode and load a batch of messages, then record the consumed and inserted counts."""
    with cached(
        messages.flatten_messages(messages.decode_messages(batch_df))
    ) as decoded_df:
        load_decoded(decoded_df, warehouse, load_id, as_of, derive)
        warehouse.consumer_counts.append(
            collectors.consumer_counts(decoded_df, _RAW_TABLES), load_id
        )


def load_decoded(
    decoded_df: DataFrame,
    warehouse: Warehouse,
    load_id: str,
    as_of: datetime,
    derive: Sequence[Feed] = feeds.FEEDS,
) -> None:
    """Route messages to the raw tables, and update downstream tables for the feeds in `derive`."""

    def insert(table: Table, df: DataFrame) -> None:
        try:
            table.append(df, load_id)
        except Exception:
            _record_failed_insert(warehouse, table, as_of)
            raise

    def load_info() -> None:
        insert(warehouse.raw_info, raw_info_df)
        if feeds.INFO in derive:
            _merge_into_dimension(warehouse, raw_info_df)

    loaded_at = _get_first_attempt_time(warehouse, load_id, as_of)
    raw_status_df = messages.raw_rows(decoded_df, feeds.STATUS, loaded_at)
    raw_info_df = messages.raw_rows(decoded_df, feeds.INFO, loaded_at)
    steps = [
        lambda: insert(warehouse.raw_status, raw_status_df),
        load_info,
        lambda: warehouse.unloaded_messages.append(
            messages.get_rejected_messages(decoded_df), load_id
        ),
    ]
    if feeds.STATUS in derive:
        fact = build_fact(raw_status_df)
        steps.append(lambda: insert(warehouse.fact, fact))
        steps.append(lambda: insert(warehouse.hourly, hourly.hourly_stats(fact, as_of)))
    run_concurrently(warehouse.spark, *steps)


def _get_first_attempt_time(
    warehouse: Warehouse, load_id: str, as_of: datetime
) -> datetime:
    """Record and return the first attempt's load time so retries write the same raw partitions."""
    epoch = warehouse.raw_status.note("last_load").get(
        load_id, clock.to_epoch_seconds(as_of)
    )
    warehouse.raw_status.set_note("last_load", {load_id: epoch})
    return datetime.fromtimestamp(epoch, UTC)


def _record_failed_insert(warehouse: Warehouse, table: Table, as_of: datetime) -> None:
    """Record an insert failure under a unique load ID so a batch retry does not overwrite it."""
    table_name = F.lit(table.spec.name)
    failed_at = clock.timestamp_literal(as_of)
    increment = collectors.counter_increment(
        collectors.INSERTION_ERRORS, "table", table_name, F.lit(1)
    )
    error_df = warehouse.spark.range(1).select(
        failed_at.alias("ts"), F.inline(F.array(increment))
    )
    warehouse.consumer_counts.append(error_df, f"{uuid.uuid4().hex}-failed")


def add_to_hourly(
    warehouse: Warehouse, fact: DataFrame, load_id: str, as_of: datetime
) -> None:
    """Append hourly aggregates for new fact rows, including arbitrarily late data.

    Each load writes one partial aggregate per affected station-hour, without reading or rewriting
    existing rows. Partial aggregates are merged on read, and compaction persists the merged rows.
    """
    warehouse.hourly.append(hourly.hourly_stats(fact, as_of), load_id)


def load_daily(
    warehouse: Warehouse, raw_status_df: DataFrame, load_id: str, as_of: datetime
) -> None:
    """Load raw status rows into the fact table and recompute the affected station-days."""
    fact = build_fact(raw_status_df)
    warehouse.fact.append(fact, load_id)
    refresh_days(warehouse, fact, as_of)


def refresh_days(warehouse: Warehouse, affected_df: DataFrame, as_of: datetime) -> None:
    """Upsert daily aggregates for each `station_id` and `measurement_date` in `affected_df`.

    Rotations depend on the order of a day's readings, so daily aggregates cannot be merged
    incrementally like hourly ones and must be recomputed from the fact table.
    """
    join_keys = ["station_id", "measurement_date"]
    station_days_df = materialize(affected_df.select(*join_keys).distinct())
    readings_df = warehouse.fact.scan_days_of(station_days_df).join(
        station_days_df, join_keys, "left_semi"
    )
    warehouse.daily.upsert(daily.daily_stats(readings_df, as_of))


def find_stale_days(warehouse: Warehouse) -> DataFrame:
    """Return the station-days with fact rows loaded since the daily table's last refresh.

    Days before the retention cutoff are skipped because their earlier readings have expired.
    """
    fact = warehouse.fact
    high_water_marks = warehouse.daily.note("fact_loads")
    new_loads = [
        load for load in fact.loads() if load_ids.is_after(load[1], high_water_marks)
    ]
    df = fact.scan_partitions(
        [dict(zip(fact.spec.partitions, load)) for load in new_loads]
    )
    if retention_cutoff := kept_from(fact):
        df = df.filter(fact.day >= retention_cutoff)
    return df.select("station_id", "measurement_date").distinct()


def refresh_stale_days(warehouse: Warehouse, as_of: datetime) -> None:
    """Recompute stale station-days and mark their loads processed, except any that may be retried."""
    fact_load_ids = [load_id for _, load_id in warehouse.fact.loads()]
    all_committed = not warehouse.unfinished_streams()
    refresh_days(warehouse, find_stale_days(warehouse), as_of)
    high_water_marks = {
        stream: last_batch_id - (not all_committed)
        for stream, last_batch_id in load_ids.latest(fact_load_ids).items()
    }
    mark_days_current(warehouse, high_water_marks)


def mark_days_current(
    warehouse: Warehouse, high_water_marks: dict[str, int] | None = None
) -> None:
    """Record that the daily table covers bulk fact rows and each stream up to its high-water mark."""
    warehouse.daily.set_note(
        "fact_loads", (high_water_marks or {}) | load_ids.latest([BULK_LOAD])
    )


def save_zones(warehouse: Warehouse, zones: DataFrame | None) -> None:
    """Save the zones, if provided, for use in later dimension updates."""
    if zones is not None:
        warehouse.zones.rewrite(zones)


def read_stored_zones(warehouse: Warehouse) -> DataFrame | None:
    """Return the most recently saved zones, or None if the table does not exist."""
    return warehouse.zones.read() if warehouse.zones.exists() else None


def load_station_info(
    warehouse: Warehouse,
    raw_info_df: DataFrame,
    load_id: str,
    zones: DataFrame | None = None,
) -> None:
    """Append station information rows to the raw table and merge them into the dimension."""
    save_zones(warehouse, zones)
    warehouse.raw_info.append(raw_info_df, load_id)
    _merge_into_dimension(warehouse, raw_info_df)


def _merge_into_dimension(warehouse: Warehouse, raw_info_df: DataFrame) -> None:
    """Rebuild the version history of changed stations, rewriting only the affected partitions.

    A late-arriving row can split an existing version, and the dimension does not record when the
    station was next polled, so the raw rows for these stations must be read again.
    """
    table = warehouse.dimension.resume()
    zones = read_stored_zones(warehouse)
    if raw_info_df.isEmpty():
        return
    if not table.partition_values():
        table.replace(dimension.build_dimension(warehouse.raw_info.read(), zones))
        return

    existing_df = table.read()
    changed_stations_df = materialize(
        dimension.find_changed_stations(raw_info_df, existing_df)
    )
    if changed_stations_df.isEmpty():
        return
    stale_df = existing_df.join(changed_stations_df, "station_id", "left_semi")
    polls_df = warehouse.raw_info.read().join(
        changed_stations_df, "station_id", "left_semi"
    )
    # Raw rows expire but versions do not, so reconstruct the poll that started each version.
    polls_df = polls_df.unionByName(
        dimension.versions_to_raw_info(stale_df), allowMissingColumns=True
    )
    rebuilt_df = materialize(dimension.build_dimension(polls_df, zones))

    def read_unchanged_stations(partitions: list[Partition]) -> DataFrame:
        return table.scan_partitions(partitions).join(
            changed_stations_df, "station_id", "left_anti"
        )

    target_partitions = table.partitions_of(rebuilt_df)
    stale_partitions = table.partitions_of(stale_df)
    for partition in stale_partitions:
        # Clear partitions that end up empty, since the final write would skip them.
        if (
            partition not in target_partitions
            and read_unchanged_stations([partition]).isEmpty()
        ):
            table.replace_month(partition["month"], rebuilt_df)
    affected_partitions = target_partitions + stale_partitions
    table.rewrite_partitions(
        affected_partitions,
        read_unchanged_stations(affected_partitions)
        .drop("month")
        .unionByName(rebuilt_df),
    )
