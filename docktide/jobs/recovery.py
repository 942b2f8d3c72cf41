"""Restore lost inserts by replaying the message log, without creating duplicates."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock
from docktide.jobs import loads
from docktide.jobs.retention import require_within_retention
from docktide.operators import feeds
from docktide.operators.fact import BIKES
from docktide.operators.messages import flatten_messages, decode_messages
from docktide.session import cached, materialize
from docktide.sources.warehouse import Warehouse

_MESSAGE_ID_COLUMNS = ["topic", *schemas.LOG_POSITION]


def replay_log(
    messages: DataFrame, warehouse: Warehouse, since: datetime, as_of: datetime
) -> str:
    """Load messages appended at or after `since` that are not in any table. Return the load id.

    Messages are identified by topic, partition and offset. Restored messages form a single load in
    every layer. The load id is persisted until the load completes, so an interrupted replay is
    retried under the same id. `messages` must not go past the warehouse consumer's offsets.
    """
    warehouse.require_finished_streams()
    warehouse.create_tables()
    require_within_retention(warehouse, clock.to_epoch_seconds(since))
    pending_replay = warehouse.raw_status.note("replay")
    load_id = pending_replay.get("load_id", f"{uuid.uuid4().hex}-replayed")
    start_epoch = min(
        clock.to_epoch_seconds(since), pending_replay.get("start", clock.LAST_EPOCH)
    )
    warehouse.raw_status.set_note("replay", {"load_id": load_id, "start": start_epoch})

    stored_df = (
        warehouse.unloaded_messages.create()
        .stored()
        .select(*_MESSAGE_ID_COLUMNS, "load_id")
    )
    for feed, table in (
        (feeds.STATUS, warehouse.raw_status),
        (feeds.INFO, warehouse.raw_info),
    ):
        raw_df = table.stored().withColumn("topic", F.lit(feed.topic))
        stored_df = stored_df.unionByName(raw_df.select(*stored_df.columns))
    replay_df = messages.filter(
        F.col("appended_at") >= F.timestamp_seconds(F.lit(start_epoch))
    )
    missing_df = materialize(
        replay_df.join(
            stored_df.filter(F.col("load_id") != load_id), _MESSAGE_ID_COLUMNS, "anti"
        )
    )
    with cached(flatten_messages(decode_messages(missing_df))) as decoded_df:
        loads.load_decoded(decoded_df, warehouse, load_id, as_of)
    warehouse.raw_status.set_note("replay", {})
    return load_id


def compute_station_totals(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return per-station totals for each layer and the number of raw rows restored by `load_id`."""
    one = F.lit(1)
    is_restored = (F.col("load_id") == load_id).cast("int")
    layers = (
        (
            warehouse.raw_status,
            {"status_rows": one, "info_rows": F.lit(0), "restored_rows": is_restored},
        ),
        (warehouse.raw_info, {"info_rows": one, "restored_rows": is_restored}),
        (warehouse.fact, {"fact_rows": one, "bikes": F.col(BIKES)}),
        (
            warehouse.hourly,
            {"hourly_rows": one, "hourly_readings": F.col("nb_measurements")},
        ),
    )
    combined_df, *remaining_dfs = (
        table.scan().withColumns(metrics).select("station_id", *metrics)
        for table, metrics in layers
    )
    for df in remaining_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    totals = (F.zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:])
    return combined_df.groupBy("station_id").agg(*totals)
