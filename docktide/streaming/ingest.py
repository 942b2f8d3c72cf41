"""Streaming ingestion: publish feed fetches as messages and load them into each warehouse layer."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from docktide.functions import clock
from docktide.jobs import loads, producer
from docktide.operators import feeds
from docktide.operators.fact import build_fact
from docktide.operators.feeds import Feed
from docktide.sources.message_log import MessageLog
from docktide.sources.warehouse import Warehouse
from docktide.streaming.runner import Batch, for_each_batch

Clock = Callable[[], datetime]


def start_producer(
    fetches: DataFrame,
    message_log: MessageLog,
    warehouse: Warehouse,
    drain: bool = True,
) -> StreamingQuery:
    """Publish messages from feed fetches as they are archived, and log every fetch."""

    def publish_batch(batch: Batch) -> None:
        producer.publish(batch.rows, message_log, warehouse, batch.load_id)

    warehouse.fetch_log.create()
    return for_each_batch(
        fetches, publish_batch, warehouse.checkpoint("producer"), drain
    )


def start_consumer(
    messages: DataFrame,
    warehouse: Warehouse,
    derive: Sequence[Feed] = feeds.FEEDS,
    zones: DataFrame | None = None,
    now: Clock = clock.now,
    drain: bool = True,
) -> StreamingQuery:
    """Load messages into the raw tables, routing unloadable ones to the dead-letter table.

    For the feeds in `derive`, each batch also updates the downstream tables: the fact and hourly
    tables for the status feed, and the dimension for the information feed. If `zones` is omitted,
    districts are resolved from the zones last saved to the warehouse.
    """

    def load_batch(batch: Batch) -> None:
        loads.load_messages(batch.rows, warehouse, batch.load_id, now(), derive)

    warehouse.create_tables()
    warehouse.unloaded_messages.create()
    warehouse.consumer_counts.create()
    loads.save_zones(warehouse, zones)
    return for_each_batch(messages, load_batch, warehouse.checkpoint("consumer"), drain)


def start_fact_stream(
    raw_status: DataFrame, warehouse: Warehouse, drain: bool = True
) -> StreamingQuery:
    """Append one fact row per raw status row. The query is stateless and needs no shuffle."""

    def append_batch(batch: Batch) -> None:
        warehouse.fact.append(batch.rows, batch.load_id)

    warehouse.fact.create()
    return for_each_batch(
        build_fact(raw_status), append_batch, warehouse.checkpoint("fact"), drain
    )


def start_hourly_stream(
    raw_status: DataFrame,
    warehouse: Warehouse,
    now: Clock = clock.now,
    drain: bool = True,
) -> StreamingQuery:
    """Update the hourly table, accepting arbitrarily late readings. The table is the only state."""

    def update_hourly(batch: Batch) -> None:
        loads.add_to_hourly(warehouse, batch.rows, batch.load_id, now())

    warehouse.hourly.create()
    return for_each_batch(
        build_fact(raw_status), update_hourly, warehouse.checkpoint("hourly"), drain
    )
