"""Monitor this pipeline's own producer and consumer with the standard collector alert rules."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.labels import label
from docktide.operators import alerts, collectors
from docktide.sources.message_log import FolderLog
from docktide.sources.warehouse import Warehouse
from docktide.streaming.ingest import start_consumer, start_producer
from docktide.streaming.runner import finish


def run_monitored(
    fetches: DataFrame, messages: DataFrame, warehouse: Warehouse, as_of: datetime
) -> DataFrame:
    """Drain the fetch and message streams, and return the resulting pipeline incidents."""
    finish(
        start_producer(fetches, FolderLog(warehouse.spark, warehouse.root), warehouse),
        start_consumer(messages, warehouse, derive=(), now=lambda: as_of),
    )
    store_samples(warehouse)
    return find_pipeline_incidents(warehouse)


def store_samples(warehouse: Warehouse, since: datetime | None = None) -> None:
    """Overwrite the producer and consumer counter samples using their recorded events.

    Each is sampled up to its own last record, because a process is scraped only while it runs.
    If `since` is given, sampling starts then and earlier records count towards the first sample.
    """

    def sample_counters(df: DataFrame) -> DataFrame:
        if since is not None:
            df = df.withColumn("ts", F.greatest("ts", clock.timestamp_literal(since)))
        return collectors.counter_samples(df)

    producer_df = collectors.producer_events(warehouse.fetch_log.create().read())
    consumer_df = warehouse.consumer_counts.create().read()
    warehouse.own_samples.replace(
        sample_counters(producer_df).unionByName(sample_counters(consumer_df))
    )


def find_pipeline_incidents(warehouse: Warehouse) -> DataFrame:
    """Find incidents in the stored samples. Each `subject` is a feed URL, a topic or a table."""
    subject = F.coalesce(label("instance"), label("topic"), label("table"))
    samples_df = alerts.select_monitored_samples(
        warehouse.own_samples.read(), alerts.RULES, subject
    )
    return alerts.find_incidents_in_monitored_samples(
        samples_df, alerts.RULES
    ).withColumnRenamed("series", "subject")
