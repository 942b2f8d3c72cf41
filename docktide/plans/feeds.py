"""Plans that publish feed responses as messages and load the messages into the raw tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.jobs import producer, scheduled
from docktide.operators import feeds, fetches, messages
from docktide.operators.fact import build_fact
from docktide.operators.feeds import Feed
from docktide.plans import inputs
from docktide.plans.inputs import AS_OF
from docktide.sources.archive import read_fetches
from docktide.sources.extract import read_extract, stream_extract
from docktide.sources.message_log import FolderLog
from docktide.sources.warehouse import Warehouse
from docktide.streaming.ingest import start_consumer, start_producer
from docktide.streaming.replay import replay_in_batches
from docktide.streaming.runner import finish


def fetch_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each fetch and return its outcome: OK or the first failure reason."""
    table = inputs.create_warehouse(spark, "fetch-validation").fetch_log
    table.replace(fetches.fetch_log(_read_fetches(spark, data_dir)))
    station_count = F.when(F.col("outcome") == fetches.OK, F.col("station_count"))
    return table.read().select(
        "fetch_id", "endpoint", "outcome", station_count.alias("station_count")
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful health checks and station counts for each feed."""
    return fetches.feed_health(fetches.validate_fetches(_read_fetches(spark, data_dir)))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per endpoint and hour from the raw fetches."""
    return fetches.latency_percentiles(_read_fetches(spark, data_dir))


def producer_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both feeds and report each run's message counts and whether both produced data."""
    warehouse = inputs.create_warehouse(spark, "producer")
    producer.publish(
        _read_fetches(spark, data_dir), FolderLog(spark, warehouse.root), warehouse
    )
    return fetches.run_report(warehouse.fetch_log.read())


def publish_status_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per station in each status document and read the messages back."""
    fields = [
        name
        for name in schemas.RAW_STATUS
        if name not in ("ingestion_date", "raw_message")
    ]
    return _publish_and_read_messages(spark, data_dir, feeds.STATUS).select(
        "topic", "msg_key", *fields
    )


def publish_info_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one message per station in each info document and read the messages back."""
    fields = [*(field.column for field in feeds.INFO.fields), feeds.INFO.list_field]
    return _publish_and_read_messages(spark, data_dir, feeds.INFO).select(
        "topic", "msg_key", *fields, "ingestion_timestamp", "api_last_updated"
    )


def feed_calls_to_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fact rows from archived status documents, for backfills that bypass the message log."""
    return build_fact(
        fetches.station_records(_read_fetches(spark, data_dir), feeds.STATUS)
    )


def feed_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON files from a landing directory to the message log and report totals per feed."""
    warehouse = inputs.create_warehouse(spark, "feed-archive")
    landing_dir = f"{warehouse.root}/landing"
    message_log = FolderLog(spark, warehouse.root)
    _read_fetches(spark, data_dir).write.json(landing_dir)
    finish(
        start_producer(
            read_fetches(spark, landing_dir, streaming=True), message_log, warehouse
        )
    )
    return fetches.publication_report(warehouse.fetch_log.read(), message_log.read())


def load_raw_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Consume the status topic from the earliest offset into the raw status table."""
    table = _consume_into_warehouse(spark, data_dir, feeds.STATUS, as_of).raw_status
    return table.scan().select(*schemas.LOG_POSITION, *schemas.RAW_STATUS)


def load_raw_info(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Consume the info topic from the earliest offset into the raw info table."""
    table = _consume_into_warehouse(spark, data_dir, feeds.INFO, as_of).raw_info
    return table.scan().select(*schemas.LOG_POSITION, *schemas.RAW_INFO)


def consumer_drain_restart(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, runs: int = 2
) -> DataFrame:
    """Consume the full message log in several bounded runs and count messages by outcome."""
    warehouse = inputs.create_warehouse(spark, "consumer")
    messages_df = read_extract(spark, data_dir, "topic_messages")
    for stream in replay_in_batches(
        messages_df, F.unix_micros("appended_at"), warehouse.root, runs
    ):
        finish(start_consumer(stream, warehouse, derive=(), now=lambda: as_of))
    return messages.consumption_report(
        warehouse.raw_status.scan(),
        warehouse.raw_info.scan(),
        warehouse.unloaded_messages.read(),
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit messages for missing fields, nulls and type drift before defaults are applied."""
    return messages.field_audit(read_extract(spark, data_dir, "topic_messages"))


def scheduled_run(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Run the scheduled job once over all fetches from empty tables and return its statistics."""
    fetch_stream = stream_extract(spark, data_dir, "feed_fetches")
    result = scheduled.run_once(
        fetch_stream, inputs.create_warehouse(spark, "scheduled"), as_of
    )
    return result.statistics.select(
        "raw_status_rows",
        "raw_info_rows",
        "fact_rows",
        "hourly_rows",
        "stations",
        F.col("nb_mesures").alias("last_hour_rows"),
        F.col("nb_stations").alias("last_hour_stations"),
        "gate_passed",
        "summary_rows",
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_extract(spark, data_dir, "feed_fetches")


def _publish_and_read_messages(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    warehouse = inputs.create_warehouse(spark, feed.topic)
    message_log = FolderLog(spark, warehouse.root)
    producer.publish(
        _read_fetches(spark, data_dir).filter(feeds.is_feed_url(feed)),
        message_log,
        warehouse,
    )
    decoded_df = messages.raw_rows(
        messages.decode_messages(message_log.read()), feed, AS_OF
    )
    return decoded_df.withColumn("msg_key", F.col("msg_key").cast("string"))


def _consume_into_warehouse(
    spark: SparkSession, data_dir: str, feed: Feed, as_of: datetime
) -> Warehouse:
    warehouse = inputs.create_warehouse(spark, f"raw-{feed.topic}")
    topic_stream = stream_extract(spark, data_dir, "topic_messages").filter(
        F.col("topic") == feed.topic
    )
    finish(start_consumer(topic_stream, warehouse, derive=(), now=lambda: as_of))
    return warehouse
