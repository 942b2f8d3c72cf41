"""Message log between the producer and consumer, backed by Kafka topics or a directory."""

import uuid
from collections.abc import Collection, Sequence
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock
from docktide.sources import files, load_ids
from docktide.sources.table import Table, TableSpec

# Each load is partitioned by the date of its latest message.
MESSAGES = TableSpec(
    "topic_messages",
    schemas.TOPIC_MESSAGES,
    ("until", "load_id"),
    bookkeeping={"until": "date"},
)
MAX_FILE_MESSAGES = 1_000_000

# Compaction writes new files. This load ID prefix keeps streams from reprocessing them.
_COMPACTED_PREFIX = "compacted-"

# Wait for all replicas, and allow one in-flight request so retries preserve per-station ordering.
KAFKA_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.compression.type": "gzip",
    "kafka.retries": "3",
    "kafka.max.in.flight.requests.per.connection": "1",
}


class MessageLog(Protocol):
    """Interface for producing and consuming `schemas.TOPIC_MESSAGES` rows."""

    def send(self, messages: DataFrame, load_id: str) -> None:
        """Append the messages of one load."""

    def stream(self) -> DataFrame:
        """Stream all messages from the start of the log."""


class FolderLog:
    """Parquet-backed message log with exactly-once delivery.

    `batch_size` sets the approximate number of messages per micro-batch. The limit relies on the
    number of records per file, so it is exact if the producer uses the same `batch_size`.
    """

    def __init__(self, spark: SparkSession, root: str, batch_size: int | None = None):
        self._table = Table(spark, root, MESSAGES).create()
        self._outbox = f"{root.rstrip('/')}/_outbox"
        self._batch_size = batch_size
        self._file_messages = MAX_FILE_MESSAGES
        if batch_size is not None:
            messages_per_core = max(
                1, batch_size // spark.sparkContext.defaultParallelism
            )
            self._file_messages = min(messages_per_core, MAX_FILE_MESSAGES)

    def send(self, messages: DataFrame, load_id: str) -> None:
        """Stage a load and publish it with a single rename. Skip it if already published."""
        spark = self._table.spark
        staging_path = f"{self._outbox}/{uuid.uuid4().hex}"
        published_glob = f"until=*/load_id={{{load_id},{_COMPACTED_PREFIX}{load_id}}}"
        if files.glob_paths(spark, self._table.resume().path, published_glob):
            return
        writer = messages.select(*schemas.TOPIC_MESSAGES).write
        writer.option("maxRecordsPerFile", self._file_messages).parquet(staging_path)

        staged_df = spark.read.schema("appended_at timestamp").parquet(staging_path)
        max_ts = staged_df.agg(F.max(F.unix_seconds("appended_at"))).first()[0] or 0
        ordinal = min(
            date(1970, 1, 1).toordinal() + max(max_ts, 0) // clock.DAY,
            date.max.toordinal(),
        )
        partition = {"until": str(date.fromordinal(ordinal)), "load_id": load_id}
        files.move(spark, staging_path, self._table.folder_of(partition))

    def read(self, since: datetime | None = None) -> DataFrame:
        """Read all messages, or those from `since` onward without listing earlier partitions."""
        if since is None:
            return self._table.read()
        days = [
            day
            for day in self._table.partition_values()
            if day >= str(clock.to_utc_date(since))
        ]
        recent_df = self._table.stored(days).filter(
            F.col("appended_at") >= clock.timestamp_literal(since)
        )
        return recent_df.select(*schemas.TOPIC_MESSAGES)

    def stream(self) -> DataFrame:
        """Stream all messages that have not been compacted."""
        reader = files.stream_reader(self._table.spark).schema(
            schemas.to_ddl(schemas.TOPIC_MESSAGES)
        )
        if self._batch_size is not None:
            reader = reader.option(
                "maxFilesPerTrigger", self._batch_size // self._file_messages
            )
        messages = reader.option("recursiveFileLookup", True).parquet(self._table.path)
        return messages.filter(
            ~F.col("_metadata.file_path").contains(f"/load_id={_COMPACTED_PREFIX}")
        )

    def compact(self, months: Collection[int]) -> None:
        """Compact each day's loads in the given months.

        Streams skip compacted messages, so consume them first.
        """
        table = self._table.resume()
        sent_ids = (
            load_id.removeprefix(_COMPACTED_PREFIX) for _, load_id in table.loads()
        )
        original_id = F.replace("load_id", F.lit(_COMPACTED_PREFIX))
        compacted_id = F.concat(
            F.lit(_COMPACTED_PREFIX), load_ids.compacted_load_id(sent_ids, original_id)
        )
        for day in table.partition_values():
            is_target_month = clock.to_month_key(date.fromisoformat(day)) in months
            if is_target_month and len(table.partition_values({"until": day})) > 1:
                table.rewrite(
                    table.stored([day]).withColumn("load_id", compacted_id),
                    {"until": day},
                )


class KafkaLog:
    """Kafka-backed message log with at-least-once delivery. Requires `spark-sql-kafka`."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        topics: Sequence[str],
        batch_size: int | None = None,
    ):
        self._spark = spark
        self._connection = {"kafka.bootstrap.servers": bootstrap_servers}
        self._subscription = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            # Split offset ranges so that a hot partition is not read by a single task.
            "minPartitions": str(spark.sparkContext.defaultParallelism),
        }
        if batch_size is not None:
            self._subscription["maxOffsetsPerTrigger"] = str(batch_size)

    def send(self, messages: DataFrame, load_id: str) -> None:
        """Append the messages of one load. The broker assigns their offsets."""
        writer = to_kafka_columns(messages).write.format("kafka")
        writer.options(**self._connection, **KAFKA_PRODUCER_OPTIONS).save()

    def stream(self) -> DataFrame:
        """Stream all messages from the earliest offsets."""
        reader = self._spark.readStream.format("kafka")
        return from_kafka_columns(
            reader.options(**self._connection, **self._subscription).load()
        )


def to_kafka_columns(messages: DataFrame) -> DataFrame:
    """Select the columns that Spark's Kafka sink expects."""
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to `schemas.TOPIC_MESSAGES` rows."""
    return records.select(
        "topic",
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("appended_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )
