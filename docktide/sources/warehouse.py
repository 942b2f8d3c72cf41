"""Warehouse table definitions: raw, clean and aggregate layers under one root directory."""

from pyspark.sql import SparkSession

from docktide import schemas
from docktide.operators.hourly import fold_hours
from docktide.session import apply_defaults
from docktide.sources import files
from docktide.sources.table import Table, TableSpec

BY_MONTH_AND_LOAD = ("month", "load_id")

RAW_STATUS = TableSpec(
    "raw_station_status",
    schemas.RAW_STATUS,
    BY_MONTH_AND_LOAD,
    dated_by="ingestion_date",
    key=("station_id", "ingestion_timestamp"),
    bookkeeping=schemas.LOG_POSITION,
)
RAW_INFO = TableSpec(
    "raw_station_info",
    schemas.RAW_INFO,
    BY_MONTH_AND_LOAD,
    dated_by="ingestion_date",
    key=("station_id", "ingestion_timestamp"),
    bookkeeping=schemas.LOG_POSITION,
)
DIMENSION = TableSpec(
    "dim_stations",
    schemas.DIMENSION,
    ("month",),
    dated_by="valid_from",
    key=("station_id", "valid_from"),
)
FACT = TableSpec(
    "fact_station_availability",
    schemas.FACT,
    BY_MONTH_AND_LOAD,
    dated_by="measurement_date",
    key=("measurement_date", "station_id", "last_reported"),
)
# Each load appends partial aggregates for its own hours, so its cost does not grow with history.
HOURLY = TableSpec(
    "agg_hourly_stats",
    schemas.HOURLY,
    BY_MONTH_AND_LOAD,
    dated_by="date",
    key=("date", "station_id", "hour_timestamp"),
    bookkeeping={"bike_histogram": "map<int,bigint>"},
    fold=fold_hours,
)
DAILY = TableSpec(
    "agg_daily_stats",
    schemas.DAILY,
    ("month", "date"),
    dated_by="date",
    key=("date", "station_id"),
)
SUMMARY = TableSpec("agg_station_summary", schemas.SUMMARY, key=("station_id",))
SCORED_SUMMARY = TableSpec(
    "agg_scored_station_summary", schemas.SUMMARY, key=("station_id",)
)

FETCH_LOG = TableSpec(
    "fetch_log",
    {
        "fetch_id": "bigint",
        "run_id": "bigint",
        "url": "string",
        "fetched_at": "bigint",
        "elapsed_seconds": "double",
        "endpoint": "string",
        "topic": "string",
        "outcome": "string",
        "is_healthy": "boolean",
        "station_count": "int",
        "message_count": "int",
        "rejected_body": "string",
    },
    BY_MONTH_AND_LOAD,
    dated_by="fetched_at",
)
UNLOADED_MESSAGES = TableSpec(
    "unloaded_messages",
    {**schemas.TOPIC_MESSAGES, "outcome": "string"},
    BY_MONTH_AND_LOAD,
    dated_by="appended_at",
)
CONSUMER_COUNTS = TableSpec(
    "consumer_counts",
    {
        name: schemas.COLLECTOR_EVENTS[name]
        for name in ("metric", "labels", "ts", "amount")
    },
    BY_MONTH_AND_LOAD,
    dated_by="ts",
)
SELF_MONITORING_SAMPLES = TableSpec(
    "metric_samples", schemas.METRIC_SAMPLES, ("month",), dated_by="ts"
)
ZONES = TableSpec("city_zones", schemas.CITY_ZONES)


class UnfinishedBatchError(RuntimeError):
    """Raised when a stream has an uncommitted micro-batch that it will rewrite on restart."""


class Warehouse:
    """Access to the tables under one root directory. Each table is created on first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = apply_defaults(spark)
        self.root = root.rstrip("/")
        self.raw_status = self.table(RAW_STATUS)
        self.raw_info = self.table(RAW_INFO)
        self.dimension = self.table(DIMENSION)
        self.fact = self.table(FACT)
        self.hourly = self.table(HOURLY)
        self.daily = self.table(DAILY)
        self.summary = self.table(SUMMARY)
        self.scored_summary = self.table(SCORED_SUMMARY)
        self.fetch_log = self.table(FETCH_LOG)
        self.unloaded_messages = self.table(UNLOADED_MESSAGES)
        self.consumer_counts = self.table(CONSUMER_COUNTS)
        self.own_samples = self.table(SELF_MONITORING_SAMPLES)
        self.zones = self.table(ZONES)

    @property
    def layers(self) -> tuple[Table, ...]:
        """The seven tables of the raw, clean and aggregate layers."""
        raw = (self.raw_status, self.raw_info)
        clean = (self.dimension, self.fact)
        return (*raw, *clean, self.hourly, self.daily, self.summary)

    @property
    def tables(self) -> tuple[Table, ...]:
        """The layer tables plus the auxiliary tables."""
        audit_tables = (
            self.fetch_log,
            self.unloaded_messages,
            self.consumer_counts,
            self.own_samples,
        )
        return (*self.layers, self.scored_summary, self.zones, *audit_tables)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec` under the warehouse root."""
        return Table(self.spark, self.root, spec)

    def create_tables(self) -> None:
        """Create any of the seven layer tables that do not exist yet."""
        for table in self.layers:
            table.create()

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def unfinished_streams(self) -> list[str]:
        """Return the names of streams whose checkpoint has an uncommitted micro-batch."""

        def get_latest_batch_id(stream_name: str, log_name: str) -> int:
            names = files.list_dir(
                self.spark, f"{self.checkpoint(stream_name)}/{log_name}"
            )
            return max((int(name) for name in names if name.isdigit()), default=-1)

        streams = files.list_dir(self.spark, f"{self.root}/_checkpoints")
        return [
            name
            for name in streams
            if get_latest_batch_id(name, "offsets")
            > get_latest_batch_id(name, "commits")
        ]

    def require_finished_streams(self) -> None:
        """Raise if any stream has an uncommitted batch, since its retry could duplicate rows."""
        if unfinished := self.unfinished_streams():
            raise UnfinishedBatchError(
                f"first let these streams finish their batch: {unfinished}"
            )
