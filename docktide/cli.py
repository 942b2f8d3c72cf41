"""Run the jobs, streams and named plans of the station telemetry warehouse."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docktide import schemas
from docktide.functions import clock
from docktide.jobs import (
    compaction,
    gate,
    loads,
    maintenance,
    monitoring,
    producer,
    rebuild,
    recovery,
    retention,
    scheduled,
)
from docktide.operators.dimension import get_current_versions
from docktide.operators.feeds import TOPICS
from docktide.operators.quality import MIN_STATIONS
from docktide.plans.catalog import discover_plans
from docktide.session import build_session
from docktide.sources import archive, files
from docktide.sources.extract import read_extract
from docktide.sources.message_log import FolderLog, KafkaLog, MessageLog
from docktide.sources.warehouse import UnfinishedBatchError, Warehouse
from docktide.streaming import alerts, closed_hours, ingest, stations
from docktide.streaming.runner import finish, run_for

logger = logging.getLogger(__name__)

Options = argparse.Namespace

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder that holds the tables"},
    "--data": {"required": True, "help": "a folder of extracts, <table>.parquet"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the time to take as now, UTC by default",
    },
    "--archive": {"required": True, "help": "the folder in which feed calls land"},
    "--format": {
        "choices": archive.FORMATS,
        "default": "json",
        "help": "what the archive holds",
    },
    "--zones": {"help": "Parquet boxes that name districts"},
    "--min-stations": {"type": int, "default": MIN_STATIONS},
    "--log": {"help": "the folder of the message log; the warehouse by default"},
    "--kafka": {"help": "bootstrap servers, to use Kafka as the message log"},
    "--continuous": {
        "action": "store_true",
        "help": "run on instead of draining and stopping",
    },
    "--seconds": {"type": float, "help": "run on for this long, then drain and stop"},
    "--source": {"required": True, "help": "the folder in which Parquet files land"},
    "--scored": {
        "action": "store_true",
        "help": "refresh the summary that has real scores",
    },
    "--keep-months": {"type": int, "default": retention.RETENTION_MONTHS},
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "the time to begin at",
    },
    "--batch-size": {"type": int, "help": "load about this many messages at a time"},
    "--tasks": {
        "type": int,
        "help": "deal each batch out to this many tasks, if files are few",
    },
    "--months": {
        "type": int,
        "nargs": "+",
        "required": True,
        "help": "such as 202502 202503",
    },
    "--output": {
        "help": "a new folder for the whole result; otherwise its first rows are shown"
    },
    "--rows": {"type": int, "default": 50, "help": "how many rows to show"},
    "statement": {"help": "Spark SQL over the tables and views"},
    "plan": {"choices": sorted(discover_plans()), "metavar": "plan"},
    "stream": {
        "choices": (
            "fact",
            "hourly",
            "closed-hours",
            "reports",
            "live-state",
            "changes",
            "alerts",
        )
    },
}
_ARCHIVE = ("--archive", "--format", "--tasks")
_LOG = ("--warehouse", "--log", "--kafka", "--batch-size")
_STREAM_TABLES = (
    closed_hours.CLOSED_HOURS,
    closed_hours.UNTIMELY_READINGS,
    stations.REPORTS,
    stations.LIVE_STATE,
    stations.STATE_CHANGES,
    alerts.FIRED_ALERTS,
)
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], Sequence[str]]] = {}


class CommandFailed(Exception):
    """Raised when a command completes but its result requires a non-zero exit status."""


def _register_command(name: str, *options: str):
    def register(handler: Callable[[SparkSession, Options], None]):
        _COMMANDS[name] = (handler, options)
        return handler

    return register


@_register_command(
    "scheduled",
    *_ARCHIVE,
    "--warehouse",
    "--as-of",
    "--zones",
    "--min-stations",
    "--batch-size",
)
def _run_scheduled(spark: SparkSession, options: Options) -> None:
    """Publish and load new feed fetches, run quality checks, and refresh the rollups."""
    result = scheduled.run_once(
        _read_fetch_stream(spark, options),
        Warehouse(spark, options.warehouse),
        _resolve_as_of(options),
        _read_zones(spark, options),
        options.min_stations,
        options.batch_size,
    )
    result.statistics.show(vertical=True)
    _raise_on_failed_checks(result.failed_checks)


@_register_command("produce", *_ARCHIVE, *_LOG, "--continuous")
def _run_produce(spark: SparkSession, options: Options) -> None:
    """Publish new feed fetches. Exit with status 1 if a feed produced no messages in a new run."""
    warehouse = Warehouse(spark, options.warehouse)
    fetches_df = _read_fetch_stream(spark, options)
    previous_loads = warehouse.fetch_log.create().loads()
    finish(
        ingest.start_producer(
            fetches_df,
            _open_message_log(spark, options),
            warehouse,
            not options.continuous,
        )
    )
    failed_runs_df = producer.find_failed_runs(warehouse, previous_loads)
    if count := failed_runs_df.count():
        failed_runs_df.orderBy(F.desc("run_id")).show()
        raise CommandFailed(f"a feed gave no message in {count} of the new runs")


@_register_command(
    "consume", *_LOG, "--tasks", "--zones", "--as-of", "--continuous", "--seconds"
)
def _run_consume(spark: SparkSession, options: Options) -> None:
    """Load new messages into the raw, fact, hourly and dimension tables."""

    def start_query(drain: bool) -> StreamingQuery:
        return ingest.start_consumer(
            _repartition_stream(_open_message_log(spark, options).stream(), options),
            Warehouse(spark, options.warehouse),
            zones=_read_zones(spark, options),
            now=lambda: _resolve_as_of(options),
            drain=drain,
        )

    if options.seconds:
        run_for(start_query, options.seconds)
    else:
        finish(start_query(not options.continuous))


@_register_command("watch", "stream", "--source", "--warehouse", "--continuous")
def _run_watch(spark: SparkSession, options: Options) -> None:
    """Run one streaming job on incoming raw status rows (or metric samples, for alerts)."""
    warehouse = Warehouse(spark, options.warehouse)
    drain = not options.continuous
    schema = (
        schemas.METRIC_SAMPLES if options.stream == "alerts" else schemas.RAW_STATUS
    )
    stream_df = (
        files.stream_reader(spark)
        .schema(schemas.to_ddl(schema))
        .parquet(options.source)
    )
    if options.stream == "closed-hours":
        finish(*closed_hours.start_closed_hours(stream_df, warehouse, drain=drain))
    elif options.stream == "changes":

        def read_current_stations() -> DataFrame:
            return get_current_versions(warehouse.dimension.create().read())

        finish(
            stations.start_state_changes(
                stream_df, read_current_stations, warehouse, drain
            )
        )
    else:
        start_query = {
            "fact": ingest.start_fact_stream,
            "hourly": ingest.start_hourly_stream,
            "reports": stations.start_distinct_reports,
            "live-state": stations.start_live_state,
            "alerts": alerts.start_alerts,
        }[options.stream]
        finish(start_query(stream_df, warehouse, drain=drain))


@_register_command("rebuild", "--data", "--warehouse", "--as-of")
def _run_rebuild(spark: SparkSession, options: Options) -> None:
    """Rebuild all seven tables from raw extracts."""
    table_names = ("raw_station_status", "raw_station_info", "city_zones")
    extracts = (read_extract(spark, options.data, name) for name in table_names)
    rebuild.rebuild_warehouse(
        Warehouse(spark, options.warehouse), *extracts, _resolve_as_of(options)
    )


@_register_command("summary", "--warehouse", "--as-of", "--scored")
def _run_summary(spark: SparkSession, options: Options) -> None:
    """Rebuild the station summary."""
    warehouse = Warehouse(spark, options.warehouse)
    print(
        rebuild.refresh_summary(warehouse, _resolve_as_of(options), options.scored),
        "stations written",
    )


@_register_command("daily", "--warehouse", "--as-of")
def _run_daily(spark: SparkSession, options: Options) -> None:
    """Recompute daily aggregates for station-days with new readings."""
    loads.refresh_stale_days(
        Warehouse(spark, options.warehouse), _resolve_as_of(options)
    )


@_register_command("check", "--warehouse", "--log", "--as-of", "--min-stations")
def _run_check(spark: SparkSession, options: Options) -> None:
    """Run the quality gate. Exit with status 1 if an error-level check fails."""
    warehouse = Warehouse(spark, options.warehouse)
    now = _resolve_as_of(options)
    stats_df = scheduled.statistics(warehouse, now)
    log = FolderLog(spark, options.log or options.warehouse)
    report_df = scheduled.run_warehouse_checks(
        warehouse, stats_df, log, now, options.min_stations
    )
    _raise_on_failed_checks(gate.failed_checks(report_df))


@_register_command("stats", "--warehouse", "--as-of")
def _run_stats(spark: SparkSession, options: Options) -> None:
    """Show the size of each layer and the last hour's activity."""
    scheduled.statistics(
        Warehouse(spark, options.warehouse), _resolve_as_of(options)
    ).show(vertical=True)


@_register_command("purge", "--warehouse", "--as-of", "--keep-months", "--rows")
def _run_purge(spark: SparkSession, options: Options) -> None:
    """Move expired rows from the raw and fact tables to the warehouse archive."""
    warehouse = Warehouse(spark, options.warehouse)
    report_df = retention.purge(
        warehouse, clock.to_utc_date(_resolve_as_of(options)), options.keep_months
    )
    report_df.orderBy("table_name", "month").show(options.rows, truncate=False)


@_register_command("replay", "--warehouse", "--months", "--as-of", "--rows")
def _run_replay(spark: SparkSession, options: Options) -> None:
    """Rebuild the fact table and its rollups from raw rows for the given months."""
    warehouse = Warehouse(spark, options.warehouse)
    maintenance.replay_months(warehouse, options.months, _resolve_as_of(options))
    maintenance.compute_monthly_totals(warehouse).orderBy("month").show(options.rows)


@_register_command("recover", "--warehouse", "--log", "--since", "--as-of", "--rows")
def _run_recover(spark: SparkSession, options: Options) -> None:
    """Consume a file-based log's backlog, then replay messages missing from the warehouse."""
    warehouse = Warehouse(spark, options.warehouse)
    now = _resolve_as_of(options)
    log = FolderLog(spark, options.log or options.warehouse)
    messages_df = log.read(options.since)
    finish(ingest.start_consumer(log.stream(), warehouse, now=lambda: now))
    totals_df = recovery.compute_station_totals(
        warehouse, recovery.replay_log(messages_df, warehouse, options.since, now)
    )
    totals_df.filter(F.col("restored_rows") > 0).show(options.rows)


@_register_command("monitor", "--warehouse", "--since", "--output", "--rows")
def _run_monitor(spark: SparkSession, options: Options) -> None:
    """Sample the warehouse's producer and consumer counters and list pipeline incidents."""
    warehouse = Warehouse(spark, options.warehouse)
    monitoring.store_samples(warehouse, options.since)
    _write_or_show(
        monitoring.find_pipeline_incidents(warehouse).orderBy(F.desc("fired_at")),
        options,
    )


@_register_command("compact", "--warehouse", "--months", "--as-of")
def _run_compact(spark: SparkSession, options: Options) -> None:
    """Compact small files for the given months in every table and the warehouse's message log."""
    warehouse = Warehouse(spark, options.warehouse)
    compaction.compact_warehouse(
        warehouse, options.months, _resolve_as_of(options), _STREAM_TABLES
    )
    if not compaction.compact_log(
        FolderLog(spark, warehouse.root), warehouse, options.months
    ):
        logger.warning(
            "the message log was left as it is, because it is not fully consumed"
        )


@_register_command("sql", "statement", "--warehouse", "--output", "--rows")
def _sql(spark: SparkSession, options: Options) -> None:
    """Query the warehouse with Spark SQL."""
    rebuild.register_views(Warehouse(spark, options.warehouse), *_STREAM_TABLES)
    _write_or_show(spark.sql(options.statement), options)


@_register_command("plan", "plan", "--data", "--as-of", "--output", "--rows")
def _run_plan(spark: SparkSession, options: Options) -> None:
    """Run a named plan on a directory of extracts."""
    plan = discover_plans()[options.plan]
    pass_as_of = (
        options.as_of is not None and "as_of" in inspect.signature(plan).parameters
    )
    _write_or_show(
        plan(spark, options.data, **({"as_of": options.as_of} if pass_as_of else {})),
        options,
    )


def _resolve_as_of(options: Options) -> datetime:
    return options.as_of or clock.now()


def _read_fetch_stream(spark: SparkSession, options: Options) -> DataFrame:
    fetches_df = archive.read_fetches(
        spark, options.archive, options.format, streaming=True
    )
    return _repartition_stream(fetches_df, options)


def _repartition_stream(stream_df: DataFrame, options: Options) -> DataFrame:
    return stream_df.repartition(options.tasks) if options.tasks else stream_df


def _open_message_log(spark: SparkSession, options: Options) -> MessageLog:
    if options.kafka:
        return KafkaLog(spark, options.kafka, TOPICS, options.batch_size)
    return FolderLog(spark, options.log or options.warehouse, options.batch_size)


def _read_zones(spark: SparkSession, options: Options) -> DataFrame | None:
    if options.zones is None:
        return None
    return spark.read.schema(schemas.to_ddl(schemas.CITY_ZONES)).parquet(options.zones)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=False)


def _raise_on_failed_checks(failed_checks: Sequence[str]) -> None:
    if failed_checks:
        raise CommandFailed(f"the quality gate failed: {', '.join(failed_checks)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="docktide", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("plans", help="List the named plans.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "plans":
        for name, plan in sorted(discover_plans().items()):
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("docktide").setLevel(logging.INFO)
    handler, _ = _COMMANDS[options.command]
    spark = SparkSession.getActiveSession() or build_session(
        f"docktide {options.command}"
    )
    try:
        handler(spark, options)
    except (
        CommandFailed,
        UnfinishedBatchError,
        FileExistsError,
        FileNotFoundError,
    ) as exc:
        logger.error("%s", exc)
        return 1
    return 0
