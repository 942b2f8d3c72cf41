"""Per-station streaming jobs: deduplicated reports, latest state and state changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docktide import schemas
from docktide.functions import clock
from docktide.operators import timeline
from docktide.operators.fact import BIKES, DOCKS, rate_columns, state_flags
from docktide.operators.joins import join_current, with_station_name
from docktide.operators.states import poll_states, state_changes
from docktide.session import cached, run_concurrently
from docktide.sources.table import TableSpec
from docktide.sources.warehouse import BY_MONTH_AND_LOAD, Warehouse
from docktide.streaming.carry import BatchStateStore
from docktide.streaming.runner import Batch, for_each_batch


def _select_fact_schema(*names: str) -> schemas.Schema:
    return {name: schemas.FACT[name] for name in names}


REPORT_KEY = ["last_reported", "station_id"]
REPORT_VALUES = ["ingestion_timestamp", BIKES, DOCKS]

REPORTS = TableSpec(
    "station_reports",
    _select_fact_schema(
        "station_id", "last_reported", *REPORT_VALUES, "measurement_date"
    ),
    BY_MONTH_AND_LOAD,
    dated_by="measurement_date",
    key=tuple(REPORT_KEY),
)
LIVE_STATE = TableSpec(
    "live_station_state",
    {
        **_select_fact_schema(
            "station_id", "ingestion_timestamp", "last_reported", BIKES, DOCKS
        ),
        **_select_fact_schema("occupancy_rate", "is_operational"),
        "readings_seen": "bigint",
    },
    ("shard",),
    key=("station_id",),
)
STATE_CHANGES = TableSpec(
    "station_state_changes",
    {
        "station_id": "string",
        "changed_at": "timestamp",
        "station_name": "string",
        "old_state": "string",
        "new_state": "string",
    },
    BY_MONTH_AND_LOAD,
    dated_by="changed_at",
)


def start_distinct_reports(
    raw_status: DataFrame, warehouse: Warehouse, drain: bool = True
) -> StreamingQuery:
    """Deduplicate and store reports, which inactive stations can repeat on every poll for months.

    A watermark cannot bound that state, so only each station's latest report time is tracked.
    A later report is new, and one with the same time is a duplicate. Only the rare out-of-order
    report needs a lookup against the reports stored for its date.
    """
    table = warehouse.table(REPORTS).create()
    checkpoint = warehouse.checkpoint(REPORTS.name)
    state_store = BatchStateStore(
        warehouse.spark, checkpoint, {"station_id": "string", "newest": "bigint"}
    )
    reported_at = F.col("last_reported")
    report_date = clock.epoch_to_date(reported_at)

    def append_new_reports(batch: Batch) -> None:
        previous_state = state_store.before(batch)
        reports = batch.rows.dropDuplicates(REPORT_KEY)
        with_state = join_current(reports, previous_state).withColumn(
            "measurement_date", report_date
        )
        with cached(
            with_state.filter(~reported_at.eqNullSafe(F.col("newest")))
        ) as candidates:
            is_late = F.coalesce(reported_at < F.col("newest"), F.lit(False))
            late_reports = candidates.filter(is_late)
            existing = table.scan_days_of(late_reports).filter(
                F.col("load_id") != batch.load_id
            )
            new_reports = candidates.filter(~is_late).unionByName(
                late_reports.join(existing, REPORT_KEY, "left_anti")
            )
            report_times = previous_state.union(
                candidates.select("station_id", "last_reported")
            )
            next_state = report_times.groupBy("station_id").agg(
                F.max("newest").alias("newest")
            )
            run_concurrently(
                warehouse.spark,
                lambda: table.append(new_reports, batch.load_id),
                lambda: state_store.leave(batch, next_state),
            )

    raw_reports = raw_status.select(*REPORT_KEY, *REPORT_VALUES)
    return for_each_batch(raw_reports, append_new_reports, checkpoint, drain)


def start_live_state(
    raw_status: DataFrame, warehouse: Warehouse, drain: bool = True
) -> StreamingQuery:
    """Upsert each station's latest reading and reading count, keeping one state row per station."""
    table = warehouse.table(LIVE_STATE).create()
    order_cols = (
        "ingestion_timestamp",
        "last_reported",
        BIKES,
        DOCKS,
        "is_renting",
        "is_returning",
    )
    latest_readings = (
        raw_status.groupBy("station_id")
        .agg(
            F.max(F.struct(*order_cols)).alias("newest"),
            F.count("*").alias("readings_seen"),
        )
        .select("station_id", "newest.*", "readings_seen")
    )
    return for_each_batch(
        latest_readings.withColumns({**rate_columns(), **state_flags()}),
        lambda batch: table.upsert(batch.rows),
        warehouse.checkpoint(LIVE_STATE.name),
        drain,
        output_mode="update",
    )


def start_state_changes(
    raw_status: DataFrame,
    get_stations: Callable[[], DataFrame],
    warehouse: Warehouse,
    drain: bool = True,
) -> StreamingQuery:
    """Append an event whenever a station becomes empty, becomes full or recovers.

    Polls must arrive in time order. `get_stations` is called on every batch for the current names.
    The state holds each station's latest poll; polls that are not newer than it are ignored.
    """
    table = warehouse.table(STATE_CHANGES).create()
    checkpoint = warehouse.checkpoint(STATE_CHANGES.name)
    state_schema = {
        "station_id": "string",
        "ingestion_timestamp": "bigint",
        "state": "string",
    }
    state_store = BatchStateStore(warehouse.spark, checkpoint, state_schema)

    def append_state_changes(batch: Batch) -> None:
        previous_state = state_store.before(batch)
        with cached(poll_states(batch.rows, after=previous_state)) as polls:
            changes = with_station_name(
                state_changes(polls, previous_state), get_stations()
            )
            next_state = timeline.latest_version(
                previous_state.unionByName(polls),
                ["station_id"],
                ["ingestion_timestamp", "state"],
            )
            run_concurrently(
                warehouse.spark,
                lambda: table.append(changes, batch.load_id),
                lambda: state_store.leave(batch, next_state),
            )

    readings = raw_status.select(
        "station_id", "ingestion_timestamp", "last_reported", BIKES, DOCKS
    )
    return for_each_batch(readings, append_state_changes, checkpoint, drain)
