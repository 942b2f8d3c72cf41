"""Evaluate inactivity alert rules over a stream of counter samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docktide.operators import alerts
from docktide.operators.joins import skew_aware_join
from docktide.operators.rates import RANGE_SECONDS, SERIES, STEP_SECONDS
from docktide.session import cached, run_concurrently
from docktide.sources.table import TableSpec
from docktide.sources.warehouse import BY_MONTH_AND_LOAD, Warehouse
from docktide.streaming.carry import BatchStateStore
from docktide.streaming.runner import Batch, for_each_batch

FIRED_ALERTS = TableSpec(
    "fired_alerts",
    {
        "alert": "string",
        "series": "string",
        "active_since": "timestamp",
        "fired_at": "timestamp",
    },
    BY_MONTH_AND_LOAD,
    dated_by="fired_at",
)

_SAMPLE_SCHEMA = {
    "metric": "string",
    "series": "string",
    "ts": "timestamp",
    "sample_value": "double",
}


def start_alerts(
    samples: DataFrame,
    warehouse: Warehouse,
    rules: Sequence[alerts.AlertRule] = alerts.INACTIVITY_RULES,
    drain: bool = True,
) -> StreamingQuery:
    """Append each alert once, when a later sample in its series confirms that it fired.

    Each rule must monitor a single metric, and each series' samples must arrive in time order.
    Whether an alert fires depends only on a lookback window of the hold duration plus one range
    and one step. Only that window is stored as state; pending alerts are recomputed from it.
    """
    if any(len(rule.selectors) != 1 for rule in rules):
        raise ValueError("a streamed rule must watch exactly one metric")
    table = warehouse.table(FIRED_ALERTS).create()
    checkpoint = warehouse.checkpoint(FIRED_ALERTS.name)
    state_store = BatchStateStore(warehouse.spark, checkpoint, _SAMPLE_SCHEMA)
    lookback_seconds = max(rule.hold for rule in rules) + RANGE_SECONDS + STEP_SECONDS
    lookback_interval = F.expr(f"INTERVAL {lookback_seconds} SECOND")

    def evaluate_rules(batch: Batch) -> None:
        previous_state = state_store.before(batch).withColumn("seen_until", F.col("ts"))
        with cached(
            previous_state.unionByName(batch.rows, allowMissingColumns=True)
        ) as all_samples:
            progress = all_samples.groupBy(*SERIES).agg(
                F.max("seen_until").alias("seen_until"),
                F.max("ts").alias("known_until"),
            )
            in_lookback = F.col("ts") >= F.col("known_until") - lookback_interval
            next_state = skew_aware_join(all_samples, progress, SERIES).filter(
                in_lookback
            )
            fired_alerts = _filter_newly_fired(
                alerts.find_incidents_in_monitored_samples(all_samples, rules),
                progress,
                rules,
            )
            run_concurrently(
                warehouse.spark,
                lambda: table.append(fired_alerts, batch.load_id),
                lambda: state_store.leave(batch, next_state),
            )

    monitored_samples = alerts.select_monitored_samples(samples, rules).filter(
        F.col("sample_value").isNotNull()
    )
    return for_each_batch(monitored_samples, evaluate_rules, checkpoint, drain)


def _filter_newly_fired(
    incidents: DataFrame, progress: DataFrame, rules: Sequence[alerts.AlertRule]
) -> DataFrame:
    """Return incidents first confirmed by this batch: `seen_until <= fired_at < known_until`."""
    metric = F.coalesce(
        *(
            F.when(F.col("alert") == rule.name, rule.selectors[0].metric)
            for rule in rules
        )
    )
    fired_at = F.col("fired_at")
    is_new = F.col("seen_until").isNull() | (fired_at >= F.col("seen_until"))
    with_progress = incidents.withColumn("metric", metric).join(progress, list(SERIES))
    return with_progress.filter(is_new & (fired_at < F.col("known_until")))
