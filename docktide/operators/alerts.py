"""Alert rules on five-minute counter rates, evaluated every 15 seconds.

An alert is pending from the first step at which its condition is true, and fires once it has stayed
true for the rule's `hold` duration. A single step with a false condition or no rates resets it. A
series that stops reporting therefore raises no alert: its rate is absent, not 0.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.labels import series_name
from docktide.operators import collectors, timeline
from docktide.operators.rates import (
    SERIES,
    STEP_SECONDS,
    Selector,
    pivot_metric_rates,
    filter_by_selectors,
    sliding_rates,
)
from docktide.session import materialize

MAX_ERROR_RATIO = 0.1


@dataclass(frozen=True)
class AlertRule:
    """An alert rule. `condition` and `details` take one rate per selector, matched on labels."""

    name: str
    severity: str
    hold: int
    selectors: tuple[Selector, ...]
    condition: Callable[..., Column]
    details: Callable[..., dict[str, Column]] = lambda *rates: {}

    @property
    def rates(self) -> list[Column]:
        """The rule's rate columns in the output of `pivot_metric_rates`."""
        return [F.col(selector.metric) for selector in self.selectors]


def _is_idle(rate: Column) -> Column:
    return rate == 0


def _error_ratio(errors: Column, rows: Column) -> Column:
    """Return the error ratio, which understates row loss because `errors` counts failed batches."""
    return F.try_divide(errors, rows + errors)


def _outage_reason(calls: Column, errors: Column) -> Column:
    """Return the outage reason, if any. `no_calls` takes precedence; either rate may be null."""
    return F.when(calls == 0, "no_calls").when(errors > 0, "errors")


PRODUCER_INACTIVE = AlertRule(
    "ProducerInactive",
    "warning",
    5 * clock.MINUTE,
    (collectors.SEND_SUCCESSES,),
    _is_idle,
)
CONSUMER_INACTIVE = AlertRule(
    "ConsumerInactive",
    "warning",
    5 * clock.MINUTE,
    (collectors.MESSAGES_CONSUMED,),
    _is_idle,
)
HIGH_ERROR_RATE = AlertRule(
    "HighErrorRate",
    "critical",
    2 * clock.MINUTE,
    (collectors.INSERTION_ERRORS, collectors.ROWS_INSERTED),
    condition=lambda errors, rows: F.round(_error_ratio(errors, rows), 6)
    > MAX_ERROR_RATIO,
    details=lambda errors, rows: {"error_ratio": _error_ratio(errors, rows)},
)
API_DOWN = AlertRule(
    "APIDown",
    "critical",
    5 * clock.MINUTE,
    (collectors.API_CALLS, collectors.API_ERRORS),
    condition=lambda calls, errors: _outage_reason(calls, errors).isNotNull(),
    details=lambda calls, errors: {"reason": _outage_reason(calls, errors)},
)

INACTIVITY_RULES = (PRODUCER_INACTIVE, CONSUMER_INACTIVE)
RULES = (*INACTIVITY_RULES, HIGH_ERROR_RATE, API_DOWN)


def select_monitored_samples(
    samples: DataFrame, rules: Sequence[AlertRule], series: Column | None = None
) -> DataFrame:
    """Filter samples by the rules' selectors and add a `series` name, by default from all labels."""
    series = series_name() if series is None else series
    selectors = {selector for rule in rules for selector in rule.selectors}
    if len({selector.metric for selector in selectors}) < len(selectors):
        raise ValueError(
            "rules that are evaluated together must select a metric in the same way"
        )
    filtered = filter_by_selectors(
        samples, sorted(selectors, key=lambda selector: selector.metric)
    )
    return filtered.select("metric", series.alias("series"), "ts", "sample_value")


def compute_alert_states(samples: DataFrame, rule: AlertRule) -> DataFrame:
    """Return a pending or firing row for each series and step where the rule's condition is true."""
    details = rule.details(*rule.rates)
    active_steps = materialize(
        _compute_matched_rates(select_monitored_samples(samples, [rule]), [rule])
        .filter(rule.condition(*rule.rates))
        .withColumns(details)
    )
    is_firing = F.col("at") - F.col("run_start") >= rule.hold
    return timeline.with_run_start(
        active_steps, ["series"], "at", F.col("at") - STEP_SECONDS
    ).select(
        "series",
        "eval_time",
        *details,
        F.timestamp_seconds("run_start").alias("active_since"),
        F.when(is_firing, "firing").otherwise("pending").alias("state"),
        F.lit(rule.severity).alias("severity"),
    )


def alert_incidents(
    samples: DataFrame, rules: Sequence[AlertRule] = RULES
) -> DataFrame:
    """Return one row per run of active steps that fired, evaluating all rules in a single pass."""
    return find_incidents_in_monitored_samples(
        select_monitored_samples(samples, rules), rules
    )


def find_incidents_in_monitored_samples(
    monitored_samples: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    """Compute `alert_incidents` from the output of `select_monitored_samples`."""

    def evaluate_rule(rule: AlertRule) -> Column:
        return F.struct(
            F.lit(rule.name).alias("alert"),
            F.lit(rule.severity).alias("severity"),
            F.lit(rule.hold).alias("hold"),
            rule.condition(*rule.rates).alias("holds"),
        )

    evaluations = F.inline(F.array(*map(evaluate_rule, rules)))
    active_steps = (
        _compute_matched_rates(monitored_samples, rules)
        .select("series", "at", evaluations)
        .filter("holds")
    )
    keys = ["alert", "severity", "hold", "series"]
    fired_at = F.col("run_start") + F.col("hold")
    return (
        timeline.find_consecutive_runs(
            active_steps, keys, "at", F.col("at") - STEP_SECONDS
        )
        .filter(fired_at <= F.col("run_end"))
        .select(
            "alert",
            "series",
            F.timestamp_seconds("run_start").alias("active_since"),
            F.timestamp_seconds(fired_at).alias("fired_at"),
            F.timestamp_seconds("run_end").alias("last_active_at"),
            "severity",
        )
    )


def _compute_matched_rates(
    monitored_samples: DataFrame, rules: Sequence[AlertRule]
) -> DataFrame:
    metrics = sorted({selector.metric for rule in rules for selector in rule.selectors})
    pivoted_rates = pivot_metric_rates(
        sliding_rates(monitored_samples, SERIES), metrics
    )
    return pivoted_rates.withColumn("at", F.unix_seconds("eval_time"))
