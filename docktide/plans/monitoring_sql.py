"""SQL equivalents of the plans in `docktide.plans.monitoring`."""

from docktide.plans.feeds_sql import CALLS
from docktide.plans.inputs_sql import DOCUMENTS, NOW, json_text


def _series_key_sql(without: str = "NULL") -> str:
    entries = f"""list_filter(
        list_sort(map_entries(labels)), lambda pair: pair.key IS DISTINCT FROM {without})"""
    pairs = f"list_transform({entries}, lambda pair: pair.key || '=' || pair.value)"
    return f"coalesce(array_to_string({pairs}, ','), '')"


def _rate_ctes_sql(
    sample_filter: str, width: int = 300, series: str = _series_key_sql()
) -> str:
    """Build the `samples` and `rates` CTEs, assigning each sample to every window containing it."""
    return f"""
samples AS (
    SELECT metric, {series} AS series, labels['le'] AS le, labels['status'] AS status,
           epoch_us(ts) AS micros, max(sample_value) AS value
    FROM metric_samples WHERE sample_value IS NOT NULL AND ({sample_filter}) GROUP BY ALL
),
in_ranges AS (
    SELECT *, unnest(generate_series(
        (micros + 14999999) // 15000000 * 15, micros // 1000000 + {width}, 15)) AS t
    FROM samples
),
steps AS (
    SELECT *, lag(value) OVER (PARTITION BY metric, series, le, t ORDER BY micros) AS before
    FROM in_ranges
),
ranges AS (
    SELECT metric, series, le, status, t, count(*) AS n,
           sum(CASE WHEN value < before THEN value ELSE value - before END) AS increase,
           arg_min(value, micros) AS first_value, (max(micros) - min(micros)) / 1e6 AS span,
           (min(micros) - (t - {width}) * 1000000) / 1e6 AS to_start,
           (t * 1000000 - max(micros)) / 1e6 AS to_end
    FROM steps GROUP BY metric, series, le, status, t HAVING n >= 2
),
rates AS (
    SELECT *, make_timestamp(t * 1000000) AS eval_time, span / (n - 1) AS gap,
           CASE WHEN increase > 0 THEN least(to_start, span * first_value / increase)
                ELSE to_start END AS capped,
           increase * (span + CASE WHEN capped >= 1.1 * gap THEN gap / 2 ELSE capped END
                            + CASE WHEN to_end >= 1.1 * gap THEN gap / 2 ELSE to_end END)
               / span / {width} AS rate
    FROM ranges
)"""


def _alert_sql(
    sample_filter: str,
    condition_query: str,
    pending_seconds: int,
    severity: str,
    details: str = "",
) -> str:
    """Build the alert state query for a rule.

    `condition_query` selects `series`, `t` and any `details` columns wherever the rule's
    condition is true.
    """
    return f"""
WITH {_rate_ctes_sql(sample_filter)},
holding AS ({condition_query}),
runs AS (SELECT *, t - 15 * row_number() OVER (PARTITION BY series ORDER BY t) AS run FROM holding),
started AS (SELECT *, min(t) OVER (PARTITION BY series, run) AS since FROM runs)
SELECT series, make_timestamp(t * 1000000) AS eval_time, {details}
       make_timestamp(since * 1000000) AS active_since,
       CASE WHEN t - since >= {pending_seconds} THEN 'firing' ELSE 'pending' END AS state,
       '{severity}' AS severity
FROM started
"""


_EVENTS_CTE = f"""
events AS (
    SELECT DISTINCT ON (event_id) *, {_series_key_sql()} AS series, epoch_us(ts) AS micros
    FROM collector_events
)"""

COUNTER_SERIES = f"""
WITH {_EVENTS_CTE}
SELECT metric, series, make_timestamp(t * 1000000) AS ts, coalesce(sum(amount), 0) AS counter_value
FROM events JOIN generate_series({NOW} - 3600, {NOW}, 10) AS grid(t) ON micros <= t * 1000000
WHERE ends_with(metric, '_total') GROUP BY metric, series, t
"""

PRODUCER_COUNTERS = f"""
WITH {CALLS},
increments AS (
    SELECT fetched_at, 1 AS amount,
           unnest(CASE WHEN outcome = 'ok' THEN ['api_calls_total']
                       ELSE ['api_calls_total', 'api_errors_total'] END) AS metric,
           'endpoint=' || endpoint || ',instance=' || url || ',job=producer' AS series
    FROM calls
    UNION ALL
    SELECT fetched_at, len(list_filter(entries, lambda doc: {json_text("station_id")} <> '')),
           'messages_produced_total',
           'instance=' || url || ',job=producer,status=success,topic=' || topic
    FROM (SELECT fetched_at, url, topic, json_extract(doc, '$.data.stations[*]') AS entries
          FROM calls WHERE outcome = 'ok')
)
SELECT metric, series, make_timestamp(t * 1000000) AS ts, sum(amount)::DOUBLE AS counter_value
FROM increments JOIN generate_series({NOW} - 3600, {NOW}, 10) AS grid(t) ON fetched_at <= t
GROUP BY metric, series, t
"""


def _counter_samples_sql(increments_query: str) -> str:
    """Build a query that samples running totals every ten seconds.

    `increments_query` must select `metric`, `labels`, `micros` and `amount`.
    """
    return f"""
    WITH ticks AS (
        SELECT metric, labels, (micros + 9999999) // 10000000 AS tick, sum(amount) AS amount
        FROM ({increments_query}) GROUP BY ALL
    ),
    grid AS (
        SELECT metric, labels,
               unnest(generate_series(min(tick), (SELECT max(tick) FROM ticks))) AS tick
        FROM ticks GROUP BY metric, labels
    )
    SELECT metric, labels, make_timestamp(tick * 10000000) AS ts,
           (sum(amount) OVER (PARTITION BY metric, labels ORDER BY tick))::DOUBLE AS sample_value
    FROM grid LEFT JOIN ticks USING (metric, labels, tick) QUALIFY sample_value > 0"""


_CONSUMER_SAMPLES = _counter_samples_sql(f"""
    WITH {DOCUMENTS}
    SELECT 'messages_consumed_total' AS metric, map(['topic'], [topic]) AS labels,
           epoch_us(appended_at) AS micros, 1 AS amount
    FROM logged
    UNION ALL
    SELECT 'rows_inserted_total', map(['table'], ['raw_' || replace(topic, '-', '_')]),
           epoch_us(appended_at), 1
    FROM documents""")

_PRODUCER_SAMPLES = _counter_samples_sql(f"""
    WITH {CALLS}
    SELECT unnest(['api_calls_total', 'api_errors_total', 'messages_produced_total']) AS metric,
           map(['status', 'url'], ['success', url]) AS labels, fetched_at * 1000000 AS micros,
           unnest([1, (outcome <> 'ok')::INT, CASE WHEN outcome = 'ok' THEN
               len(list_filter(entries, lambda doc: {json_text("station_id")} <> '')) END])
               AS amount
    FROM (SELECT fetched_at, url, outcome, json_extract(doc, '$.data.stations[*]') AS entries
          FROM calls)""")

CONSUMER_COUNTERS = f"""
SELECT metric, {_series_key_sql()} AS series, ts, sample_value FROM ({_CONSUMER_SAMPLES})
"""


def _total(condition: str) -> str:
    return f"coalesce(sum(amount) FILTER ({condition}), 0)"


_SEND_SUCCESS_FILTER = (
    "metric = 'messages_produced_total' AND labels['status'] = 'success'"
)
_SEND_ERROR_FILTER = "metric = 'messages_produced_total' AND labels['status'] = 'error'"
_CONSUMED_FILTER = "metric = 'messages_consumed_total'"

RUN_TOTALS = f"""
WITH {_EVENTS_CTE}
SELECT run_id, {_total(_SEND_SUCCESS_FILTER)} AS send_successes, {_total(_SEND_ERROR_FILTER)} AS send_failures,
       {_total(_CONSUMED_FILTER)} AS messages_consumed,
       {_total("metric = 'rows_inserted_total'")} AS messages_inserted,
       count(*) FILTER (metric = 'rows_inserted_total') AS batches_inserted,
       {_total("metric = 'insertion_errors_total'")} AS insert_errors
FROM events WHERE run_id IS NOT NULL GROUP BY run_id
"""

LATENCY_HISTOGRAMS = f"""
WITH {_EVENTS_CTE},
bounds AS (
    SELECT 'api_response_seconds' AS metric,
           unnest(['0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '10.0', '+Inf']) AS le
    UNION ALL SELECT 'batch_processing_seconds',
           unnest(['0.01', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '5.0', '+Inf'])
)
SELECT metric, series, le,
       count(*) FILTER (le = '+Inf' OR amount <= try_cast(le AS DOUBLE)) AS bucket_count,
       count(*) AS total_count, sum(amount) AS total_seconds
FROM events JOIN bounds USING (metric) WHERE amount IS NOT NULL GROUP BY metric, series, le
"""

COUNTER_RATES = f"""
WITH {_rate_ctes_sql("ends_with(metric, '_total')")}
SELECT metric, series, eval_time, n AS samples, increase, rate FROM rates
"""

THROUGHPUT_PER_MINUTE = f"""
WITH {_rate_ctes_sql("ends_with(metric, '_total')", width=60)}
SELECT CASE WHEN metric = 'messages_produced_total' AND status IN ('success', 'error')
                THEN 'produced_' || status
            WHEN metric = 'messages_consumed_total' THEN 'consumed'
            WHEN metric = 'rows_inserted_total' THEN 'inserted'
            WHEN metric = 'api_errors_total' THEN 'api_errors'
            WHEN metric = 'insertion_errors_total' THEN 'insertion_errors' END AS target,
       series, eval_time, rate * 60 AS per_minute,
       ends_with(target, '_errors') AND round(per_minute, 6) >= 1 AS is_red
FROM rates WHERE target IS NOT NULL
"""

BUFFER_LEVELS = f"""
SELECT {_series_key_sql()} AS series, labels['buffer_type'] AS buffer_type,
       make_timestamp(epoch_us(ts)) AS sampled_at, sample_value AS buffer_size,
       CASE WHEN sample_value >= 90 THEN 'red'
            WHEN sample_value >= 50 THEN 'yellow' ELSE 'green' END AS colour
FROM metric_samples
WHERE metric = 'buffer_size' AND sample_value IS NOT NULL AND epoch_us(ts) <= {NOW * 1_000_000}
QUALIFY row_number() OVER (PARTITION BY series ORDER BY ts DESC, sample_value DESC) = 1
"""

API_LATENCY_QUANTILES = f"""
WITH {_rate_ctes_sql("metric = 'api_response_seconds_bucket'", series=_series_key_sql(without="'le'"))},
buckets AS (
    SELECT series, eval_time, rate, le,
           CASE WHEN le = '+Inf' THEN 'infinity'::DOUBLE ELSE try_cast(le AS DOUBLE) END AS bound
    FROM rates WHERE le = '+Inf' OR isfinite(bound)
),
stepped AS (
    SELECT *, lag(bound, 1, 0) OVER upwards AS low, lag(rate, 1, 0) OVER upwards AS low_rate,
           max(rate) FILTER (le = '+Inf') OVER whole AS total,
           max(bound) FILTER (le <> '+Inf') OVER whole AS highest
    FROM buckets
    WINDOW whole AS (PARTITION BY series, eval_time), upwards AS (whole ORDER BY bound)
),
asked AS (
    SELECT *, unnest([0.5, 0.95, 0.99]::DOUBLE[]) AS fraction FROM stepped
    WHERE total IS NOT NULL AND highest IS NOT NULL
),
answers AS (
    SELECT series, eval_time, fraction, first(
        CASE WHEN le = '+Inf' THEN highest
             ELSE low + (bound - low) * (fraction * total - low_rate) / nullif(rate - low_rate, 0)
        END ORDER BY bound) FILTER (total <> 0 AND rate >= fraction * total * (1 - 1e-9)) AS seconds
    FROM asked GROUP BY series, eval_time, fraction
)
SELECT series, eval_time, max(seconds) FILTER (fraction = 0.5) AS p50,
       max(seconds) FILTER (fraction = 0.95) AS p95, max(seconds) FILTER (fraction = 0.99) AS p99
FROM answers GROUP BY series, eval_time
"""

_IDLE_SERIES_SQL = "SELECT series, t FROM rates WHERE increase = 0"

PRODUCER_INACTIVE_ALERT = _alert_sql(
    _SEND_SUCCESS_FILTER, _IDLE_SERIES_SQL, 300, "warning"
)

CONSUMER_INACTIVE_ALERT = _alert_sql(_CONSUMED_FILTER, _IDLE_SERIES_SQL, 300, "warning")

HIGH_ERROR_RATE_ALERT = _alert_sql(
    "metric IN ('insertion_errors_total', 'rows_inserted_total')",
    """
    SELECT series, t, errors.rate / nullif(inserted.rate + errors.rate, 0) AS error_ratio
    FROM rates AS errors JOIN rates AS inserted USING (series, t)
    WHERE errors.metric = 'insertion_errors_total' AND inserted.metric = 'rows_inserted_total'
      AND round(error_ratio, 6) > 0.1
    """,
    120,
    "critical",
    details="error_ratio,",
)

API_DOWN_ALERT = _alert_sql(
    "metric IN ('api_calls_total', 'api_errors_total')",
    """
    SELECT series, t,
           CASE WHEN bool_or(metric = 'api_calls_total') THEN 'no_calls' ELSE 'errors' END AS reason
    FROM rates WHERE CASE metric WHEN 'api_calls_total' THEN increase = 0 ELSE increase > 0 END
    GROUP BY series, t
    """,
    300,
    "critical",
    details="reason,",
)

ALERT_INCIDENTS = f"""
SELECT alert, series, active_since, min(eval_time) AS fired_at, max(eval_time) AS last_active_at,
       severity
FROM (
    SELECT 'ProducerInactive' AS alert, * FROM ({PRODUCER_INACTIVE_ALERT})
    UNION ALL BY NAME SELECT 'ConsumerInactive' AS alert, * FROM ({CONSUMER_INACTIVE_ALERT})
    UNION ALL BY NAME SELECT 'HighErrorRate' AS alert, * FROM ({HIGH_ERROR_RATE_ALERT})
    UNION ALL BY NAME SELECT 'APIDown' AS alert, * FROM ({API_DOWN_ALERT})
)
WHERE state = 'firing' GROUP BY alert, series, active_since, severity
"""

SELF_MONITORING_RUN = f"""
WITH metric_samples AS (FROM ({_PRODUCER_SAMPLES}) UNION ALL FROM ({_CONSUMER_SAMPLES}))
SELECT alert, regexp_replace(series, '^(status=success,url|topic)=', '') AS subject,
       * EXCLUDE (alert, series)
FROM ({ALERT_INCIDENTS})
"""

LAST_WATCHED_SAMPLES = f"""
SELECT CASE WHEN {_SEND_SUCCESS_FILTER} THEN 'ProducerInactive' WHEN {_CONSUMED_FILTER} THEN 'ConsumerInactive' END
           AS alert,
       {_series_key_sql()} AS series, make_timestamp(max(epoch_us(ts))) AS last_sampled_at
FROM metric_samples WHERE sample_value IS NOT NULL GROUP BY 1, 2
"""
