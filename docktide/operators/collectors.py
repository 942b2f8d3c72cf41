"""Collector metrics derived from the event log of counter increments and timings.

Events can be delivered twice, so operators that read the log deduplicate by `event_id`.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock
from docktide.functions.labels import series_name
from docktide.operators.fetches import OK
from docktide.operators.messages import READABLE, flatten_messages
from docktide.operators.rates import SERIES, Selector

API_CALLS = Selector("api_calls_total")
API_ERRORS = Selector("api_errors_total")
SEND_SUCCESSES = Selector("messages_produced_total", status="success")
SEND_FAILURES = Selector("messages_produced_total", status="error")
MESSAGES_CONSUMED = Selector("messages_consumed_total")
ROWS_INSERTED = Selector("rows_inserted_total")
INSERTION_ERRORS = Selector("insertion_errors_total")

SCRAPE_SECONDS = 10
INF_BUCKET_BOUND = "+Inf"

# Bucket upper bounds, in seconds, for each latency histogram.
HISTOGRAM_BOUNDS = {
    "api_response_seconds": (0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0),
    "batch_processing_seconds": (0.01, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0),
}

_RUN_TOTALS = {
    "send_successes": SEND_SUCCESSES,
    "send_failures": SEND_FAILURES,
    "messages_consumed": MESSAGES_CONSUMED,
    "messages_inserted": ROWS_INSERTED,
    "insert_errors": INSERTION_ERRORS,
}


def producer_events(fetch_log: DataFrame) -> DataFrame:
    """Convert the built-in producer's fetch log to `schemas.COLLECTOR_EVENTS` rows.

    Each fetch emits a call increment, a timing if it has a duration, and either an error increment
    or its message count. The `instance` label is the feed URL.
    """
    is_ok, one = F.col("outcome") == OK, F.lit(1)

    def build_event(metric: str, amount: Column, **labels: Column) -> Column:
        labels = {"job": F.lit("producer"), "instance": F.col("url"), **labels}
        map_args = (
            arg for name, value in labels.items() for arg in (F.lit(name), value)
        )
        return F.struct(
            F.xxhash64("fetch_id", F.lit(metric)).alias("event_id"),
            F.lit(metric).alias("metric"),
            F.create_map(*map_args).alias("labels"),
            amount.cast("double").alias("amount"),
        )

    endpoint = F.col("endpoint")
    sent_count = F.when(is_ok, F.col("message_count"))
    events = F.array(
        build_event(API_CALLS.metric, one, endpoint=endpoint),
        build_event(
            "api_response_seconds", F.col("elapsed_seconds"), endpoint=endpoint
        ),
        build_event(API_ERRORS.metric, F.when(~is_ok, one), endpoint=endpoint),
        build_event(
            SEND_SUCCESSES.metric,
            sent_count,
            topic=F.col("topic"),
            status=F.lit("success"),
        ),
    )
    exploded = fetch_log.select(
        "run_id", clock.epoch_to_timestamp("fetched_at").alias("ts"), F.inline(events)
    )
    return exploded.filter(F.col("amount").isNotNull()).select(
        *schemas.COLLECTOR_EVENTS
    )


def consumer_counts(
    decoded: DataFrame, tables_by_topic: Mapping[str, str]
) -> DataFrame:
    """Compute a batch's consumer counter increments per scrape interval, based on `appended_at`.

    Every message counts as consumed from its topic. Readable messages also count as inserted into
    the topic's table in `tables_by_topic`.
    """
    messages = flatten_messages(decoded)
    scrape_counts = messages.groupBy("topic", _scrape_index("appended_at")).agg(
        F.count("*").alias("consumed"),
        F.count_if(F.col("outcome") == READABLE).alias("inserted"),
    )
    table = F.coalesce(
        *(
            F.when(F.col("topic") == topic, name)
            for topic, name in tables_by_topic.items()
        )
    )
    increments = F.array(
        counter_increment(
            MESSAGES_CONSUMED, "topic", F.col("topic"), F.col("consumed")
        ),
        counter_increment(ROWS_INSERTED, "table", table, F.col("inserted")),
    )
    ts = F.timestamp_seconds(F.col("tick") * SCRAPE_SECONDS).alias("ts")
    return scrape_counts.select(ts, F.inline(increments)).filter(F.col("amount") > 0)


def counter_increment(
    counter: Selector, label_name: str, label_value: Column, amount: Column
) -> Column:
    """Build a (`metric`, `labels`, `amount`) increment struct for a single-label counter."""
    labels = F.create_map(F.lit(label_name), label_value).alias("labels")
    return F.struct(
        F.lit(counter.metric).alias("metric"), labels, amount.alias("amount")
    )


def counter_samples(increments: DataFrame) -> DataFrame:
    """Convert increments to running totals at every scrape, as `schemas.METRIC_SAMPLES` rows.

    Idle scrapes are forward-filled. Each series starts at its first positive total, and all series
    end at the scrape after the last increment. Running totals are partitioned by day and seeded
    with the sum of earlier days, so no task holds the full history of a series.
    """
    series_keys = ("metric", "pairs")
    scrapes_per_day = clock.DAY // SCRAPE_SECONDS
    last_scrape = (
        increments.select(_scrape_index("ts")).agg(F.max("tick")).first()[0] or 0
    )
    scrape_totals = (
        increments.filter(F.col("metric").endswith("_total") & (F.col("amount") > 0))
        .groupBy(
            "metric",
            F.sort_array(F.map_entries("labels")).alias("pairs"),
            _scrape_index("ts"),
        )
        .agg(F.sum("amount").alias("amount"))
        .withColumn("day", F.floor(F.col("tick") / scrapes_per_day))
    )

    def fill_running_totals(
        df: DataFrame, keys: tuple[str, ...], index_col: str, end: Column
    ) -> DataFrame:
        """Forward-fill each group's running total from its first time index through `end`."""
        window = Window.partitionBy(*keys).orderBy(index_col)
        totals = (
            df.filter(F.col(index_col) <= end)
            .groupBy(*keys, index_col)
            .agg(F.sum("amount").alias("own"))
        )
        fill_end = F.coalesce(F.lead(index_col).over(window) - 1, end)
        cumulative = totals.withColumns(
            {"amount": F.sum("own").over(window), "until": fill_end}
        )
        return cumulative.select(
            *keys, F.explode(F.sequence(index_col, "until")).alias(index_col), "amount"
        )

    shifted_totals = scrape_totals.withColumn("day", F.col("day") + 1)
    day_offsets = fill_running_totals(
        shifted_totals, series_keys, "day", F.lit(last_scrape // scrapes_per_day)
    )
    scrape_totals = scrape_totals.unionByName(
        day_offsets.withColumn("tick", F.col("day") * scrapes_per_day)
    )
    day_end = F.least((F.col("day") + 1) * scrapes_per_day - 1, F.lit(last_scrape))
    return fill_running_totals(
        scrape_totals, (*series_keys, "day"), "tick", day_end
    ).select(
        "metric",
        F.map_from_entries("pairs").alias("labels"),
        F.timestamp_seconds(F.col("tick") * SCRAPE_SECONDS).alias("ts"),
        F.col("amount").cast("double").alias("sample_value"),
    )


def _scrape_index(timestamp_col: str) -> Column:
    """Return the index of the first scrape at or after the timestamp."""
    return F.ceil(F.unix_micros(timestamp_col) / (SCRAPE_SECONDS * 1_000_000)).alias(
        "tick"
    )


def _deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Project and deduplicate events. Duplicates match on every column, so `distinct` suffices."""
    return events.select("event_id", "amount", *columns).distinct()


def counter_series(
    events: DataFrame, start: datetime, end: datetime, step: int = SCRAPE_SECONDS
) -> DataFrame:
    """Compute each counter's running total at every step from `start` to `end`.

    Idle steps are forward-filled. Events before `start` count towards the first step, so each
    series has at most one row per step before the window sort.
    """
    start_epoch = clock.to_epoch_seconds(start)
    last_step = (clock.to_epoch_seconds(end) - start_epoch) // step
    elapsed_micros = F.unix_micros("ts") - start_epoch * 1_000_000
    step_index = F.greatest(F.ceil(elapsed_micros / (step * 1_000_000)), F.lit(0))
    counter_events = events.filter(
        F.col("metric").endswith("_total") & (step_index <= last_step)
    )
    step_totals = (
        _deduplicate_events(
            counter_events,
            "metric",
            series_name().alias("series"),
            step_index.alias("tick"),
        )
        .groupBy(*SERIES, "tick")
        .agg(F.zeroifnull(F.sum("amount")).alias("amount"))
    )
    series_window = Window.partitionBy(*SERIES).orderBy("tick")
    cumulative = step_totals.withColumns(
        {
            "counter_value": F.sum("amount").over(series_window),
            "until": F.lead("tick", default=last_step + 1).over(series_window) - 1,
        }
    )
    return cumulative.withColumn("tick", F.explode(F.sequence("tick", "until"))).select(
        *SERIES,
        F.timestamp_seconds(F.col("tick") * step + start_epoch).alias("ts"),
        "counter_value",
    )


def run_totals(events: DataFrame) -> DataFrame:
    """Aggregate sent, consumed and inserted messages, batches and errors per collector run."""
    total_name = F.coalesce(
        *(F.when(selector.matches(), name) for name, selector in _RUN_TOTALS.items())
    )
    run_events = _deduplicate_events(
        events.filter(F.col("run_id").isNotNull()), "run_id", total_name.alias("total")
    )
    *message_totals, insert_errors = (
        F.zeroifnull(F.sum(F.when(F.col("total") == name, F.col("amount")))).alias(name)
        for name in _RUN_TOTALS
    )
    batch_count = F.count_if(F.col("total") == "messages_inserted").alias(
        "batches_inserted"
    )
    return run_events.groupBy("run_id").agg(*message_totals, batch_count, insert_errors)


def latency_histograms(events: DataFrame) -> DataFrame:
    """Compute each timing series' cumulative count per upper bound `le`, total count and sum."""
    timings = events.filter(
        F.col("metric").isin(*HISTOGRAM_BOUNDS) & F.col("amount").isNotNull()
    )

    def build_bucket(le: str, count: Column) -> Column:
        return F.struct(F.lit(le).alias("le"), count.alias("bucket_count"))

    def build_buckets(bounds: tuple[float, ...]) -> Column:
        finite_buckets = (
            build_bucket(str(bound), F.count_if(F.col("amount") <= bound))
            for bound in bounds
        )
        return F.array(*finite_buckets, build_bucket(INF_BUCKET_BOUND, F.count("*")))

    metric_buckets = (
        F.when(F.col("metric") == name, build_buckets(bounds))
        for name, bounds in HISTOGRAM_BOUNDS.items()
    )
    return (
        _deduplicate_events(timings, "metric", series_name().alias("series"))
        .groupBy(*SERIES)
        .agg(
            F.coalesce(*metric_buckets).alias("buckets"),
            F.count("*").alias("total_count"),
            F.sum("amount").alias("total_seconds"),
        )
        .select(*SERIES, F.inline("buckets"), "total_count", "total_seconds")
    )
