"""Time series for the monitoring dashboard: throughput, buffer levels and feed latency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.labels import label, series_name
from docktide.operators import collectors, timeline
from docktide.operators.fetches import LATENCY_PERCENTILES
from docktide.operators.rates import filter_by_selectors, sliding_rates

ERROR_TARGETS = {
    "api_errors": collectors.API_ERRORS,
    "insertion_errors": collectors.INSERTION_ERRORS,
}
TARGETS = {
    "produced_success": collectors.SEND_SUCCESSES,
    "produced_error": collectors.SEND_FAILURES,
    "consumed": collectors.MESSAGES_CONSUMED,
    "inserted": collectors.ROWS_INSERTED,
    **ERROR_TARGETS,
}
RED_ERRORS_PER_MINUTE = 1
YELLOW_BUFFER_SIZE = 50
RED_BUFFER_SIZE = 90

_DECIMAL_NUMBER = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Mathematically equal rates can differ because of floating-point rounding.
_RANK_TOLERANCE = 1e-9


def throughput_per_minute(samples: DataFrame) -> DataFrame:
    """Compute events per minute for each target's series over a one-minute sliding window."""
    target = F.coalesce(
        *(F.when(selector.matches(), name) for name, selector in TARGETS.items())
    )
    target_samples = filter_by_selectors(samples, TARGETS.values()).withColumns(
        {"target": target, "series": series_name()}
    )
    per_minute = F.col("rate") * clock.MINUTE
    is_error = F.col("target").isin(*ERROR_TARGETS)
    return sliding_rates(
        target_samples, ["target", "series"], width=clock.MINUTE
    ).select(
        "target",
        "series",
        "eval_time",
        per_minute.alias("per_minute"),
        (is_error & (F.round(per_minute, 6) >= RED_ERRORS_PER_MINUTE)).alias("is_red"),
    )


def buffer_levels(samples: DataFrame, as_of: datetime) -> DataFrame:
    """Return the latest size and warning colour of each consumer buffer at `as_of`."""
    buffer_samples = samples.filter(
        (F.col("metric") == "buffer_size")
        & F.col("sample_value").isNotNull()
        & (F.col("ts") <= clock.timestamp_literal(as_of))
    ).select(
        series_name().alias("series"),
        label("buffer_type").alias("buffer_type"),
        F.col("ts").alias("sampled_at"),
        F.col("sample_value").alias("buffer_size"),
    )
    size = F.col("buffer_size")
    colour = F.when(size >= RED_BUFFER_SIZE, "red").when(
        size >= YELLOW_BUFFER_SIZE, "yellow"
    )
    order_by = ["sampled_at", "buffer_size", "buffer_type"]
    latest = timeline.latest_version(buffer_samples, ["series"], order_by)
    return latest.select(
        *buffer_samples.columns, colour.otherwise("green").alias("colour")
    )


def latency_quantiles(
    samples: DataFrame, histogram: str = "api_response_seconds"
) -> DataFrame:
    """Estimate latency percentiles over time from a histogram's five-minute bucket rates."""
    le = label("le")
    buckets = samples.filter(
        (F.col("metric") == f"{histogram}_bucket")
        & ((le == collectors.INF_BUCKET_BOUND) | le.rlike(_DECIMAL_NUMBER))
    ).withColumns({"series": series_name(without="le"), "le": le})
    return bucket_quantiles(sliding_rates(buckets, ["le", "series"]))


def bucket_quantiles(bucket_rates: DataFrame) -> DataFrame:
    """Interpolate each percentile within the lowest cumulative bucket that reaches its rank.

    Percentiles in the `+Inf` bucket are capped at the highest finite bound. Percentiles are null
    when the time window has no observations.
    """
    is_inf_bucket = F.col("le") == collectors.INF_BUCKET_BOUND
    histogram_window = Window.partitionBy("eval_time", "series")
    ordered_window = histogram_window.orderBy(F.asc_nulls_last("bound"), "le")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = bucket_rates.withColumn(
        "bound", F.when(~is_inf_bucket, F.col("le").cast("double"))
    )
    ranked_buckets = with_bounds.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "lower_bound": F.lag("bound", default=0.0).over(ordered_window),
            "lower_rate": F.lag("rate", default=0.0).over(ordered_window),
            "total": F.max(F.when(is_inf_bucket, F.col("rate"))).over(unbounded_window),
        }
    )

    def estimate_quantile(quantile: float) -> Column:
        rank = F.col("total") * quantile
        lower = F.col("lower_bound")
        reaches_rank = (rank != 0) & (F.col("rate") >= rank * (1 - _RANK_TOLERANCE))
        fraction = F.try_divide(
            rank - F.col("lower_rate"), F.col("rate") - F.col("lower_rate")
        )
        interpolated = F.min_by(
            lower + (F.col("bound") - lower) * fraction,
            F.when(reaches_rank, F.col("place")),
        )
        return F.when(F.bool_or(reaches_rank), F.coalesce(interpolated, F.max("bound")))

    estimates = (
        ranked_buckets.filter(F.col("total").isNotNull())
        .groupBy("series", "eval_time")
        .agg(
            F.count("bound").alias("finite_buckets"),
            *(
                estimate_quantile(quantile).alias(name)
                for name, quantile in LATENCY_PERCENTILES.items()
            ),
        )
    )
    return estimates.filter(F.col("finite_buckets") > 0).drop("finite_buckets")
