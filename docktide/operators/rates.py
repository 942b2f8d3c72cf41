"""Per-second counter rates over a sliding window, handling counter resets and missed scrapes.

A rate is evaluated at every multiple `t` of the step for which `[t - width, t]` contains at least
two samples. Samples are first pre-aggregated into one pane per step, so downstream cost does not
depend on the scrape frequency. Sliding windows are then computed per time block, with overlapping
panes replicated into each block, so no task holds the full history of a series.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.labels import label, series_name

STEP_SECONDS = 15
RANGE_SECONDS = 5 * clock.MINUTE
SERIES = ("metric", "series")

_MICROS_PER_SECOND = 1_000_000
_BLOCK_SECONDS = 6 * clock.HOUR
# A series starts or ends inside a window if it is this many mean sample intervals from the boundary.
_EDGE_TOLERANCE = 1.1


@dataclass(frozen=True)
class Selector:
    """Selects series by metric name and, optionally, by `status` label."""

    metric: str
    status: str | None = None

    def matches(self) -> Column:
        """Return a predicate that is true for matching samples or events."""
        is_metric = F.col("metric") == self.metric
        return (
            is_metric
            if self.status is None
            else is_metric & (label("status") == self.status)
        )


def filter_by_selectors(samples: DataFrame, selectors: Iterable[Selector]) -> DataFrame:
    """Return the samples that match any of the selectors."""
    return samples.filter(
        reduce(lambda a, b: a | b, (selector.matches() for selector in selectors))
    )


def counter_rates(
    samples: DataFrame, width: int = RANGE_SECONDS, step: int = STEP_SECONDS
) -> DataFrame:
    """Compute `sliding_rates` for every series whose metric name ends in `_total`."""
    counters = samples.filter(F.col("metric").endswith("_total"))
    return sliding_rates(
        counters.withColumn("series", series_name()), SERIES, width, step
    )


def sliding_rates(
    samples: DataFrame,
    keys: Sequence[str],
    width: int = RANGE_SECONDS,
    step: int = STEP_SECONDS,
) -> DataFrame:
    """Compute `samples`, `increase` and `rate` per series (identified by `keys`) and `eval_time`.

    Null values are skipped, and duplicate timestamps keep only the highest value. A decrease is
    treated as a counter reset to 0. The rate extrapolates the increase towards the window
    boundaries, but not back past the time at which the counter would have been 0.
    """
    if width % step:
        raise ValueError(
            f"the range of {width} s is not a multiple of the step of {step} s"
        )
    windows = _aggregate_sliding_windows(
        _aggregate_panes(samples, keys, step), keys, width // step, step
    )
    window_stats = windows.filter("samples >= 2").selectExpr(
        *keys,
        "samples",
        "increase",
        f"tick * {step * _MICROS_PER_SECOND} AS range_end",
        "(last_at - first_at) / 1e6 AS span",
        "try_divide(span, samples - 1) AS gap",
        "IF(increase > 0, span * first_value / increase, NULL) AS to_zero",
        f"least((first_at - range_end + {width * _MICROS_PER_SECOND}) / 1e6, to_zero) AS to_start",
        "(range_end - last_at) / 1e6 AS to_end",
    )
    start_extension, end_extension = (
        f"IF({distance} >= {_EDGE_TOLERANCE} * gap, gap / 2, {distance})"
        for distance in ("to_start", "to_end")
    )
    return window_stats.selectExpr(
        *keys,
        "timestamp_micros(range_end) AS eval_time",
        "samples",
        "increase",
        f"try_divide(increase * (span + {start_extension} + {end_extension}), span) / {width} AS rate",
    )


def _counter_increase(prev_col: str, value_col: str) -> Column:
    return F.expr(
        f"IF({value_col} < {prev_col}, {value_col}, nvl({value_col} - {prev_col}, 0))"
    )


def _aggregate_panes(samples: DataFrame, keys: Sequence[str], step: int) -> DataFrame:
    """Aggregate the samples in `(previous tick, tick]` into one row per series and `tick`."""
    bucketed = (
        samples.filter(F.col("sample_value").isNotNull())
        .select(
            *keys, F.unix_micros("ts").alias("at"), F.col("sample_value").alias("value")
        )
        .withColumn("tick", F.ceil(F.col("at") / (step * _MICROS_PER_SECOND)))
    )
    # Duplicates are rare, so deduplicate in sort order here to keep the scan from buffering samples.
    pane_window = Window.partitionBy("tick", *keys).orderBy("at", F.desc("value"))
    is_duplicate = F.lag("at").over(pane_window).eqNullSafe(F.col("at"))
    deduplicated = bucketed.withColumn("is_repeat", is_duplicate).filter(
        "NOT is_repeat"
    )
    return (
        deduplicated.withColumn("before", F.lag("value").over(pane_window))
        .groupBy("tick", *keys)
        .agg(
            F.count("*").alias("samples"),
            F.sum(_counter_increase("before", "value")).alias("increase"),
            F.min("at").alias("first_at"),
            F.min_by("value", "at").alias("first_value"),
            F.max("at").alias("last_at"),
            F.max_by("value", "at").alias("last_value"),
        )
    )


def _aggregate_sliding_windows(
    panes: DataFrame, keys: Sequence[str], ticks: int, step: int
) -> DataFrame:
    """Aggregate panes over a window of `ticks` steps, for every tick whose window contains a pane.

    Each window is a range frame over a block's sorted panes. Sums are recomputed per frame rather
    than updated by subtraction, so an outlier cannot affect a window that does not contain it.

    The increase between consecutive panes counts while the window still contains the earlier
    sample, which is for `reach` more ticks. For adjacent panes, `reach` has two possible values,
    each with its own frame. An increase across a gap is replicated to every tick it applies to.
    """
    block_ticks = max(_BLOCK_SECONDS // step, ticks)
    tick_micros = step * _MICROS_PER_SECOND
    blocks = f"sequence(floor(tick / {block_ticks}), floor((tick + {ticks}) / {block_ticks}))"
    block_window = Window.partitionBy(*keys, "block").orderBy("tick")
    max_lag = ticks - 1
    adjacent_lag = max(ticks - 2, 0)
    # A sample exactly on a tick also starts one more window, which excludes the rest of its pane.
    on_tick = f"last_at = tick * {tick_micros}"
    last_window_tick = F.expr(f"tick + IF({on_tick}, {ticks}, {max_lag})")
    neighbour_cols = {
        "previous_value": F.lag("last_value").over(block_window),
        "reach": F.lag(last_window_tick).over(block_window) - F.col("tick"),
        "to_next": F.least(
            F.lead("tick").over(block_window) - F.col("tick"), F.lit(ticks)
        ),
    }
    tick_offsets = (
        f"sequence(0, greatest(to_next - 1, IF(reach < {adjacent_lag}, reach, 0)))"
    )
    pane_cols = ("samples", "first_at", "first_value", "last_at")
    contributions = (
        panes.withColumn("block", F.explode(F.expr(blocks)))
        .withColumns(neighbour_cols)
        .withColumn("step_in", _counter_increase("previous_value", "first_value"))
        .withColumn("age", F.explode(F.expr(tick_offsets)))
        .selectExpr(
            *keys,
            "block",
            "age < to_next AS is_latest",
            *(f"IF(age = 0, {name}, NULL) AS {name}" for name in pane_cols),
            f"IF(age = 0, increase + IF(reach = {max_lag}, step_in, 0), 0) AS increase",
            f"IF(age = 0 AND reach = {adjacent_lag} AND reach < {max_lag}, step_in, 0) AS adjacent",
            f"IF(age <= reach AND reach < {adjacent_lag}, step_in, 0) AS across_pause",
            *(
                f"IF(age = 0 AND {on_tick}, last_{n}, NULL) AS edge_{n}"
                for n in ("at", "value")
            ),
            "tick + age AS tick",
        )
    )
    frame = block_window.rangeBetween(-max_lag, 0)
    boundary_frame = block_window.rangeBetween(-ticks, -ticks)

    def first_in_window(name: str) -> Column:
        first_in_frame = F.first(f"first_{name}", ignorenulls=True).over(frame)
        return F.coalesce(
            F.max(f"edge_{name}").over(boundary_frame), first_in_frame
        ).alias(f"first_{name}")

    increase = (
        F.sum("increase").over(frame)
        + F.sum("adjacent").over(block_window.rangeBetween(-adjacent_lag, 0))
        + F.sum("across_pause").over(block_window.rangeBetween(0, 0))
    )
    windows = contributions.select(
        *keys,
        "tick",
        F.expr(f"is_latest AND floor(tick / {block_ticks}) = block").alias("is_wanted"),
        (F.sum("samples").over(frame) + F.count("edge_at").over(boundary_frame)).alias(
            "samples"
        ),
        increase.alias("increase"),
        first_in_window("at"),
        first_in_window("value"),
        F.max("last_at").over(frame).alias("last_at"),
    )
    return windows.filter("is_wanted").drop("is_wanted")


def pivot_metric_rates(rates: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Pivot rates into one column per metric, keyed by series labels and evaluation time.

    A column is null where its metric has no rate, so arithmetic on unmatched series yields null.
    """
    if len(metrics) == 1:
        metric_rates = rates.filter(F.col("metric") == metrics[0])
        return metric_rates.select(
            "series", "eval_time", F.col("rate").alias(metrics[0])
        )
    return rates.groupBy("series", "eval_time").agg(
        *(
            F.max(F.when(F.col("metric") == name, F.col("rate"))).alias(name)
            for name in metrics
        )
    )
