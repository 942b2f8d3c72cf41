"""Skew-resistant time series operations that never send all rows of a key to one task.

A window partitioned by station or series puts a key's full history in a single task. These
operations instead partition it into time slices of `span` seconds, process each independently, and
combine only the first and last row of each slice to resolve boundaries. Times are epoch seconds
and unique per key, so a slice has at most `span` rows, however many duplicates the raw input had.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.session import limit_task_size


def latest_version(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, returning each key's greatest `order_cols`, compared left to right.

    Partial aggregation runs before the shuffle, so a hot key sends only one row per task. The
    aggregation is sort-based, so the input to each task must be kept small.
    """
    latest = (
        limit_task_size(df, keys)
        .groupBy(*keys)
        .agg(F.max(F.struct(*order_cols)).alias("_newest"))
    )
    return latest.select(*keys, "_newest.*")


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str] = (),
    keep: Column | None = None,
    span: int = clock.DAY,
) -> DataFrame:
    """Add a `previous` struct with the time and `columns` of the key's preceding row, or null.

    `keep` filters the result and may reference `previous`. Passing it here instead of filtering
    afterwards pushes the predicate ahead of the second shuffle.
    """
    return _with_neighbour(
        df, keys, time_col, columns, keep, span, "previous", F.asc(time_col)
    )


def with_next(
    df: DataFrame, keys: Sequence[str], time_col: str, span: int = clock.DAY
) -> DataFrame:
    """Add a `next` struct with the time of the key's following row, or null."""
    return _with_neighbour(df, keys, time_col, (), None, span, "next", F.desc(time_col))


def _with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
    keep: Column | None,
    span: int,
    output_col: str,
    sort_order: Column,
) -> DataFrame:
    keep = F.lit(True) if keep is None else keep
    neighbour = F.lag(F.struct(time_col, *columns))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(sort_order)
    sliced = _with_time_slice(df, time_col, span).withColumns(
        {
            output_col: neighbour.over(slice_window),
            "_at_edge": _at_edge(time_col, slice_window),
        }
    )
    merged = sliced.filter(F.col("_at_edge") | keep).withColumn(
        output_col,
        F.coalesce(output_col, neighbour.over(_cross_slice_window(keys, sort_order))),
    )
    return merged.filter(keep).drop("_slice", "_at_edge")


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    expected_prev: Column,
    span: int = clock.DAY,
) -> DataFrame:
    """Return `run_start`, `run_end` and `run_rows` for each consecutive run (gaps and islands).

    A row continues a run if the time of the key's preceding row equals `expected_prev`. Otherwise,
    including when `expected_prev` is null, it starts a new run.
    """
    partial_runs = _merge_partial_runs(
        _with_partial_run_start(df, keys, time_col, expected_prev, span), keys, time_col
    )
    return partial_runs.groupBy(*keys, "run_start").agg(
        F.max("_end").alias("run_end"), F.sum("_rows").alias("run_rows")
    )


def with_run_start(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    expected_prev: Column,
    span: int = clock.DAY,
) -> DataFrame:
    """Add `run_start`, the start time of each row's run. See `find_consecutive_runs`."""
    sliced = _with_partial_run_start(df, keys, time_col, expected_prev, span)
    continued_runs = (
        _merge_partial_runs(sliced, keys, time_col)
        .filter(F.col("run_start") < F.col("_piece"))
        .select(*keys, "_slice", F.col("_piece").alias("_continued"), "run_start")
    )
    merged_start = F.when(F.col("_piece") == F.col("_continued"), F.col("run_start"))
    return (
        sliced.join(continued_runs, [*keys, "_slice"], "left")
        .withColumn("run_start", F.coalesce(merged_start, "_piece"))
        .drop("_slice", "_follows", "_piece", "_continued")
    )


def _with_partial_run_start(
    df: DataFrame, keys: Sequence[str], time_col: str, expected_prev: Column, span: int
) -> DataFrame:
    """Add `_piece`, the start time of each row's run within its own slice."""
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(time_col)
    sliced = _with_time_slice(df, time_col, span).withColumn("_follows", expected_prev)
    return sliced.withColumn(
        "_piece", _latest_run_start(time_col, time_col, slice_window)
    )


def _merge_partial_runs(
    sliced: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return one row per partial run, with its `run_start` resolved across slices."""
    partial_runs = sliced.groupBy(*keys, "_slice", "_piece").agg(
        F.min_by("_follows", time_col).alias("_follows"),
        F.max(time_col).alias("_end"),
        F.count("*").alias("_rows"),
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_piece")
    boundary_window = _cross_slice_window(keys, F.asc("_piece"))
    return partial_runs.withColumn(
        "_at_edge", _at_edge("_piece", slice_window)
    ).withColumn("run_start", _latest_run_start("_piece", "_end", boundary_window))


def _latest_run_start(start_col: str, end_col: str, window: WindowSpec) -> Column:
    """Return the running max of `start_col` over rows that don't continue the previous `end_col`."""
    continues_run = F.lag(end_col).over(window) == F.col("_follows")
    new_run_start = F.when(continues_run, None).otherwise(F.col(start_col))
    return F.max(new_run_start).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_time_slice(df: DataFrame, time_col: str, span: int) -> DataFrame:
    return df.withColumn("_slice", F.floor(F.col(time_col) / span))


def _at_edge(time_col: str, slice_window: WindowSpec) -> Column:
    return (
        F.lag(time_col).over(slice_window).isNull()
        | F.lead(time_col).over(slice_window).isNull()
    )


def _cross_slice_window(keys: Sequence[str], sort_order: Column) -> WindowSpec:
    """Build a window that partitions boundary rows by key, and all other rows by key and slice."""
    return Window.partitionBy(
        *keys, F.when(~F.col("_at_edge"), F.col("_slice"))
    ).orderBy(sort_order)
