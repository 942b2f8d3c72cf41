"""Exact ranks and percentiles of integers, without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BANDS_PER_DOUBLING = 16


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add `below` (the count of smaller values) and `total` to a `count` per key and value.

    Values are bucketed on a log scale. Cumulative counts are computed within each bucket and then
    across buckets, of which there are at most about two thousand for any 64-bit values.
    """
    magnitude = F.floor(
        F.log2(F.abs(F.col(value_col).cast("double")) + 1) * _BANDS_PER_DOUBLING
    )
    bucketed = counts.withColumn(
        "_band", F.when(F.col(value_col) < 0, -magnitude).otherwise(magnitude)
    )
    key_window = Window.partitionBy(*keys)
    buckets = bucketed.groupBy(*keys, "_band").agg(F.sum("count").alias("_size"))
    buckets = buckets.select(
        *keys,
        "_band",
        (F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")).alias(
            "_below_band"
        ),
        F.sum("_size").over(key_window).alias("total"),
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        bucketed.withColumn(
            "below", F.sum("count").over(bucket_window) - F.col("count")
        )
        .join(buckets, [*keys, "_band"])
        .withColumn("below", F.col("below") + F.col("_below_band"))
        .drop("_band", "_below_band")
    )


def exact_percentiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the value at rank `ceil(percent * total / 100)`."""
    scaled_cumulative_count = (F.col("below") + F.col("count")) * 100
    return (
        with_cumulative_counts(counts, keys, value_col)
        .groupBy(*keys)
        .agg(
            *(
                F.min(
                    F.when(
                        scaled_cumulative_count >= F.col("total") * percent,
                        F.col(value_col),
                    )
                ).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )


def descending_ranks(df: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Return each distinct value with its rank: 1 plus the number of rows with a greater value."""
    cumulative_counts = with_cumulative_counts(
        df.groupBy(value_col).count(), (), value_col
    )
    return cumulative_counts.select(
        value_col,
        (F.col("total") - F.col("below") - F.col("count") + 1).alias(rank_col),
    )
