"""Joins that enrich readings with station attributes.

Station tables grow with the data, so no broadcast hints are used: Spark broadcasts a side when its
runtime statistics show it is small, and otherwise shuffles and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock, evaluate_once
from docktide.operators.fact import BIKES, DOCKS


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run an equi-join that lets adaptive query execution split a hot key of `df` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A lookup table just
    aggregated by the join key would skip its shuffle, so it is first rebalanced on another hash.
    """
    rebalanced = (
        lookup.withColumn("_hash", F.xxhash64(*keys))
        .hint("rebalance", "_hash")
        .drop("_hash")
    )
    return df.join(rebalanced, list(keys), how)


def join_current(df: DataFrame, stations: DataFrame, how: str = "left") -> DataFrame:
    """Join `df` to `stations`, which must have one row per station."""
    return skew_aware_join(df, stations, ["station_id"], how)


def with_station_name(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Add `station_name`, an empty string for stations never listed in the information feed."""
    names = stations.select("station_id", F.col("name").alias("station_name"))
    return join_current(df, names).fillna("", ["station_name"])


def with_capacity_rates(fact: DataFrame, stations: DataFrame) -> DataFrame:
    """Add the declared `capacity` and rates relative to it (null if capacity is unknown or 0)."""
    return join_current(fact, stations.select("station_id", "capacity")).withColumns(
        {
            "capacity_occupancy_rate": F.try_divide(BIKES, "capacity"),
            "capacity_availability_rate": F.try_divide(DOCKS, "capacity"),
        }
    )


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    columns: Sequence[str],
    time_col: str = "last_reported",
    span: int = clock.DAY,
) -> DataFrame:
    """Add `columns` from the station version with the latest `valid_from` at or before `time_col`.

    The columns are null for rows before a station's first version. A range join would compare every
    row with every version of its station. Instead, each row joins to a single sorted array of the
    versions valid during its `span`-second time bucket (at most one per second), and finds its
    version by binary search. `df` is scanned twice, once to determine which buckets are needed.
    """
    join_keys = ["station_id", "_slice"]
    bucketed = df.withColumn("_slice", F.floor(F.col(time_col) / span))
    valid_from = F.unix_seconds("valid_from")
    version_starts = versions.select(
        "station_id",
        F.floor(valid_from / span).alias("_slice"),
        F.struct(valid_from.alias("_since"), *columns).alias("_version"),
    )
    buckets = (
        version_starts.unionByName(
            bucketed.select(*join_keys).distinct(), allowMissingColumns=True
        )
        .groupBy(*join_keys)
        .agg(F.sort_array(F.collect_list("_version")).alias("_starting"))
    )
    station_window = Window.partitionBy("station_id").orderBy("_slice")
    previous_version = F.last(
        F.try_element_at("_starting", F.lit(-1)), ignorenulls=True
    ).over(station_window.rowsBetween(Window.unboundedPreceding, -1))
    candidates = buckets.select(
        *join_keys, F.concat(F.array(previous_version), "_starting").alias("_versions")
    )

    joined = skew_aware_join(bucketed, candidates, join_keys).withColumn(
        "_index", F.lit(0)
    )
    for bit in reversed(range(span.bit_length())):
        probe = f"_index + {2**bit}"
        joined = joined.withColumn(
            "_index",
            F.expr(
                f"IF(get(_versions, {probe})._since <= {time_col}, {probe}, _index)"
            ),
        )
    joined = joined.withColumn("_version", evaluate_once(F.get("_versions", "_index")))
    return joined.select(*df.columns, *(f"_version.{name}" for name in columns))
