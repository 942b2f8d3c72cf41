"""Data quality checks that run after a load and before the summary refresh.

Each check returns rows of `(check_name, observed, threshold, severity, passed)`. A failed "error"
blocks the refresh; a failed "warning" is only reported.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock, loose_json
from docktide.operators import feeds, messages
from docktide.operators.fact import BIKES, DOCKS, filter_last_minutes
from docktide.operators.fetches import feed_health

ERROR = "error"
WARNING = "warning"

FRESHNESS_MINUTES = 10
MIN_STATIONS = 1_000
MAX_MISSING_COUNTS = 100


def check_freshness(
    raw_status: DataFrame, as_of: datetime, minutes: int = FRESHNESS_MINUTES
) -> DataFrame:
    """Check that at least one reading was ingested in the `minutes` before `as_of`."""
    recent = filter_last_minutes(raw_status, "ingestion_timestamp", as_of, minutes)
    return _evaluate_checks(recent, _check_minimum("freshness", F.count("*"), 1))


def check_coverage(
    raw_status: DataFrame, min_stations: int = MIN_STATIONS
) -> DataFrame:
    """Check that the full table contains at least `min_stations` distinct stations."""
    return _evaluate_checks(
        raw_status,
        _check_minimum("coverage", F.count_distinct("station_id"), min_stations),
    )


def check_not_empty(df: DataFrame, table_name: str) -> DataFrame:
    """Check that a table has at least one row."""
    return _evaluate_checks(
        df, _check_minimum(f"{table_name}_populated", F.count("*"), 1)
    )


def check_warehouse_statistics(
    stats: DataFrame, min_stations: int = MIN_STATIONS
) -> DataFrame:
    """Run the blocking checks on one row of warehouse statistics. Both feeds must have rows."""
    thresholds = {
        "freshness": ("fresh_rows", 1),
        "coverage": ("stations", min_stations),
        "fact_populated": ("fact_rows", 1),
        "raw_info_populated": ("raw_info_rows", 1),
    }
    checks = (
        _check_minimum(name, F.max(metric), minimum)
        for name, (metric, minimum) in thresholds.items()
    )
    return _evaluate_checks(stats, *checks)


def check_feed_health(fetch_log: DataFrame) -> DataFrame:
    """Warn about feeds whose latest fetch was unhealthy. Other networks are still loaded."""
    unhealthy_count = F.count_if(~F.col("healthy_now"))
    check = _check_result(
        "unhealthy_feeds", unhealthy_count, 0, WARNING, unhealthy_count == 0
    )
    return _evaluate_checks(feed_health(fetch_log), check)


def check_missing_counts(
    decoded: DataFrame, as_of: datetime, max_missing: int = MAX_MISSING_COUNTS
) -> DataFrame:
    """Warn if too many status messages in the last hour are missing a bike or dock count.

    This checks the decoded messages because missing counts default to 0 in the raw table.
    """
    ingested_at = feeds.INGESTION_TIMESTAMP.read(
        "document", F.lit(clock.to_epoch_seconds(as_of))
    )
    status = messages.readable(decoded, feeds.STATUS).withColumn("polled", ingested_at)

    def check_missing_field(name: str, field: str) -> Column:
        observed = F.count_if(~loose_json.is_integer(f"document.{field}"))
        return _check_result(
            name, observed, max_missing, WARNING, observed <= max_missing
        )

    recent = filter_last_minutes(status, "polled", as_of, 60)
    return _evaluate_checks(
        recent,
        check_missing_field("null_bikes", BIKES),
        check_missing_field("null_docks", DOCKS),
    )


def quality_report(
    raw_status: DataFrame,
    fact: DataFrame,
    decoded: DataFrame | None,
    as_of: datetime,
    min_stations: int = MIN_STATIONS,
) -> DataFrame:
    """Combine check results into one report. Skip missing-count warnings if `decoded` is None."""
    checks = [
        check_freshness(raw_status, as_of),
        check_coverage(raw_status, min_stations),
        check_not_empty(fact, "fact"),
    ]
    if decoded is not None:
        checks.append(check_missing_counts(decoded, as_of))
    return reduce(DataFrame.unionByName, checks)


def _check_minimum(name: str, observed: Column, minimum: int) -> Column:
    return _check_result(name, observed, minimum, ERROR, observed >= minimum)


def _check_result(
    name: str, observed: Column, threshold: int, severity: str, passed: Column
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        observed.alias("observed"),
        F.lit(threshold).cast("bigint").alias("threshold"),
        F.lit(severity).alias("severity"),
        passed.alias("passed"),
    )


def _evaluate_checks(df: DataFrame, *checks: Column) -> DataFrame:
    return df.agg(F.array(*checks).alias("verdicts")).select(F.inline("verdicts"))
