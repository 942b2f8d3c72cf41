"""The availability fact table and the lookback filters used by reports."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import built_once, clock, flag
from docktide.functions.station_fields import BIKE_TYPE_KEYS, parse_bike_type_counts

BIKES = "num_bikes_available"
DOCKS = "num_docks_available"

# A station is critical when free docks fall below this fraction of its effective capacity.
CRITICAL_AVAILABILITY = 0.2

_INT_MAX = 2**31 - 1


def build_fact(
    raw_status: DataFrame, zone: str = "UTC", carry: Sequence[str] = ()
) -> DataFrame:
    """Build one fact row per raw status row, without filtering, joining or deduplicating.

    This is a plain projection, so it supports streaming and column pruning. `zone` is the time zone
    of the date, hour and weekday columns. `carry` lists additional raw columns to pass through.
    """
    columns = _fact_columns(zone)
    return raw_status.select(
        *(columns.get(name, name) for name in schemas.FACT), *carry
    )


@built_once
def _fact_columns(zone: str) -> dict[str, Column]:
    columns = {
        **calendar_columns(zone),
        **bike_type_columns(),
        **rate_columns(),
        **state_flags(),
    }
    return {name: column.alias(name) for name, column in columns.items()}


def calendar_columns(zone: str = "UTC") -> dict[str, Column]:
    """Derive the measurement timestamp and calendar columns from `last_reported`."""
    local_epoch = clock.to_local_epoch("last_reported", zone)
    local_date = clock.epoch_to_date(local_epoch)
    return {
        "measurement_time": clock.epoch_to_timestamp("last_reported"),
        "measurement_date": local_date,
        "hour": clock.hour_of_day(local_epoch),
        "day_of_week": clock.day_of_week(local_date),
        "is_weekend": clock.is_weekend(local_date),
    }


def bike_type_columns() -> dict[str, Column]:
    """Return the mechanical and electric bike count columns."""
    counts = parse_bike_type_counts("num_bikes_available_types")
    return {f"num_bikes_{bike_type}": counts[bike_type] for bike_type in BIKE_TYPE_KEYS}


def places() -> Column:
    """Return effective capacity (bikes plus free docks), which may differ from the declared one."""
    return F.col(BIKES).cast("long") + F.col(DOCKS)


def rate_columns() -> dict[str, Column]:
    """Return effective capacity and its occupancy and availability rates (0 with no capacity)."""
    capacity = places()
    clamped_capacity = F.least(F.greatest(capacity, F.lit(-_INT_MAX)), F.lit(_INT_MAX))
    return {
        "num_docks_total": clamped_capacity.cast("int"),
        "occupancy_rate": F.when(capacity > 0, F.col(BIKES) / capacity).otherwise(0.0),
        "availability_rate": F.when(capacity > 0, F.col(DOCKS) / capacity).otherwise(
            0.0
        ),
    }


def state_flags() -> dict[str, Column]:
    """Return the state flags. A station with no bikes or docks is empty and full, not critical."""
    capacity = places()
    return {
        "is_operational": flag(
            (F.col("is_renting") == 1) & (F.col("is_returning") == 1)
        ),
        "is_empty": flag(F.col(BIKES) == 0),
        "is_full": flag(F.col(DOCKS) == 0),
        "is_critical": flag(
            F.when(capacity > 0, F.col(DOCKS) / capacity < CRITICAL_AVAILABILITY)
        ),
    }


def period_start_date(as_of: datetime, days: int) -> date:
    """Return the start of a lookback period covering `days` full days plus the `as_of` date."""
    return clock.to_utc_date(as_of) - timedelta(days=days)


def filter_last_days(fact: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Filter to readings measured on or after `period_start_date` (UTC), with no upper bound.

    Filtering on the epoch column allows predicate pushdown to the Parquet scan, even when the fact
    table is derived on the fly from raw rows.
    """
    return fact.filter(
        F.col("last_reported") >= clock.to_epoch_seconds(period_start_date(as_of, days))
    )


def filter_last_minutes(
    df: DataFrame, epoch_col: str, as_of: datetime, minutes: int
) -> DataFrame:
    """Filter to rows strictly after `as_of` minus `minutes`, with no upper bound."""
    return df.filter(
        F.col(epoch_col) > clock.to_epoch_seconds(as_of) - minutes * clock.MINUTE
    )


def filter_by_date(fact: DataFrame, day: date) -> DataFrame:
    """Filter to readings measured on the given UTC date."""
    start_epoch = clock.to_epoch_seconds(day)
    return fact.filter(
        F.col("last_reported").between(start_epoch, start_epoch + clock.DAY - 1)
    )
