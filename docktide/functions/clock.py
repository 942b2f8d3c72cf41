"""Date and time arithmetic on epoch seconds.

All calculations use integer arithmetic in UTC, so results do not depend on the session time zone.
Use `to_local_epoch` to convert to another time zone explicitly.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName, as_column, flag

MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Timestamps are 64-bit microseconds. Leave a year at each end for arithmetic and time zone offsets.
LAST_EPOCH = 2**63 // 1_000_000 - 366 * DAY
FIRST_EPOCH = -LAST_EPOCH


def to_epoch_seconds(dt: datetime | date) -> int:
    """Convert to epoch seconds, treating dates as midnight and naive datetimes as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time.min)
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


def to_utc_date(dt: datetime | date) -> date:
    """Convert a datetime or date to its UTC date."""
    return datetime.fromtimestamp(to_epoch_seconds(dt), UTC).date()


def now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0)


def to_month_key(day: date) -> int:
    """Return the month partition key of a date, `year * 100 + month`."""
    return day.year * 100 + day.month


def month_epoch_bounds(month_key: int) -> tuple[int, int]:
    """Return the first and last epoch second for a `year * 100 + month` key."""
    year, month = divmod(month_key, 100)
    next_month_start = date(year + month // 12, month % 12 + 1, 1)
    return (
        to_epoch_seconds(date(year, month, 1)),
        to_epoch_seconds(next_month_start) - 1,
    )


def timestamp_literal(dt: datetime | date) -> Column:
    """Return a literal timestamp column."""
    return F.timestamp_seconds(F.lit(to_epoch_seconds(dt)))


def on_calendar(epoch: ColumnOrName) -> Column:
    """Clamp epoch seconds to the valid timestamp range so that overflow cannot fail a job."""
    return F.least(F.greatest(as_column(epoch), F.lit(FIRST_EPOCH)), F.lit(LAST_EPOCH))


def epoch_to_timestamp(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. The input must not be null."""
    return F.timestamp_seconds(on_calendar(epoch))


def period_index(epoch: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between 1970-01-01 and `epoch`."""
    return F.floor(on_calendar(epoch) / period_seconds)


def period_start(epoch: ColumnOrName, period_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of `period_seconds`."""
    return period_index(epoch, period_seconds) * period_seconds


def epoch_to_date(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds to a date."""
    return F.date_from_unix_date(period_index(epoch, DAY).cast("int"))


def hour_of_day(epoch: ColumnOrName) -> Column:
    """Extract the hour of day (0 to 23) from epoch seconds."""
    return F.pmod(period_index(epoch, HOUR), F.lit(24)).cast("int")


def to_local_epoch(epoch: ColumnOrName, time_zone: str) -> Column:
    """Shift epoch seconds so that their UTC date and hour match local time in `time_zone`."""
    if time_zone == "UTC":
        return as_column(epoch)
    return F.unix_seconds(F.from_utc_timestamp(epoch_to_timestamp(epoch), time_zone))


def day_of_week(day: ColumnOrName) -> Column:
    """Return the ISO weekday of a date, from Monday = 1 to Sunday = 7."""
    return F.weekday(day) + 1


def is_weekend(day: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, else 0."""
    return flag(day_of_week(day) >= 6)


def month_key_column(day: ColumnOrName) -> Column:
    """Return the month key of a date column, `year * 100 + month`."""
    return F.year(day) * 100 + F.month(day)
