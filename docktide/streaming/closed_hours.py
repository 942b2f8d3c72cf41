"""Emit each station's final hourly aggregate once, for consumers that cannot handle updates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docktide import schemas
from docktide.functions import clock
from docktide.operators import hourly
from docktide.operators.fact import BIKES, build_fact
from docktide.sources.table import TableSpec
from docktide.sources.warehouse import Warehouse
from docktide.streaming.runner import configure_trigger

LATENESS_SECONDS = 2 * clock.HOUR

_COLUMNS = (*hourly.KEY, *hourly.CORE_MEASURES)

CLOSED_HOURS = TableSpec(
    "closed_hours",
    {name: schemas.HOURLY[name] for name in _COLUMNS},
    ("month",),
    dated_by="hour_timestamp",
)
UNTIMELY_READINGS = TableSpec(
    "untimely_readings", schemas.RAW_STATUS, ("month",), dated_by="ingestion_date"
)


def is_timely(lateness_seconds: int = LATENESS_SECONDS) -> Column:
    """Return whether a reading's ingestion delay is between zero and `lateness_seconds`."""
    ingestion_delay = F.try_subtract("ingestion_timestamp", "last_reported")
    return ingestion_delay.between(0, lateness_seconds).eqNullSafe(True)


def closed_hours(
    raw_status: DataFrame, lateness_seconds: int = LATENESS_SECONDS
) -> DataFrame:
    """Aggregate by station and hour, emitting each window once the watermark passes its end.

    Late and future-dated readings are filtered out before the watermark is applied, so they cannot
    close windows early. With input in polling order, the watermark never drops a row.
    """
    return (
        build_fact(raw_status.filter(is_timely(lateness_seconds)))
        .withWatermark("measurement_time", f"{lateness_seconds} seconds")
        .groupBy("station_id", F.window("measurement_time", "1 hour"))
        .agg(
            F.count("*").alias("nb_measurements"),
            F.avg(BIKES).alias("avg_bikes_available"),
            F.min(BIKES).alias("min_bikes_available"),
            F.max(BIKES).alias("max_bikes_available"),
            F.avg("occupancy_rate").alias("avg_occupancy_rate"),
            F.sum("is_empty").alias("minutes_empty"),
            F.sum("is_full").alias("minutes_full"),
        )
        .withColumn("hour_timestamp", F.col("window.start"))
        .select(*_COLUMNS)
    )


def start_closed_hours(
    raw_status: DataFrame,
    warehouse: Warehouse,
    lateness_seconds: int = LATENESS_SECONDS,
    drain: bool = True,
) -> list[StreamingQuery]:
    """Append closed hourly windows to one table, and late or future-dated readings to another."""
    outputs = (
        (CLOSED_HOURS, closed_hours(raw_status, lateness_seconds)),
        (UNTIMELY_READINGS, raw_status.filter(~is_timely(lateness_seconds))),
    )
    return [
        configure_trigger(
            warehouse.table(spec).sink(df), warehouse.checkpoint(spec.name), drain
        ).start()
        for spec, df in outputs
    ]
