"""The station dimension: current state and SCD Type 2 history from the information feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import clock, flag
from docktide.functions.station_fields import CARD_METHOD, has_creditcard
from docktide.operators import timeline
from docktide.operators.zones import assign_zones

# Tracked station attributes, in tie-break order for conflicting rows from the same poll.
ATTRIBUTES = ("name", "lat", "lon", "capacity", "station_code", "has_creditcard")
OPEN_END = date(2099, 12, 31)

_POLL_KEYS = ("station_id", "ingestion_timestamp")


def with_payment_flag(raw_info: DataFrame) -> DataFrame:
    """Add the `has_creditcard` flag derived from `rental_methods`."""
    return raw_info.withColumn("has_creditcard", has_creditcard("rental_methods"))


def compact_raw_info(raw_info: DataFrame) -> DataFrame:
    """Deduplicate to one complete raw row per station and poll, preserving the full history."""
    order_by = [name for name in ATTRIBUTES if name in schemas.RAW_INFO]
    order_by += [
        name for name in schemas.RAW_INFO if name not in (*_POLL_KEYS, *order_by)
    ]
    return timeline.latest_version(raw_info, _POLL_KEYS, order_by).select(
        *schemas.RAW_INFO
    )


def get_latest_info(
    raw_info: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return the latest row per station. Requesting fewer attributes allows column pruning."""
    order_by = ("ingestion_timestamp", *_tiebreak_attributes(attributes))
    latest = timeline.latest_version(
        with_payment_flag(raw_info), ["station_id"], order_by
    )
    return latest.select("station_id", *attributes, "ingestion_timestamp")


def station_changes(
    raw_info: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return each station's first poll and every change to `attributes`, with `valid_from`."""
    polls = timeline.latest_version(
        with_payment_flag(raw_info), _POLL_KEYS, _tiebreak_attributes(attributes)
    )
    snapshots = polls.select(*_POLL_KEYS, F.struct(*attributes).alias("state"))
    has_changed = ~F.col("state").eqNullSafe(F.col("previous.state"))
    changes = timeline.with_previous(
        snapshots, ["station_id"], "ingestion_timestamp", ["state"], keep=has_changed
    )
    return changes.select(
        *_POLL_KEYS,
        "state.*",
        clock.epoch_to_timestamp("ingestion_timestamp").alias("valid_from"),
    )


def station_history(raw_info: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, with each version valid from its first poll until superseded."""
    versions = timeline.with_next(
        station_changes(raw_info), ["station_id"], "ingestion_timestamp"
    )
    is_current = F.col("next").isNull()
    next_valid_from = clock.epoch_to_timestamp("next.ingestion_timestamp")
    return versions.withColumns(
        {
            "valid_to": F.when(is_current, clock.timestamp_literal(OPEN_END)).otherwise(
                next_valid_from
            ),
            "is_current": flag(is_current),
        }
    ).select(*schemas.STATION_HISTORY)


def build_dimension(raw_info: DataFrame, zones: DataFrame | None = None) -> DataFrame:
    """Build station history with a surrogate key and, given `zones`, each version's district.

    All columns are derived deterministically, so rebuilding a version produces the same row.
    """
    history = station_history(raw_info)
    if zones is None:
        null_string = F.lit(None).cast("string")
        history = history.withColumns(
            {"arrondissement": null_string, "quartier": null_string}
        )
    else:
        history = assign_zones(history, zones, ["station_id", "valid_from"])
    is_current = F.col("is_current") == 1
    return history.withColumns(
        {
            "station_key": F.xxhash64("station_id", "valid_from"),
            "created_at": F.col("valid_from"),
            "updated_at": F.when(is_current, F.col("valid_from")).otherwise(
                F.col("valid_to")
            ),
        }
    ).select(*schemas.DIMENSION)


def versions_to_raw_info(versions: DataFrame) -> DataFrame:
    """Convert each version to a raw row equivalent to its first poll."""
    rental_methods = F.array_repeat(F.lit(CARD_METHOD), F.col("has_creditcard"))
    return versions.select(
        *(name for name in schemas.RAW_INFO if name in schemas.STATION_HISTORY),
        F.to_json(rental_methods).alias("rental_methods"),
        F.unix_seconds("valid_from").alias("ingestion_timestamp"),
    )


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return the current version of each station."""
    return dimension.filter(F.col("is_current") == 1)


def find_changed_stations(batch: DataFrame, dimension: DataFrame) -> DataFrame:
    """Return the IDs of stations whose history may be changed by a batch of raw rows.

    Rows that fall within the current version's validity period and match its attributes cannot
    change the history. This applies to nearly all rows in a poll.
    """
    current = get_current_versions(dimension).select(
        "station_id", "valid_from", F.struct(*ATTRIBUTES).alias("known")
    )
    in_current_period = clock.epoch_to_timestamp("ingestion_timestamp") >= F.col(
        "valid_from"
    )
    is_unchanged = F.when(in_current_period, F.col("known")).eqNullSafe(
        F.struct(*ATTRIBUTES)
    )
    joined = with_payment_flag(batch).join(current, "station_id", "left")
    return joined.filter(~is_unchanged).select("station_id").distinct()


def _tiebreak_attributes(attributes: Sequence[str]) -> Sequence[str]:
    """Return the shortest prefix of `ATTRIBUTES` needed to break ties for `attributes`."""
    return ATTRIBUTES[: max(map(ATTRIBUTES.index, attributes)) + 1]
