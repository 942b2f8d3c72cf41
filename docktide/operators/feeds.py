"""Status and information feed definitions: topics, fields and default values."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName, as_column, loose_json

EMPTY_LIST = "[]"


@dataclass(frozen=True)
class Field:
    """A scalar field with its column name, reader for accepted JSON types and default value."""

    column: str
    reader: Callable[[Column], Column]
    default: int | float | str
    json_key: str | None = None

    @property
    def key(self) -> str:
        """The field's JSON key in feed entries and messages."""
        return self.json_key or self.column

    def read(self, document: ColumnOrName, default: Column | None = None) -> Column:
        """Read the field from a parsed object, using the default if missing, null or invalid."""
        value = self.reader(as_column(document)[self.key])
        return F.coalesce(value, F.lit(self.default) if default is None else default)


@dataclass(frozen=True)
class Feed:
    """A feed definition with scalar fields and one list field stored as a JSON string."""

    endpoint: str
    topic: str
    fields: tuple[Field, ...]
    list_field: str


STATION_ID = Field("station_id", loose_json.string_or_digits, "")
LAST_REPORTED = Field("last_reported", loose_json.epoch, 0)

# The producer adds these two fields to every message.
INGESTION_TIMESTAMP = Field("ingestion_timestamp", loose_json.epoch, 0)
API_LAST_UPDATED = Field("api_last_updated", loose_json.epoch, 0)

STATUS = Feed(
    endpoint="station_status",
    topic="station-status",
    fields=(
        STATION_ID,
        Field("num_bikes_available", loose_json.integer, 0),
        Field("num_docks_available", loose_json.integer, 0),
        Field("is_installed", loose_json.switch, 0),
        Field("is_returning", loose_json.switch, 0),
        Field("is_renting", loose_json.switch, 0),
        LAST_REPORTED,
    ),
    list_field="num_bikes_available_types",
)

INFO = Feed(
    endpoint="station_information",
    topic="station-info",
    fields=(
        STATION_ID,
        Field("name", loose_json.string_or_digits, ""),
        Field("lat", loose_json.number, 0.0),
        Field("lon", loose_json.number, 0.0),
        Field("capacity", loose_json.integer, 0),
        Field("station_code", loose_json.string_or_digits, "", json_key="stationCode"),
    ),
    list_field="rental_methods",
)

FEEDS = (STATUS, INFO)
TOPICS = [feed.topic for feed in FEEDS]

# Schema for entries and messages from either feed. Undeclared keys are dropped.
RECORD_SHAPE = loose_json.object_schema(
    [
        field.key
        for field in (
            *STATUS.fields,
            *INFO.fields,
            INGESTION_TIMESTAMP,
            API_LAST_UPDATED,
        )
    ]
    + [feed.list_field for feed in FEEDS]
)


def is_feed_url(feed: Feed, url: ColumnOrName = "url") -> Column:
    """Check whether a URL belongs to `feed`. URLs without "status" map to the information feed."""
    is_status = as_column(url).contains("status")
    return is_status if feed is STATUS else ~is_status


def feed_value_by_url(get_value: Callable[[Feed], Column | str]) -> Column:
    """Return `get_value(feed)` for the feed that matches each row's `url`."""
    return F.when(is_feed_url(STATUS), get_value(STATUS)).otherwise(get_value(INFO))
