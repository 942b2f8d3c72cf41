"""Convert archived feed fetches to station messages and build fetch reports.

Validation and publishing are narrow transformations, so neither requires a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import built_once, clock, evaluate_once, loose_json
from docktide.operators import feeds
from docktide.operators.feeds import Feed, Field

OK = "ok"
HTTP_OK = 200
LATENCY_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

_ENTRIES = "document.data.stations"
_ID_ONLY_SHAPE = loose_json.object_schema([feeds.STATION_ID.key])


def validate_fetches(
    fetches: DataFrame, entry_schema: str = _ID_ONLY_SHAPE
) -> DataFrame:
    """Classify every fetch without dropping any rows.

    Adds `endpoint`, `topic`, the parsed `document`, and:

    - `outcome`: "ok", or the first validation failure.
    - `station_count`: the number of station entries, or null if the list is missing.
    - `is_healthy`: a less strict health check that accepts HTTP 200 with any JSON object.
    """
    schema = (
        f"struct<last_updated: variant, data: struct<stations: array<{entry_schema}>>>"
    )
    parsed = fetches.withColumn(
        "document", evaluate_once(loose_json.parse("body", schema))
    )
    station_count = F.array_size(_ENTRIES)
    is_http_ok = F.col("http_status").eqNullSafe(HTTP_OK)
    is_object = F.col("document").isNotNull()
    outcome = (
        F.when(F.col("fetch_error") == "timeout", "timeout")
        .when(F.col("fetch_error").isNotNull(), "network_error")
        .when(~is_http_ok, "http_error")
        .when(~is_object & loose_json.parse("body").isNull(), "bad_json")
        .when(F.col("document.data").isNull(), "no_data")
        .when(station_count.isNull(), "no_stations")
        .otherwise(OK)
    )
    return parsed.withColumns(
        {
            "endpoint": feeds.feed_value_by_url(lambda feed: feed.endpoint),
            "topic": feeds.feed_value_by_url(lambda feed: feed.topic),
            "outcome": outcome,
            "station_count": station_count,
            "is_healthy": is_http_ok & is_object,
        }
    )


def fetch_log(fetches: DataFrame) -> DataFrame:
    """Build one log row per fetch with its outcome, message count and, if rejected, its body."""
    is_ok = F.col("outcome") == OK
    valid_entries = F.filter(_ENTRIES, _has_station_id)
    log = validate_fetches(fetches).withColumns(
        {
            "message_count": F.when(is_ok, F.array_size(valid_entries)).otherwise(0),
            "rejected_body": F.when(~is_ok, F.col("body")),
        }
    )
    return log.drop("body", "document")


def explode_stations(fetches: DataFrame) -> DataFrame:
    """Explode valid fetches to one row per entry with a station ID, in parsed and text form."""
    raw_entries = F.from_json("body", "data struct<stations: array<string>>")["data"][
        "stations"
    ]
    entries = F.arrays_zip(F.col(_ENTRIES).alias("parsed"), raw_entries.alias("text"))
    last_updated = F.coalesce(loose_json.epoch("document.last_updated"), "fetched_at")
    fetch_columns = ("fetch_id", "topic", "fetched_at", "api_last_updated")
    return (
        validate_fetches(fetches, feeds.RECORD_SHAPE)
        .filter(F.col("outcome") == OK)
        .withColumn("api_last_updated", last_updated)
        .select(*fetch_columns, F.posexplode(entries).alias("position", "entry"))
        .filter(_has_station_id(F.col("entry.parsed")))
    )


def station_messages(fetches: DataFrame) -> DataFrame:
    """Build one keyed UTF-8 JSON message per station entry, as `schemas.TOPIC_MESSAGES` rows.

    Until a broker reassigns them, the partition is the fetch ID and the offset is the entry's index
    in the document, so every stored row can be traced back to its source entry.
    """
    is_status = F.col("topic") == feeds.STATUS.topic
    value = F.when(is_status, _message_value(feeds.STATUS)).otherwise(
        _message_value(feeds.INFO)
    )
    return explode_stations(fetches).select(
        "topic",
        F.col("fetch_id").alias("partition_id"),
        F.col("position").cast("bigint").alias("msg_offset"),
        clock.epoch_to_timestamp("fetched_at").alias("appended_at"),
        feeds.STATION_ID.read("entry.parsed").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
    )


def station_records(fetches: DataFrame, feed: Feed) -> DataFrame:
    """Extract a feed's message fields as columns, skipping JSON serialisation."""
    return explode_stations(fetches.filter(feeds.is_feed_url(feed))).select(
        *(value.alias(field.column) for field, value in _scalar_columns(feed).items()),
        _list_json(feed).alias(feed.list_field),
    )


@built_once
def _scalar_columns(feed: Feed) -> dict[Field, Column]:
    defaults = {feeds.LAST_REPORTED: F.col("api_last_updated")}
    return {
        **{
            field: field.read("entry.parsed", defaults.get(field))
            for field in feed.fields
        },
        feeds.INGESTION_TIMESTAMP: F.col("fetched_at"),
        feeds.API_LAST_UPDATED: F.col("api_last_updated"),
    }


@built_once
def _list_json(feed: Feed) -> Column:
    array_json = loose_json.extract_array_text(
        f"entry.parsed.{feed.list_field}", "entry.text", feed.list_field
    )
    return F.coalesce(array_json, F.lit(feeds.EMPTY_LIST))


def _has_station_id(entry: Column) -> Column:
    return feeds.STATION_ID.read(entry) != ""


@built_once
def _message_value(feed: Feed) -> Column:
    """Serialise fields to JSON with defaults. The list is appended as text to keep its order."""
    scalars = F.struct(
        *(value.alias(field.key) for field, value in _scalar_columns(feed).items())
    )
    return F.concat(
        F.rtrim(F.to_json(scalars), F.lit("}")),
        F.lit(f',"{feed.list_field}":'),
        _list_json(feed),
        F.lit("}"),
    )


def run_report(log: DataFrame) -> DataFrame:
    """Summarise the `fetch_log` per producer run. A run passes if both feeds produced messages."""

    def count_messages(feed: Feed) -> Column:
        return F.sum(
            F.when(F.col("topic") == feed.topic, F.col("message_count")).otherwise(0)
        )

    is_ok = F.col("outcome") == OK
    skipped_count = F.when(
        is_ok, F.col("station_count") - F.col("message_count")
    ).otherwise(0)
    run_stats = log.groupBy("run_id").agg(
        F.count("*").alias("fetches"),
        F.count_if(~is_ok).alias("rejected_fetches"),
        count_messages(feeds.STATUS).alias("status_messages"),
        count_messages(feeds.INFO).alias("info_messages"),
        F.sum(skipped_count).alias("skipped_entries"),
    )
    return run_stats.withColumn(
        "passed", (F.col("status_messages") > 0) & (F.col("info_messages") > 0)
    )


def publication_report(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Summarise `fetch_log` rows and their matching `station_messages` per feed URL."""
    fetch_stats = log.groupBy("url", "topic").agg(
        F.count("*").alias("fetches"),
        F.count_if(F.col("outcome") != OK).alias("rejected_fetches"),
        F.max(F.when(F.col("outcome") == OK, F.col("fetched_at"))).alias(
            "last_valid_at"
        ),
    )
    message_stats = (
        messages.join(
            log.select(F.col("fetch_id").alias("partition_id"), "url"), "partition_id"
        )
        .groupBy("url")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("msg_key").alias("stations"),
        )
    )
    report = fetch_stats.join(message_stats, "url", "left").fillna(
        0, ["messages", "stations"]
    )
    return report.select(
        "url",
        "topic",
        "fetches",
        "rejected_fetches",
        "messages",
        "stations",
        "last_valid_at",
    )


def feed_health(validated_fetches: DataFrame) -> DataFrame:
    """Report healthy fetch counts, station counts and the latest health status per feed URL."""
    station_count = F.when(F.col("is_healthy"), F.coalesce("station_count", F.lit(0)))
    return validated_fetches.groupBy("url").agg(
        F.count("*").alias("fetches"),
        F.count_if("is_healthy").alias("healthy_fetches"),
        F.min(station_count).alias("min_stations"),
        F.max(station_count).alias("max_stations"),
        F.avg(station_count).alias("avg_stations"),
        F.max_by("is_healthy", F.struct("fetched_at", "fetch_id")).alias("healthy_now"),
    )


def latency_percentiles(fetches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate latency percentiles per endpoint and hour, with a rank error of `1 / accuracy`."""
    timed_fetches = fetches.filter(F.col("elapsed_seconds").isNotNull())
    quantiles = list(LATENCY_PERCENTILES.values())
    estimates = F.percentile_approx("elapsed_seconds", quantiles, accuracy)
    return timed_fetches.groupBy(
        feeds.feed_value_by_url(lambda feed: feed.endpoint).alias("endpoint"),
        F.timestamp_seconds(clock.period_start("fetched_at", clock.HOUR)).alias(
            "hour_timestamp"
        ),
    ).agg(
        F.count("*").alias("calls"),
        *(
            estimates[index].alias(name)
            for index, name in enumerate(LATENCY_PERCENTILES)
        ),
    )
