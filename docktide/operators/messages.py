"""Parse logged messages into raw table rows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide import schemas
from docktide.functions import built_once, clock, evaluate_once, loose_json
from docktide.operators import feeds
from docktide.operators.feeds import Feed

READABLE = "readable"
OTHER_TOPIC = "other_topic"


def decode_messages(messages: DataFrame, schema: str = feeds.RECORD_SHAPE) -> DataFrame:
    """Parse each message into `document`, null unless it is a UTF-8 JSON object on a feed topic."""
    text = _message_text()
    is_eligible = F.col("topic").isin(feeds.TOPICS) & F.is_valid_utf8(text)
    document = F.when(is_eligible, loose_json.parse(text, schema))
    return messages.withColumn("document", evaluate_once(document))


def readable(decoded: DataFrame, feed: Feed) -> DataFrame:
    """Return the successfully parsed messages on the feed's topic."""
    return decoded.filter(
        (F.col("topic") == feed.topic) & F.col("document").isNotNull()
    )


def flatten_messages(decoded: DataFrame) -> DataFrame:
    """Replace each `document` with its typed fields and the message's `outcome`.

    Only messages excluded from the raw tables keep their bytes. The result has everything a load
    needs at a fraction of the size. Input that is already flattened is returned unchanged.
    """
    if "document" not in decoded.columns:
        return decoded
    unparsed_value = F.when(F.col("document").isNull(), F.col("msg_value"))
    columns = {"msg_value": unparsed_value, "outcome": _outcome(), **_typed_fields()}
    return decoded.withColumns(columns).drop("document")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return messages excluded from the raw tables, with their bytes, position and `outcome`."""
    return (
        flatten_messages(decoded)
        .filter(F.col("outcome") != READABLE)
        .drop(*_typed_fields())
    )


def raw_rows(decoded: DataFrame, feed: Feed, as_of: datetime) -> DataFrame:
    """Build a feed's raw table rows for a load at `as_of`, with message keys and log positions."""
    accepted = flatten_messages(decoded).filter(
        (F.col("topic") == feed.topic) & (F.col("outcome") == READABLE)
    )
    ingested_at = F.coalesce(
        "ingestion_timestamp", F.lit(clock.to_epoch_seconds(as_of))
    )
    return accepted.select(
        "topic",
        *schemas.LOG_POSITION,
        "msg_key",
        *_payload_columns(feed),
        ingested_at.alias("ingestion_timestamp"),
        F.lit(clock.to_utc_date(as_of)).alias("ingestion_date"),
        F.lit("").alias("raw_message"),
    )


def _message_text() -> Column:
    return F.col("msg_value").cast("string")


@built_once
def _outcome() -> Column:
    text = _message_text()
    return (
        F.when(F.col("document").isNotNull(), READABLE)
        .when(~F.col("topic").isin(feeds.TOPICS), OTHER_TOPIC)
        .when(text.isNull() | (text == ""), "empty")
        .when(~F.is_valid_utf8(text), "not_utf8")
        .when(loose_json.parse(text).isNull(), "bad_json")
        .otherwise("not_an_object")
    )


@built_once
def _typed_fields() -> dict[str, Column]:
    """Return both feeds' typed columns. A missing ingestion timestamp stays null until loading."""
    ingested_at = feeds.INGESTION_TIMESTAMP.read("document", F.lit(None))
    payload = {
        name: value
        for feed in feeds.FEEDS
        for name, value in _payload_columns(feed).items()
    }
    return {**payload, "ingestion_timestamp": ingested_at}


@built_once
def _payload_columns(feed: Feed) -> dict[str, Column]:
    """Extract payload fields with defaults. A list sent as a string is passed through unchanged."""
    list_value = F.col("document")[feed.list_field]
    list_text = F.coalesce(
        loose_json.extract_array_text(list_value, _message_text(), feed.list_field),
        loose_json.string(list_value),
        F.lit(feeds.EMPTY_LIST),
    )
    fields = (*feed.fields, feeds.API_LAST_UPDATED)
    return {
        **{field.column: field.read("document") for field in fields},
        feed.list_field: list_text,
    }


def consumption_report(
    raw_status: DataFrame, raw_info: DataFrame, rejected: DataFrame
) -> DataFrame:
    """Count consumed messages by outcome for each topic and partition, using the stored rows.

    The raw tables must include log positions, and `rejected` comes from `get_rejected_messages`.
    """
    columns = ("topic", *schemas.LOG_POSITION, "outcome")
    consumed = rejected.select(*columns)
    for feed, raw in ((feeds.STATUS, raw_status), (feeds.INFO, raw_info)):
        raw = raw.withColumns({"topic": F.lit(feed.topic), "outcome": F.lit(READABLE)})
        consumed = consumed.unionByName(
            raw.filter(F.col("msg_offset").isNotNull()).select(*columns)
        )
    outcome = F.col("outcome")
    return consumed.groupBy("topic", "partition_id").agg(
        F.count("*").alias("consumed"),
        F.count_if(outcome == READABLE).alias("inserted"),
        F.count_if(~outcome.isin(READABLE, OTHER_TOPIC)).alias("rejected"),
        F.count_if(outcome == OTHER_TOPIC).alias("ignored"),
        F.max("msg_offset").alias("last_offset"),
    )


def field_audit(messages: DataFrame) -> DataFrame:
    """Count missing values and JSON types per topic and top-level field in parseable messages.

    Messages are parsed once. Each is counted on its first key, so topic totals and field counts
    come from the same aggregation; the window runs over that result, one row per field name.
    """
    decoded = decode_messages(messages, "map<string,variant>")
    fields = decoded.filter(F.col("document").isNotNull()).select(
        "topic", F.posexplode_outer("document").alias("position", "field", "value")
    )
    type_counts = fields.groupBy(
        "topic", "field", loose_json.kind("value").alias("kind")
    ).agg(
        F.count("*").alias("present"),
        F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("messages"),
    )
    type_aggregates = {
        f"{kind}_count": F.sum(
            F.when(F.col("kind") == kind, F.col("present")).otherwise(0)
        )
        for kind in loose_json.JSON_KINDS
    }
    field_counts = type_counts.groupBy("topic", "field").agg(
        F.sum("present").alias("present"),
        F.sum("messages").alias("messages"),
        *(count.alias(name) for name, count in type_aggregates.items()),
    )
    absent_count = F.sum("messages").over(Window.partitionBy("topic")) - F.col(
        "present"
    )
    audit = field_counts.select(
        "topic", "field", absent_count.alias("absent_count"), *type_aggregates
    )
    return audit.filter(F.col("field").isNotNull())
