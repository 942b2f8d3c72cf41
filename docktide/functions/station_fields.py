"""Parse the two JSON string columns in the raw tables: bike types and rental methods."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName, as_column, flag, loose_json

# Maps each warehouse bike type to its JSON key in the feeds.
BIKE_TYPE_KEYS = {"mechanical": "mechanical", "electric": "ebike"}
CARD_METHOD = "CREDITCARD"

# Matches `[{"mechanical": 9}, {"ebike": 6}]` and `[{"mechanical": 9, "ebike": 6}]`, spaces optional.
_COUNT = r" ?(?:0|[1-9][0-9]{0,3})"
_COUNT_BYTES = len(" 9999")
_FAST_PATH_PATTERN = (
    rf'\A\[\{{"mechanical":{_COUNT}(?:\}}, ?\{{|, ?)"ebike":{_COUNT}\}}\]\z'
)


def parse_bike_type_counts(text: ColumnOrName) -> Column:
    """Parse a JSON object or array of objects into a struct of `mechanical` and `electric` counts.

    Integers under exactly matching keys are summed. Other values and malformed JSON count as 0.
    Nearly all readings use one of two formats, which take a fast path that skips JSON parsing.
    """
    text = as_column(text)
    return F.when(text.rlike(_FAST_PATH_PATTERN), _extract_counts_fast(text)).otherwise(
        _sum_json_counts(text)
    )


def _extract_counts_fast(text: Column) -> Column:
    """Extract both counts from a fast-path string using fixed byte offsets from each end."""
    head, tail = (
        F.substring(text.cast("binary"), start, _COUNT_BYTES).cast("string")
        for start in (len('[{"mechanical":') + 1, -len("}]") - _COUNT_BYTES)
    )
    return F.struct(
        F.substring_index(F.substring_index(head, ",", 1), "}", 1)
        .cast("int")
        .alias("mechanical"),
        F.substring_index(tail, ":", -1).cast("int").alias("electric"),
    )


def _sum_json_counts(text: Column) -> Column:
    schema = loose_json.object_schema(BIKE_TYPE_KEYS.values())
    wrapped_object = F.when(
        text.rlike(r"\A\s*\{"), F.array(loose_json.parse(text, schema))
    )
    items = F.coalesce(
        wrapped_object, loose_json.parse(text, f"array<{schema}>"), F.array()
    )

    def build_counts_struct(count_fn: Callable[[str, str], Column]) -> Column:
        return F.struct(
            *(count_fn(name, key).alias(name) for name, key in BIKE_TYPE_KEYS.items())
        )

    def add_counts(totals: Column, item: Column) -> Column:
        counts = {key: loose_json.integer(item[key]) for key in BIKE_TYPE_KEYS.values()}
        return build_counts_struct(
            lambda name, key: totals[name] + F.zeroifnull(counts[key])
        )

    def cast_to_int(totals: Column) -> Column:
        return build_counts_struct(
            lambda name, _: F.zeroifnull(totals[name].try_cast("int"))
        )

    return F.aggregate(
        items,
        build_counts_struct(lambda *_: F.lit(0).cast("long")),
        add_counts,
        cast_to_int,
    )


def has_creditcard(rental_methods: ColumnOrName) -> Column:
    """1 if the text is a JSON array with the exact element "CREDITCARD", else 0."""
    return flag(
        F.array_contains(loose_json.parse(rental_methods, "array<string>"), CARD_METHOD)
    )
