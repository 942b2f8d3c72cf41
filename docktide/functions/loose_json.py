"""Parse JSON with strict syntax but loosely typed fields.

Feeds send numbers for IDs, booleans for flags and "n/a" for counts. Documents are therefore
parsed using a schema with `VARIANT` leaves, and each extractor below returns null for types it
does not accept. One mistyped field never invalidates the rest of the document.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName, as_column

# JSON integers are stored as BIGINT, or as DECIMAL with scale 0 if they overflow BIGINT.
_INTEGER_TYPES = ["BIGINT", *(f"DECIMAL({precision},0)" for precision in range(19, 39))]

JSON_KINDS = ("null", "number", "string", "boolean", "array", "object")

# Maps SQL type name prefixes to JSON types. All other SQL types are numeric.
_KIND_OF_TYPE = {
    "VOI": "null",
    "STR": "string",
    "BOO": "boolean",
    "ARR": "array",
    "OBJ": "object",
}


def parse(text: ColumnOrName, schema: str = "variant") -> Column:
    """Parse text as `schema`, returning null unless it is exactly one complete JSON value.

    Fields that do not match the schema are null. Spark's parser ignores anything after the first
    value, so the text is wrapped in an array with its own hash appended as a sentinel. The sentinel
    is parsed as the second element only if the text has no trailing content.
    """
    text = as_column(text)
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", schema))

    return F.transform(F.array(wrapped), unwrap)[0]


def object_schema(keys: Iterable[str]) -> str:
    """Build a struct schema with one `VARIANT` field per key. Keys are case-sensitive."""
    return f"struct<{', '.join(f'{key}: variant' for key in dict.fromkeys(keys))}>"


def kind(value: ColumnOrName) -> Column:
    """Return the value's JSON type, one of `JSON_KINDS`. A missing value counts as null."""
    type_prefix = F.substring(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), 1, 3
    )
    kind_by_prefix = F.create_map(
        *(F.lit(item) for pair in _KIND_OF_TYPE.items() for item in pair)
    )
    return F.coalesce(kind_by_prefix[type_prefix], F.lit("number"))


def is_integer(value: ColumnOrName) -> Column:
    """Check whether the value is a JSON integer of any size; `5.0` and `"5"` are not."""
    return F.coalesce(F.schema_of_variant(value).isin(_INTEGER_TYPES), F.lit(False))


def integer(value: ColumnOrName, sql_type: str = "int") -> Column:
    """Extract a JSON integer that fits in `sql_type`."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", sql_type)
    )


def epoch(value: ColumnOrName) -> Column:
    """Extract a JSON integer as `bigint` epoch seconds."""
    return integer(value, "bigint")


def switch(value: ColumnOrName) -> Column:
    """Extract a JSON integer or boolean as an int, mapping true to 1 and false to 0."""
    has_valid_type = F.schema_of_variant(value).isin("BIGINT", "BOOLEAN")
    return F.when(has_valid_type, F.try_variant_get(value, "$", "int"))


def number(value: ColumnOrName) -> Column:
    """Extract a JSON number as a finite double."""
    parsed = F.try_variant_get(value, "$", "double")
    is_number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(is_number & (F.abs(parsed) < math.inf), parsed)


def string(value: ColumnOrName) -> Column:
    """Extract a JSON string unchanged."""
    return F.when(
        F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")
    )


def string_or_digits(value: ColumnOrName) -> Column:
    """Extract a JSON string or integer as a string."""
    has_valid_type = F.schema_of_variant(value).isin("STRING", *_INTEGER_TYPES)
    return F.when(has_valid_type, F.try_variant_get(value, "$", "string"))


def extract_array_text(
    value: ColumnOrName, object_text: ColumnOrName, key: str
) -> Column:
    """Extract the array at an object's `key` as a compact JSON string.

    The array is read from the original text because `VARIANT` does not preserve key order.
    """
    is_array = F.try_variant_get(value, "$", "array<boolean>").isNotNull()
    return F.when(is_array, F.get_json_object(object_text, f"$.{key}"))
