"""Column expressions shared by the corpus operators. All of them run inside the JVM."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import evaluate_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str) -> Column:
    """Return a text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name).cast("string"), F.lit("")))


def word_count(col_name: str) -> Column:
    """Count the words in a text column, delimited by ASCII whitespace."""
    return F.regexp_count(sanitize_text(col_name), F.lit(WORD_PATTERN)).cast("long")


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{prefix}_{uuid.uuid4().int % 10**12}"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often array lambdas reference it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once, and add or replace a column for each of its fields."""
    temp_col = temp_column_name("fields")
    df = df.withColumn(temp_col, evaluate_once(struct))
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )
