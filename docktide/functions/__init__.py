"""Column expressions shared by the operators. All of them run inside the JVM."""

from collections.abc import Callable, Hashable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str
Built = TypeVar("Built")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true, else 0. Flags are integers so they can be summed."""
    return F.when(condition, 1).otherwise(0)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its value.

    Catalyst's predicate pushdown inlines projected expressions into filters, so a document would
    be parsed again for every reference. Wrapping the expression in a generator blocks the pushdown.
    """
    return F.explode(F.array(expression))


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds column expressions, per SparkContext.

    Building a large expression takes hundreds of JVM calls, and streams need it every micro-batch.
    """

    @lru_cache
    def cached_build(spark_context: SparkContext, *args: Hashable) -> Built:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
