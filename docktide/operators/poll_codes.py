"""Encode polls as single integers, which are a tenth the size of structs in a shuffle.

Polls in a group share a measurement hour (`measured_in`) and an ingestion lag in whole hours
(`waited`). The remaining seconds of both, plus the counts, form the digits of a mixed-radix code.
A poll that cannot be encoded, such as one with a null or negative count, stays a struct.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock

_TIME_COLUMNS = ("last_reported", "ingestion_timestamp")
_COUNT_BASE = 128


class PollCodec:
    """Codec for arrays of poll structs: two timestamps and the integer `count_cols` of `rows`."""

    def __init__(self, rows: DataFrame, count_cols: Sequence[str]):
        self._types = dict(
            rows.select(*dict.fromkeys((*_TIME_COLUMNS, *count_cols))).dtypes
        )
        self._bases = [clock.HOUR] * len(_TIME_COLUMNS)
        while len(self._bases) < len(self._types):
            self._bases.append(min(_COUNT_BASE, 2**62 // prod(self._bases)))
        self._code_type = "int" if prod(self._bases) <= 2**31 else "long"

    @staticmethod
    def periods() -> dict[str, Column]:
        """Return the columns that all polls in an array must share. Retain them for decoding."""
        measured_at, ingested_at = map(clock.on_calendar, _TIME_COLUMNS)
        return {
            "measured_in": clock.period_index("last_reported", clock.HOUR),
            "waited": F.floor((ingested_at - measured_at) / clock.HOUR),
        }

    def collected(self) -> Column:
        """Return an aggregate expression that collects a group's distinct polls in packed form."""
        code = self._code(F.col)
        fallback = F.when(code.isNull(), F.struct(*self._types))
        return F.struct(
            F.collect_set(code).alias("codes"), F.collect_set(fallback).alias("rest")
        )

    def packed(self, polls: Column) -> Column:
        """Encode an array of polls as `codes`, keeping those that cannot be encoded in `rest`."""
        codes = F.array_compact(
            F.transform(polls, lambda poll: self._code(poll.getField))
        )
        fallback = F.filter(
            polls, lambda poll: ~self._fits(self._digits(poll.getField))
        )
        return F.struct(codes.alias("codes"), fallback.alias("rest"))

    def unpacked(self, packed: Column) -> Column:
        """Decode packed polls into an array of structs. Order is not preserved."""

        def decode_poll(code: Column) -> Column:
            second_of_hour, lag_remainder, *counts = (
                F.call_function("div", code, F.lit(prod(self._bases[:position]))) % base
                for position, base in enumerate(self._bases)
            )
            measured_at = F.col("measured_in") * clock.HOUR + second_of_hour
            values = (
                measured_at,
                measured_at + F.col("waited") * clock.HOUR + lag_remainder,
                *counts,
            )
            fields = zip(values, self._types.items())
            return F.struct(
                *(value.cast(dtype).alias(name) for value, (name, dtype) in fields)
            )

        return F.concat(F.transform(packed["codes"], decode_poll), packed["rest"])

    def _digits(self, get_field: Callable[[str], Column]) -> list[Column]:
        measured_at, ingested_at, *counts = map(get_field, self._types)
        second_of_hour = measured_at - F.col("measured_in") * clock.HOUR
        lag_remainder = F.try_subtract(
            F.try_subtract(ingested_at, measured_at), F.col("waited") * clock.HOUR
        )
        return [second_of_hour, lag_remainder, *counts]

    def _fits(self, digits: list[Column]) -> Column:
        range_checks = (
            digit.between(0, base - 1) for digit, base in zip(digits, self._bases)
        )
        return reduce(lambda a, b: a & b, range_checks).eqNullSafe(True)

    def _code(self, get_field: Callable[[str], Column]) -> Column:
        digits = self._digits(get_field)
        code = F.lit(0).cast("long")
        for digit, base in zip(reversed(digits), reversed(self._bases)):
            code = code * base + digit
        return F.when(self._fits(digits), code.cast(self._code_type))
