"""Find, merge and mask text spans using only native column expressions.

A span is a struct with a `kind`, a `start` and an exclusive `end`, as zero-based code point offsets.
All operations are per row and near-linear in the text length, regardless of the number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.llm.columns import bind

CONTEXT_CHARS = 40

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative integers with a Hillis-Steele scan."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level - 1)
        return F.transform(
            acc, lambda value, i: combine(value, _get_or_zero(acc, i - stride))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.length(F.bin(F.size(values)))), values, scan_step
        )

    return bind(values, scan)


def matches(text: Column, pattern: str) -> Column:
    """Find the leftmost, non-overlapping matches of a regex, which must not match an empty string.

    Each match has a `start`, `end` and `value`, plus `before` and `after` context. Spark does not
    report match offsets, so they are computed as a running sum of match and gap lengths.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, add),
            lambda end, i: F.struct(
                (end - F.length(F.get(values, i))).alias("start"),
                end.alias("end"),
                F.get(values, i).alias("value"),
                F.substring(F.get(gaps, i), -CONTEXT_CHARS, CONTEXT_CHARS).alias(
                    "before"
                ),
                F.substring(F.get(gaps, i + 1), 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        match_structs = bind(
            F.split(text, pattern), lambda gaps: build_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, match_structs).otherwise(F.array())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), build_matches_or_empty)


def sort_spans(spans: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    """Sort spans in ascending order of the keys returned by `key_func`."""
    keyed_spans = F.transform(
        spans, lambda span: F.struct(F.array(*key_func(span)), span.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]


def drop_nested(spans: Column, should_keep: Callable[[Column], Column]) -> Column:
    """Drop spans contained in another span, except those for which `should_keep` is true."""

    def filter_spans(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: should_keep(span)
            | (span["end"] > _get_or_zero(max_ends, i - 1)),
        )

    return bind(
        sort_spans(
            spans,
            lambda span: [span["start"], -span["end"], -should_keep(span).cast("int")],
        ),
        lambda sorted_spans: bind(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: filter_spans(sorted_spans, max_ends),
        ),
    )


def mask_text(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as `[EMAIL]`. Null text stays null."""

    def apply_masks(utf32_bytes: Column, outer_spans: Column) -> Column:
        # UTF-32 allows random access by offset, whereas slicing a string scans from its start.
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), content), "UTF-32")

        def build_masked_chunk(span: Column, i: Column) -> Column:
            prefix = slice_text(
                F.coalesce(F.get(outer_spans, i - 1)["end"], F.lit(0)), span["start"]
            )
            return F.concat(prefix, F.lit("["), F.upper(span["kind"]), F.lit("]"))

        suffix = slice_text(F.element_at(outer_spans, -1)["end"], F.length(text))
        return F.concat(
            F.array_join(F.transform(outer_spans, build_masked_chunk), ""), suffix
        )

    outer_spans = drop_nested(spans, lambda span: F.lit(False))
    utf32_bytes = F.encode(F.make_valid_utf8(text), "UTF-32")
    masked = bind(
        utf32_bytes,
        lambda utf32_bytes: bind(
            outer_spans, lambda outer_spans: apply_masks(utf32_bytes, outer_spans)
        ),
    )
    return F.when(F.size(spans) > 0, masked).otherwise(text)


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted_spans, ",")


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds, preserving their order."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _get_or_zero(values: Column, index: Column) -> Column:
    return F.coalesce(F.get(values, index), F.lit(0))
