"""Column expressions for arrays of zero-based, half-open ``(start, end)`` spans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from siltgate.functions.columns import bind_once

SPANS_TYPE = "array<struct<start:bigint,end:bigint>>"


def empty_spans() -> Column:
    return array().cast(SPANS_TYPE)


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order."""

    def merge_intervals(endpoints: Column) -> Column:
        # With starts and ends sorted separately, a start greater than the previous end marks a gap.
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: coalesce(pos > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: coalesce(pos < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts, merged_ends, lambda start, end: struct(start, end)
        ).cast(SPANS_TYPE)

    starts = sort_array(spans["start"])
    ends = sort_array(spans["end"])
    return bind_once(
        struct(starts.alias("starts"), ends.alias("ends")), merge_intervals
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must already be merged."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def without(content: Column, spans: Column, replacement: str = "") -> Column:
    """Return ``content`` as a string with each span replaced by ``replacement``.

    Spans must already be merged. Offsets are bytes for binary columns and code points for strings.
    """

    def replace_spans(args: Column) -> Column:
        starts = concat(array(lit(0).cast("long")), args.spans["end"])
        ends = concat(args.spans["start"], array(length(args.content).cast("long")))
        fragments = zip_with(
            starts,
            ends,
            lambda start, end: part(args.content, start, end).cast("string"),
        )
        return array_join(fragments, replacement)

    return bind_once(
        struct(content.alias("content"), spans.alias("spans")), replace_spans
    )


def part(content: Column, start: Column, end: Column) -> Column:
    return substring(content, (start + 1).cast("int"), (end - start).cast("int"))
