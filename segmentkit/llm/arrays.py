"""Array expressions whose cost stays near-linear in the length of a document."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,end:int>>"
"""Zero-based, half-open ranges of words, lines or characters."""

POSITION_MASK = 2**31 - 1
"""The low bits of a hash that are replaced by a position, so packed values sort by hash, then position."""


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every array element."""
    return F.transform(F.array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count` - 1, or an empty array if `count` isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_sums(numbers: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling, since appending to an array would copy it."""

    def add_stride(totals: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - stride), F.lit(0)),
        )

    return bind(
        numbers,
        lambda arr: F.aggregate(
            index_range(F.length(F.bin(F.size(arr)))), arr, add_stride
        ),
    )


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the common prefix of two arrays that contain no nulls."""
    matches = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return (F.array_position(F.array_append(matches, False), False) - 1).cast("int")


def span(start: Column, end: Column) -> Column:
    """Build one element of a `SPANS_TYPE` array."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    """Return an empty `SPANS_TYPE` array."""
    return F.array().cast(SPANS_TYPE)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them sorted.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def split_at_gaps(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return bind(bounds, split_at_gaps)


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans, which must not overlap."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(items: Column, spans: Column) -> Column:
    """Remove the array elements covered by `spans`, which must be sorted and disjoint."""

    def keep_uncovered(arr: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(arr))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(arr, start + 1, end - start)
            )
        )

    return bind(items, keep_uncovered)
