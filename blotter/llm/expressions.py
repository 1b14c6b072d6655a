"""Row-level column expressions for arrays and spans."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_prepend,
    coalesce,
    element_at,
    flatten,
    least,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return transform(F.array(value), lambda bound: func(bound))[0]


def int_range(start: Column | int, end: Column | int) -> Column:
    """Return the integers in ``[start, end)``. Unlike ``sequence``, this never counts down."""
    start, end = lit(start), lit(end)
    return when(start < end, sequence(start, end - 1)).otherwise(F.array())


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Each append copies the array, so the input is summed in blocks to keep the cost subquadratic.
    """

    def scan(block: Column, start: Column) -> Column:
        return aggregate(
            block,
            F.array(start),
            lambda acc, x: array_append(acc, element_at(acc, -1) + x),
        )

    def split_into_blocks(array: Column) -> Column:
        block_size = sqrt(size(array)).cast("int") + 1
        return transform(
            sequence(lit(0), size(array), block_size),
            lambda offset: transform(
                int_range(offset, least(offset + block_size, size(array))),
                lambda i: array[i],
            ),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_sums = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        return bind_once(
            scan(block_sums, lit(0)),
            lambda preceding_sums: transform(
                blocks,
                lambda block, i: F.slice(
                    scan(block, preceding_sums[i]), 2, size(block)
                ),
            ),
        )

    return flatten(bind_once(bind_once(values, split_into_blocks), scan_blocks))


def span(start: Column, end: Column) -> Column:
    """Build a struct for the half-open interval ``[start, end)``."""
    return struct(start.alias("start"), end.alias("end"))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the maximal spans in ``[0, length)`` that ``spans`` do not cover, in order.

    The input may be unsorted and overlapping: with starts and ends sorted independently, the gaps
    are exactly the non-empty intervals between the n-th end and the (n+1)-th start.
    """
    gap_starts = array_prepend(sort_array(spans["end"]), 0)
    gap_ends = array_append(sort_array(spans["start"]), length)
    return F.filter(
        zip_with(gap_starts, gap_ends, span), lambda gap: gap["start"] < gap["end"]
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in order."""
    return bind_once(
        coalesce(array_max(spans["end"]), lit(0)),
        lambda end: bind_once(
            complement_spans(spans, end), lambda gaps: complement_spans(gaps, end)
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + (s["end"] - s["start"])
    )
