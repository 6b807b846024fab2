"""Array expressions whose cost stays near-linear in document length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepgate.functions.columns import let


def positions(start: Column | int, end: Column) -> Column:
    """Return the integers from `start` (inclusive) to `end` (exclusive), or an empty array if `end <= start`."""
    start = F.lit(start)
    return F.when(end > start, F.sequence(start, end - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under `combine`, doubling the stride at each step."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        n_levels = F.ceil(F.log2(F.greatest(F.size(array), F.lit(1)))).cast("int")
        return F.aggregate(positions(0, n_levels), array, scan_step)

    return let(values.cast("array<int>"), scan)


def prefix_sums(values: Column) -> Column:
    return prefix_scan(values, lambda acc, x: acc + x)


def span(start: Column, end: Column) -> Column:
    """Return a struct for the half-open range of positions `[start, end)`."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    return F.array().cast("array<struct<start: int, end: int>>")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in order. Null is treated as an empty array."""

    def merge(sorted_spans: Column, max_ends: Column) -> Column:
        indices = positions(0, F.size(sorted_spans))
        run_starts = F.filter(
            indices,
            lambda i: (i == 0) | (sorted_spans[i]["start"] > F.get(max_ends, i - 1)),
        )
        return let(
            run_starts,
            lambda starts: F.transform(
                starts,
                lambda start_idx, run_idx: span(
                    sorted_spans[start_idx]["start"],
                    max_ends[
                        F.coalesce(F.get(starts, run_idx + 1), F.size(sorted_spans)) - 1
                    ],
                ),
            ),
        )

    return let(
        F.sort_array(F.coalesce(spans, empty_spans())),
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: merge(sorted_spans, max_ends),
        ),
    )


def span_gaps(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted `spans`: n + 1 gaps for n spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length.cast("int"))
    return F.zip_with(starts, ends, span)


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping `spans`."""
    return F.aggregate(
        spans, F.lit(0).cast("bigint"), lambda acc, x: acc + (x["end"] - x["start"])
    )
