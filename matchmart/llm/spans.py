"""Spark expressions for arrays of spans: structs with a zero-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would re-evaluate it for every element."""
    return F.transform(F.array(value), body)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans into sorted, disjoint spans. Bounds may be of any orderable type.

    With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted_bounds,
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each of the sorted, disjoint code point spans in `text`. Text without spans is returned unchanged.

    The text is split into code points once, because `substring` would rescan it from the start for each span.
    """

    def rebuild_text(row: Column) -> Column:
        chars, row_spans = row["letters"], row["spans"]

        def slice_gap(prev_span: Column, end: Column) -> Column:
            start = F.coalesce(prev_span["end"], F.lit(0))
            return F.array_join(
                F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
            )

        segments = F.transform(
            row_spans,
            lambda span, i: F.concat(
                slice_gap(F.get(row_spans, i - 1), span["start"]), replacement(span)
            ),
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_gap(F.element_at(row_spans, -1), F.size(chars)),
        )

    chars_and_spans = F.struct(F.split(text, "").alias("letters"), spans.alias("spans"))
    return F.when(F.size(spans) > 0, let(chars_and_spans, rebuild_text)).otherwise(text)
