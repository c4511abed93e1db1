"""Column expressions for per-row ``start, end`` spans (end exclusive). None requires a Python UDF or a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark would otherwise recompute it for every reference and element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive prefix scan of an array under an associative ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def build_levels(arr: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(arr) + 1).cast("int"))

    return let(values, lambda arr: F.aggregate(build_levels(arr), arr, scan_step))


def regex_match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Return ``start, end, value`` of ``group`` in the leftmost non-overlapping matches, with code point offsets.

    The group must end where the full match ends. An extra ``match_start`` field holds the start of the full match.
    """

    def build_group_span(match: Column, value: Column) -> Column:
        end = match["end"]
        return span(
            end - F.length(value),
            end,
            value.alias("value"),
            match["start"].alias("match_start"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            lambda a, b: a + b,
        )
        values = F.regexp_extract_all(text, F.lit(pattern), group) if group else matches
        match_spans = F.zip_with(
            ends, matches, lambda end, match: span(end - F.length(match), end)
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(match_spans, values, build_group_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def span(start: Column, end: Column, *extra_fields: Column) -> Column:
    """Build a span struct with optional extra fields."""
    return F.struct(start.alias("start"), end.alias("end"), *extra_fields)


def merged(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans``, which must be sorted by start."""

    def merge_intervals(starts: Column, max_ends: Column) -> Column:
        indices = F.transform(starts, lambda _, i: i)
        first_indices = F.filter(
            indices,
            lambda i: F.coalesce(starts[i] > F.get(max_ends, i - 1), F.lit(True)),
        )
        last_indices = F.filter(
            indices,
            lambda i: F.coalesce(F.get(starts, i + 1) > max_ends[i], F.lit(True)),
        )
        return F.zip_with(
            first_indices,
            last_indices,
            lambda first, last: span(starts[first], max_ends[last]),
        )

    return let(
        spans,
        lambda arr: let(
            F.struct(
                arr["start"].alias("starts"),
                prefix_scan(arr["end"], F.greatest).alias("reach"),
            ),
            lambda bounds: merge_intervals(bounds["starts"], bounds["reach"]),
        ),
    )
