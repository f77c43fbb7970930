"""Find, slice and replace text spans in near-linear time using built-in functions.

Spark scans a string from the start to reach an offset, and appending to an array copies it. Doing
either once per span would be quadratic for a long text with many spans, so these helpers avoid it.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

_UTF32_BOM = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")

Slicer = Callable[[Column, Column], Column]


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Pass `value` to `func`, evaluating it only once even if it is reused in nested lambdas."""
    return transform(array(value), func)[0]


def matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of the leftmost non-overlapping matches.

    The pattern must not produce empty matches.
    """

    def add_offsets(values: Column) -> Column:
        gaps = when(size(values) > 0, F.slice(split(text, pattern), 1, size(values)))
        segment_lengths = zip_with(
            gaps.otherwise(array()),
            values,
            lambda gap, value: length(gap) + length(value),
        )
        return zip_with(_prefix_scan(segment_lengths, add), values, _make_span)

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def with_slicer(text: Column, func: Callable[[Slicer], Column]) -> Column:
    """Call `func` with a random-access function that slices `text` by start and end offset."""

    def bind_slicer(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's own.
            return decode(concat(lit(_UTF32_BOM), chunk), "UTF-32")

        return func(slice_text)

    return let(encode(text, "UTF-32"), bind_slicer)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its `replacement`. `spans` must be a plain column sorted by `start`.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(slice_text: Slicer, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            replaced = concat(slice_text(prev_end, span["start"]), span["replacement"])
            return when(span["start"] >= prev_end, replaced)

        suffix = slice_text(element_at(max_ends, -1), octet_length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    max_ends = _prefix_scan(spans["end"], greatest)
    replaced = with_slicer(
        text,
        lambda slice_text: let(max_ends, lambda ends: rebuild_text(slice_text, ends)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of non-negative integers, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc,
            lambda total, i: combine(total, coalesce(get(acc, i - stride), lit(0))),
        )

    def scan(initial: Column) -> Column:
        steps = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(steps, initial, scan_step)

    return let(values, scan)


def _make_span(end: Column, value: Column) -> Column:
    return struct(
        (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
    )
