"""Column expressions that find and replace spans of text, in near-linear time and in the JVM."""

import operator
from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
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


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: coalesce(merge(get(acc, i - stride), x), x))

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(initial) + 1))), initial, scan_step
        )

    return bind(values, scan)


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each leftmost match of ``pattern``.

    The pattern must never produce an empty match.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            matches,
            prefix_scan(strides, operator.add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), to_spans)


def with_text_slicer(
    text: Column, body: Callable[[Callable[..., Column]], Column]
) -> Column:
    """Return ``body(slicer)``, where ``slicer(start, end)`` slices the text in O(end - start) time.

    A plain ``substring`` would count code points from the start of the text for every slice.
    """

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        return lambda start, end: decode(
            concat(
                lit(BOM_UTF32_BE), substring(utf32, 4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    return bind(encode(text, "UTF-32"), lambda utf32: body(make_slicer(utf32)))


def replace_spans(
    text: Column,
    spans: Column,
    replacement: Callable[[Column], Column] = lambda _: lit(""),
) -> Column:
    """Replace each span in the text, by default with an empty string.

    Spans must have ``start`` and ``end`` fields and be sorted by ``start``. Overlapping spans are
    merged and use the replacement for the first one.
    """

    def rebuild_text(max_ends: Column, slicer: Callable[..., Column]) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span.start >= prev_end,
                concat(slicer(prev_end, span.start), replacement(span)),
            )

        suffix = slicer(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    replaced = bind(
        prefix_scan(spans.end, greatest),
        lambda max_ends: with_text_slicer(
            text, lambda slicer: rebuild_text(max_ends, slicer)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
