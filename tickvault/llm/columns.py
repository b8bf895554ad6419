"""Column expressions shared by the corpus operators. All of them run entirely in the JVM."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    floor,
    length,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``func`` references it for each element of an array."""
    return transform(array(value), lambda bound: func(bound))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's running totals in O(n log n); appending to an accumulator would be O(n^2)."""

    def scan_step(totals: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(combine(totals[i - stride], x)),
        )

    def scan(items: Column) -> Column:
        last_step = floor(log2(size(items) + 1)).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return bind_once(values, scan)


def regex_match_spans(text: Column, pattern: str) -> Column:
    """Find all leftmost, non-overlapping matches of a Java regex, which must not produce empty matches.

    Each match is a struct with its ``value``, its ``start`` and exclusive ``end`` offsets in code
    points, and the text ``before`` and ``after`` it, up to the adjacent matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            return struct(
                matches[i].alias("value"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            )

        segment_lengths = transform(
            matches, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(prefix_scan(segment_lengths), build_span)

    def locate_matches(matches: Column) -> Column:
        spans = bind_once(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def content_hash(*values: Column | str) -> Column:
    """Compute a 123-bit hash, since 64-bit hashes are likely to collide over a few billion rows.

    The result is numeric so that it can be the output of a hash aggregate.
    """
    high = xxhash64(*values)
    low = pmod(xxhash64(lit(1), *values), lit(10**18))
    return high.cast("decimal(19, 0)") * lit(10**18) + low


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a number in [0, 1). Unlike a random number, it is stable across task retries."""
    return shiftrightunsigned(xxhash64(*values), 12) / float(1 << 52)
