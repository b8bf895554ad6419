"""Detect PII (email addresses, IP addresses, card numbers and phone numbers) and replace text spans.

Implemented entirely with column expressions. Offsets are in code points, and ends are exclusive.
"""

import re
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    array_sort,
    concat,
    element_at,
    forall,
    greatest,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
)

from tickvault.llm.columns import bind_once, regex_match_spans, prefix_scan


class PiiType(NamedTuple):
    """Detection rules for a PII type. The full ``pattern`` runs only on texts matching the ``hint`` prefilter."""

    hint: str
    pattern: str
    canonical: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(digits: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(split(reverse(digits), ""), compute_luhn_term)
    return length(digits).between(16, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


# The lookbehinds and possessive quantifiers do not affect what matches. They keep Java's regex engine
# from taking quadratic time on long runs of letters and overflowing its stack on long runs of digits.
PII_TYPES = {
    "email": PiiType(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lower,
        lambda _: lit(True),
    ),
    "ip": PiiType(
        r"\.[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda value: value,
        _is_valid_ipv4,
    ),
    "card": PiiType(
        "[0-9]", r"[0-9](?:[\x20-]?[0-9]){15,}+", _extract_digits, _is_valid_card_number
    ),
    "phone": PiiType(
        r"\+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _extract_digits,
        lambda digits: length(digits).between(8, 15),
    ),
}
# When a card or phone number is followed by more digits, the patterns above match too much and fail
# validation. These stricter patterns still detect the common formats in that case.
PII_NUMBER = "number"
_CONCATENATED_PII_TYPES = (
    PII_TYPES["card"]._replace(
        pattern=r"(?<![0-9])(?:[0-9]{16,19}|[3-6][0-9]{3}(?:[\x20-][0-9]{4}){3})(?![0-9])"
    ),
    PII_TYPES["phone"]._replace(
        pattern=r"\+[0-9]{1,3}[\x20.-]?\(?[0-9]{2,4}\)?(?:[\x20.-]?[0-9]{3,4}){2}(?![0-9])"
    ),
)
# The span kind for caller-supplied names, and the character class used for their word boundaries.
PII_NAME = "name"
WORD_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def _build_name_pii_type(names: Collection[str]) -> PiiType:
    """Build a case-insensitive, whole-word matcher: longest name first, with any whitespace between words."""
    name_patterns = sorted(
        {r"\s++".join(map(re.escape, name.split())) for name in names},
        key=lambda p: (-len(p), p),
    )
    if not all(name_patterns):
        raise ValueError("a protected name must not be blank")
    pattern = (
        rf"(?iu)(?<!{WORD_CHARACTER})(?:{'|'.join(name_patterns)})(?!{WORD_CHARACTER})"
    )
    return PiiType(
        r"\S",
        pattern,
        lambda value: lower(regexp_replace(value, r"\s+", " ")),
        lambda _: lit(True),
    )


def _find_mentions_of_type(text: Column, kind: str, pii_type: PiiType) -> Column:
    def to_mention(match: Column) -> Column:
        value = pii_type.canonical(match["value"]).alias("value")
        return struct(
            lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            value,
        )

    mentions = F.filter(
        transform(regex_match_spans(text, pii_type.pattern), to_mention),
        lambda m: pii_type.is_valid(m["value"]),
    )
    return when(text.rlike(pii_type.hint), mentions).otherwise(array())


def find_pii_mentions(text: Column, names: Collection[str] = ()) -> Column:
    """Return an array of ``kind``, ``start``, ``end`` and canonical ``value``, ordered by kind, then start.

    Matches of one kind never overlap, and a match that fails validation is dropped without a retry.
    Mentions of kind ``number`` follow the four base kinds and usually duplicate a card or phone
    number already found. Mentions of ``names`` come last.
    """

    def find_mentions(bound_text: Column) -> Column:
        pii_types = [
            *PII_TYPES.items(),
            *[(PII_NUMBER, pii_type) for pii_type in _CONCATENATED_PII_TYPES],
        ]
        mentions = concat(
            *[
                _find_mentions_of_type(bound_text, kind, pii_type)
                for kind, pii_type in pii_types
            ]
        )
        mentions = when(bound_text.rlike("[0-9@]"), mentions).otherwise(array())
        return (
            concat(
                mentions,
                _find_mentions_of_type(
                    bound_text, PII_NAME, _build_name_pii_type(names)
                ),
            )
            if names
            else mentions
        )

    return bind_once(text, find_mentions)


def _scan_sorted_spans(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the sorted spans and the running maximum end offset before each span.

    Spans are sorted by start, then longest first. Ties keep their input order.
    """

    def compare_spans(left: Column, right: Column) -> Column:
        start_diff = left["start"] - right["start"]
        return when(start_diff == 0, right["end"] - left["end"]).otherwise(start_diff)

    def apply_with_max_ends(sorted_spans: Column) -> Column:
        return bind_once(
            prefix_scan(array_prepend(sorted_spans["end"], 0), greatest),
            lambda max_ends: func(sorted_spans, max_ends),
        )

    return bind_once(array_sort(spans, compare_spans), apply_with_max_ends)


def drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another and sort the rest by start. For identical ranges, keep the first."""
    return _scan_sorted_spans(
        spans,
        lambda sorted_spans, max_ends: F.filter(
            sorted_spans, lambda s, i: s["end"] > max_ends[i]
        ),
    )


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of ``text`` with its ``replacement``. Nested spans are skipped."""

    def apply_replacements(
        chars: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(chars, start + 1, greatest(end - start, lit(0))), ""
            )

        def build_segment(span: Column, i: Column) -> Column:
            return when(
                span["end"] > max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), span["replacement"]),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    # A character array has constant-time indexing; a UTF-8 string is rescanned from the start for each slice.
    replaced = bind_once(
        split(text, ""),
        lambda chars: _scan_sorted_spans(spans, partial(apply_replacements, chars)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
