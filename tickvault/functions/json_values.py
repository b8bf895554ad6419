"""Strictly typed access to JSON text through Spark's VARIANT type.

``from_json`` coerces types (the number 5 becomes the string "5"), accepts non-standard JSON, and
discards a whole array if one element is malformed. Here every value keeps its JSON type and is
validated individually.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    from_json,
    is_variant_null,
    length,
    lit,
    octet_length,
    regexp_count,
    rint,
    schema_of_variant,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

# Regexes for JSON values that ``from_json`` and VARIANT parse identically: no very long numbers or negative zero.
STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER_PATTERN = r"(?!-[0.]++[^1-9])-?+(?:0|[1-9][0-9]{0,29}+)(?:\.[0-9]{1,30}+)?+(?:[eE][+-]?+[0-9]{1,3}+)?+"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# Input up to this length cannot contain a string or key that exceeds a parser limit.
_MAX_SAFE_LENGTH = 16_000


def object_pattern(field_patterns: Mapping[str, str]) -> str:
    """Build a JSON object regex from key and value patterns, allowing any key order and null values."""
    any_field = "|".join(
        f"{key}{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?:{value}|null)"
        for key, value in field_patterns.items()
    )
    return rf'\{{{_WHITESPACE_PATTERN}(?:(?:{any_field}){_WHITESPACE_PATTERN}(?:,{_WHITESPACE_PATTERN}(?=")|(?=\}})))*+\}}'


def parse_matching(text: Column, pattern: str, schema: str) -> Column:
    """Parse text that matches ``pattern`` and is within the safe length; otherwise return null.

    This is several times faster than parsing through VARIANT. The pattern must match only JSON of
    the schema's types, so that ``from_json`` never coerces a value.
    """
    is_match = (octet_length(text) <= _MAX_SAFE_LENGTH) & text.rlike(
        rf"\A{_WHITESPACE_PATTERN}{pattern}{_WHITESPACE_PATTERN}\z"
    )
    return when(is_match, from_json(text, schema))


def parse_sealed(text: Column) -> Column:
    """Parse the text wrapped as ``[text, checksum]``; see :func:`unwrap_parsed_json`.

    Spark's parser stops after the first complete value and ignores trailing content. The checksum,
    a hash of the text, is the second element only if the text was exactly one JSON value.
    """
    wrapped = concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    return try_parse_json(wrapped)


def unwrap_parsed_json(wrapped: Column, text: Column) -> Column:
    """Return the value parsed by :func:`parse_sealed`, or null unless all of ``text`` was valid JSON."""
    checksum_matches = try_variant_get(wrapped, "$[1]", "bigint") == xxhash64(text)
    return when(checksum_matches, member(wrapped, "$[0]"))


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether a parse failure could be due to a parser limit rather than invalid JSON."""
    is_long = length(text) > _MAX_SAFE_LENGTH
    has_long_number = text.rlike("(?<![0-9])[0-9]{300}")
    may_exceed_depth = regexp_count(text, lit(r"[\[{]")) > 990
    boundary_chars = concat(
        *[substring(btrim(text, lit(" \t\r\n")), pos, 1) for pos in (1, -1)]
    )
    return boundary_chars.rlike(r'\[]|\{}|""|[-0-9][0-9]') & (
        is_long | may_exceed_depth | has_long_number
    )


def member(value: Column, path: str) -> Column:
    """Return the JSON value at ``path``, or SQL null if missing. An explicit JSON null is preserved."""
    return try_variant_get(value, path, "variant")


def array_at(value: Column, path: str = "$") -> Column:
    """Return the elements of the JSON array at ``path``, or null if there is no array."""
    return try_variant_get(value, path, "array<variant>")


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object."""
    return try_variant_get(value, "$", "struct<>").isNotNull()


def is_absent(value: Column) -> Column:
    """Check whether a value is missing or a JSON null."""
    return value.isNull() | is_variant_null(value)


def string_at(value: Column, path: str) -> Column:
    """Return the JSON string at ``path``, or null for any other type."""
    variant_type = schema_of_variant(member(value, path))
    return when(variant_type == "STRING", try_variant_get(value, path, "string"))


def number_at(value: Column, path: str) -> Column:
    """Return the JSON number at ``path`` as a double, or null for any other type."""
    variant_type = schema_of_variant(member(value, path))
    return when(
        ~variant_type.isin("STRING", "BOOLEAN"), try_variant_get(value, path, "double")
    )


def whole_number_at(value: Column, path: str) -> Column:
    """Return the JSON number at ``path`` as a double, or null if it has a fraction, even beyond double precision."""
    variant_type = schema_of_variant(member(value, path))
    number = try_variant_get(value, path, "double")
    return when(
        variant_type.rlike(r"^(BIGINT|DOUBLE|DECIMAL\(\d+,0\))$")
        & (number == rint(number)),
        number,
    )


def to_json_line(value: Column) -> Column:
    """Serialize a struct or an array as one line of JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
