"""Read the JSON dump of a document store back into rows of the registry, the history and the points.

Documents have the keys that the exports write, except that ``_id`` is ``{"$oid": "<24 hex digits>"}``.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    map_filter,
    map_values,
    schema_of_variant,
    struct,
    transform_keys,
    transform_values,
    trim,
    try_element_at,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tickvault.functions import json_values as js
from tickvault.functions.times import parse_instant
from tickvault.operators.outsized import abridge
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.scaling.shipping import ship_library

# A dump whose points have more extra measures than this is taken to be something else.
MAX_MEASURES = 200

_NOT_A_DOCUMENT = "not_a_document"
_TRUNCATED_JSON_TYPE = pa.struct(
    [("json", pa.string()), ("set_aside", pa.map_(pa.string(), pa.string()))]
)


class JsonType(NamedTuple):
    """A type of JSON value: the ``pattern`` of its text, its ``schema``, and how to ``read`` that from a VARIANT.

    ``finish`` turns it into the value of a column. A wrong type or form ends as null.
    """

    pattern: str
    schema: str
    read: Callable[[Column], Column] = lambda value: value
    finish: Callable[[Column], Column] = lambda value: value
    is_absent: Callable[[Column], Column] = isnull


class FieldMapping(NamedTuple):
    """A column, and the ``key`` and ``kind`` of the document's member that it comes from."""

    column: str
    key: str
    kind: JsonType
    is_required: bool = False


def _read_text(value: Column) -> Column:
    return js.string_at(value, "$")


def _read_number(value: Column) -> Column:
    return js.number_at(value, "$")


def _read_boolean(value: Column) -> Column:
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def _read_object_id(value: Column) -> Column:
    return struct(js.string_at(value, "$['$oid']").alias("$oid"))


def _object_id_to_hex(object_id: Column) -> Column:
    return when(
        object_id["$oid"].rlike(r"\A[0-9a-fA-F]{24}\z"), lower(object_id["$oid"])
    )


def _read_members(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _read_numeric_map(value: Column) -> Column:
    is_numeric = forall(
        map_values(_read_members(value)),
        lambda one: js.is_absent(one) | _read_number(one).isNotNull(),
    )
    return when(
        is_numeric,
        transform_values(_read_members(value), lambda _, one: _read_number(one)),
    )


_TEXT = JsonType(js.STRING, "string", _read_text)
_TIMESTAMP = JsonType(js.STRING, "string", _read_text, parse_instant)
_NUMBER = JsonType(js.NUMBER_PATTERN, "double", _read_number)
_BOOLEAN = JsonType("true|false", "boolean", _read_boolean)
_OBJECT_ID = JsonType(
    js.object_pattern({r'"\$oid"': js.STRING}),
    "struct<`$oid`: string>",
    _read_object_id,
    _object_id_to_hex,
)
_NUMERIC_MAP = JsonType(
    js.object_pattern({js.STRING: js.NUMBER_PATTERN}),
    "variant",
    finish=_read_numeric_map,
    is_absent=js.is_absent,
)

SOURCE_FIELDS = (
    FieldMapping("data_source_id", "dataSourceId", _TEXT, True),
    FieldMapping("name", "name", _TEXT, True),
    FieldMapping("source_type", "type", _TEXT),
    FieldMapping("base_url", "baseUrl", _TEXT),
    FieldMapping("registered_at", "registeredAt", _TIMESTAMP, True),
)
VERSION_FIELDS = (
    FieldMapping("object_id", "_id", _OBJECT_ID, True),
    FieldMapping("asset_id", "assetId", _TEXT, True),
    FieldMapping("symbol", "symbol", _TEXT),
    FieldMapping("instrument_class", "instrumentClass", _TEXT),
    FieldMapping("description", "description", _TEXT),
    FieldMapping("region", "regionOfOrigin", _TEXT),
    FieldMapping("attributes", "attributes", _NUMERIC_MAP),
    FieldMapping("source_id", "sourceId", _TEXT),
    FieldMapping("valid_from", "validFrom", _TIMESTAMP, True),
    FieldMapping("valid_to", "validTo", _TIMESTAMP),
    FieldMapping("is_deleted", "isDeleted", _BOOLEAN, True),
)
POINT_FIELDS = (
    FieldMapping("object_id", "_id", _OBJECT_ID, True),
    FieldMapping("asset_id", "assetId", _TEXT, True),
    FieldMapping("data_source_id", "dataSourceId", _TEXT, True),
    FieldMapping("ts", "timestamp", _TIMESTAMP, True),
    FieldMapping("ingested_at", "ingestedAt", _TIMESTAMP, True),
    FieldMapping("is_deleted", "isDeleted", _BOOLEAN, True),
    FieldMapping("close", "close", _NUMBER),
    FieldMapping("volume", "volume", _NUMBER),
)


def _parse_lines(
    lines: DataFrame, fields: Sequence[FieldMapping], json_text: Column, *carried: str
) -> DataFrame:
    """Parse each line once: as ``plain`` if it has only known keys of the right types, else into its ``members``."""
    line = col("value")
    plain = col("plain")
    members = col("members")
    pattern = js.object_pattern(
        {f'"{re.escape(field.key)}"': field.kind.pattern for field in fields}
    )
    schema = ", ".join(f"`{field.key}` {field.kind.schema}" for field in fields)
    values = {field: try_element_at(members, lit(field.key)) for field in fields}
    found = {field: f"found_{field.column}" for field in fields}
    parsed = (
        lines.withColumn("plain", js.parse_matching(json_text, pattern, schema))
        .withColumn("sealed", when(plain.isNull(), js.parse_sealed(json_text)))
        .withColumn(
            "members", _read_members(js.unwrap_parsed_json(col("sealed"), json_text))
        )
        .withColumns(
            {
                found[field]: coalesce(plain[field.key], field.kind.read(values[field]))
                for field in fields
            }
        )
    )

    def fault(field: FieldMapping) -> Column:
        is_absent = field.kind.is_absent(col(found[field])) & js.is_absent(
            values[field]
        )
        is_expected = lit(field.is_required) | ~is_absent
        return when(col("row")[field.column].isNull() & is_expected, f"bad_{field.key}")

    row = struct(
        *[field.kind.finish(col(found[field])).alias(field.column) for field in fields]
    )
    others = map_filter(
        members, lambda key, _: ~key.isin([field.key for field in fields])
    )
    reason = coalesce(
        when(plain.isNull() & members.isNull(), _NOT_A_DOCUMENT), *map(fault, fields)
    )
    return (
        parsed.withColumns(
            {
                "row": row,
                "other": transform_values(others, lambda _, one: _read_number(one)),
            }
        )
        .withColumn("reason", reason)
        .withColumns(
            {"raw_text": when(isnotnull("reason"), line), "digest": xxhash64(line)}
        )
        .select("row", "other", "reason", "raw_text", "digest", *carried)
    )


def _truncate_lines(lines: pa.Array) -> pa.Array:
    return pa.array(map(abridge, lines.to_pylist()), _TRUNCATED_JSON_TYPE)


def _reparse_rejected_lines(
    refused: DataFrame, fields: Sequence[FieldMapping]
) -> DataFrame:
    """Read abridged copies of the refused lines by the same rules, and put their long strings back."""

    def whole(text: Column) -> Column:
        return coalesce(try_element_at("set_aside", text), text)

    def with_whole_keys(figures: Column) -> Column:
        return transform_keys(figures, lambda key, _: whole(key))

    ship_library(refused.sparkSession)
    short = arrow_udf(_truncate_lines, from_arrow_type(_TRUNCATED_JSON_TYPE))(
        make_valid_utf8("raw_text")
    )
    lines = refused.select(col("raw_text").alias("value"), short.alias("short")).select(
        "value", "short.*"
    )
    row = col("row")
    restorers = {_TEXT: whole, _NUMERIC_MAP: with_whole_keys}
    for field in fields:
        if field.kind in restorers:
            row = row.withField(
                field.column, restorers[field.kind](col("row")[field.column])
            )
    typed = _parse_lines(lines, fields, col("json"), "set_aside")
    return typed.withColumns({"row": row, "other": with_whole_keys(col("other"))}).drop(
        "set_aside"
    )


def read_documents(
    lines: DataFrame, fields: Sequence[FieldMapping]
) -> tuple[DataFrame, str]:
    """Turn each non-blank line, in ``value``, into a ``row`` struct and a map of its ``other`` keys, if any.

    One that is no JSON object, lacks a required key or has a value of the wrong type gets a
    ``reason`` and its ``raw_text`` instead. Nothing is coerced or repaired, and neither depth nor the
    length of a string or number is a fault. Returns the materialized documents and a checksum of
    the lines that does not depend on their order.
    """
    line = col("value")
    is_doubtful = col("reason").eqNullSafe(
        _NOT_A_DOCUMENT
    ) & js.may_exceed_parser_limits(col("raw_text"))
    documents, (checksum, doubtful) = materialize_with_metrics(
        _parse_lines(lines.where(trim(line) != ""), fields, line),
        F.sum(col("digest").cast("decimal(28, 0)")).cast("string"),
        count(when(is_doubtful, True)),
    )
    if doubtful:
        reread = materialize(
            _reparse_rejected_lines(documents.where(is_doubtful), fields)
        )
        documents = documents.where(~is_doubtful).unionByName(reread)
    return documents, checksum or "0"


def find_extra_measures(documents: DataFrame) -> list[str]:
    """Name the other keys under which some point has a number."""
    numeric = documents.select(explode("other")).where(isnotnull("value"))
    names = sorted(
        name
        for (name,) in numeric.select("key")
        .distinct()
        .limit(MAX_MEASURES + 1)
        .collect()
    )
    if len(names) > MAX_MEASURES:
        raise ValueError(
            f"the points of the dump have more than {MAX_MEASURES} different measures"
        )
    return names
