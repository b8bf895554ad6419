"""Convert provider responses into asset records, price points and rejects, parsing each body once.

A payload without an ``asset_id`` is a market snapshot: an array of coin records. One with an
``asset_id`` is that asset's chart: an object with ``[epoch_ms, value]`` pairs in ``prices`` and
``total_volumes``. :func:`inspect_payloads` explodes both into elements; the other functions select
from its result.
"""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collate,
    count,
    create_map,
    isnotnull,
    lit,
    posexplode_outer,
    struct,
    timestamp_millis,
    to_json,
    upper,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvault.functions import json_values as js
from tickvault.functions.barriers import with_optimizer_barrier
from tickvault.functions.versions import CIRCULATING_SUPPLY, CURRENT_PRICE, MARKET_CAP
from tickvault.operators.outsized import read_elements
from tickvault.scaling.keyed import last_per_key
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.scaling.shipping import ship_library
from tickvault.schemas import SERIES_KEY

# Class and region of all snapshot assets, and the mapping from numeric fields to attribute keys.
SNAPSHOT_CLASS = "crypto"
SNAPSHOT_REGION = "Global"
NUMERIC_ATTRIBUTES = {
    "market_cap": MARKET_CAP,
    "circulating_supply": CIRCULATING_SUPPLY,
    "current_price": CURRENT_PRICE,
}

WHOLE_BODY_POS = -1
_TEXT_FIELDS = ("id", "symbol", "name")
_METADATA_COLUMNS = ("seq", *SERIES_KEY, "fetched_at")
_ELEMENTS_PER_BATCH = 10_000
_MAX_EPOCH_MS = 253_402_300_799_999  # The end of the year 9999.


def is_snapshot() -> Column:
    """Return whether a payload is a market snapshot rather than a chart."""
    return col("asset_id").isNull()


def _parse_bodies(payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads and parse each into ``body``, which is null for invalid JSON."""
    text = col("payload")
    parsed = payloads.dropDuplicates(["seq"]).withColumn(
        "sealed", js.parse_sealed(text)
    )
    return parsed.withColumn("body", js.unwrap_parsed_json(col("sealed"), text))


def _explode_elements(bodies: DataFrame) -> DataFrame:
    """Return one row per record or price entry, or a single row for a body that has none."""
    body, items = col("body"), col("items")
    with_items = bodies.withColumn(
        "items",
        when(is_snapshot(), js.array_at(body)).otherwise(js.array_at(body, "$.prices")),
    )
    is_empty_chart = (
        ~is_snapshot() & js.is_object(body) & js.is_absent(js.member(body, "$.prices"))
    )
    reject_reason = (
        when(coalesce("payload", lit("")) == "", "empty_body")
        .when(body.isNull(), "invalid_json")
        .when(items.isNull() & ~is_empty_chart, "wrong_shape")
    )
    # Volumes match prices by position. Truncate extra volumes, or arrays_zip would pad the prices with nulls.
    volumes = coalesce(js.array_at(body, "$.total_volumes"), array())
    classified = with_items.withColumns(
        {"fault": reject_reason, "volumes": F.slice(volumes, 1, array_size(items))}
    )
    return classified.select(
        *_METADATA_COLUMNS,
        "fault",
        when(col("fault").isNotNull(), col("payload")).alias("bad_body"),
        arrays_zip("items", "volumes").alias("entries"),
    ).select("*", posexplode_outer("entries").alias("pos", "entry"))


def _validate_elements(elements: DataFrame, raw_text: Column) -> DataFrame:
    has_required_fields = (
        isnotnull("record.id") & isnotnull("record.symbol") & isnotnull("record.name")
    )
    reason = (
        when(col("pos").isNull(), col("fault"))
        .when(
            has_required_fields | col("point.epoch_ms").between(0, _MAX_EPOCH_MS), None
        )
        .when(is_snapshot(), "bad_record")
        .otherwise("bad_entry")
    )
    return elements.withColumn("reason", reason).select(
        *_METADATA_COLUMNS,
        coalesce("pos", lit(WHOLE_BODY_POS)).alias("pos"),
        "record",
        "point",
        "reason",
        when(isnotnull("reason"), raw_text).alias("raw_text"),
    )


def parse_payloads_natively(payloads: DataFrame) -> DataFrame:
    """Parse payloads like :func:`inspect_payloads`, using only Spark's native JSON parser."""
    item = col("entry.items")
    record = struct(
        *[js.string_at(item, f"$.{name}").alias(name) for name in _TEXT_FIELDS],
        *[js.number_at(item, f"$.{name}").alias(name) for name in NUMERIC_ATTRIBUTES],
    )
    is_pair = js.member(item, "$[1]").isNotNull() & js.member(item, "$[2]").isNull()
    point = struct(
        when(is_pair, js.whole_number_at(item, "$[0]")).alias("epoch_ms"),
        js.number_at(item, "$[1]").alias("close"),
        js.number_at(col("entry.volumes"), "$[1]").alias("volume"),
    )
    elements = _explode_elements(_parse_bodies(payloads)).select(
        "*",
        with_optimizer_barrier(
            record=when(is_snapshot(), record), point=when(~is_snapshot(), point)
        ),
    )
    return _validate_elements(elements, coalesce("bad_body", to_json(item)))


def _reparse_rejected_payloads(rejected: DataFrame) -> DataFrame:
    dtypes = dict(rejected.withColumnRenamed("reason", "fault").dtypes)
    schema = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for payload in (row for batch in batches for row in batch.to_pylist()):
            elements = read_elements(
                payload.pop("raw_text"),
                payload["asset_id"] is None,
                _TEXT_FIELDS,
                list(NUMERIC_ATTRIBUTES),
            )
            for chunk in batched(elements, _ELEMENTS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [payload | element for element in chunk], arrow_schema
                )

    ship_library(rejected.sparkSession)
    return _validate_elements(
        rejected.select(*_METADATA_COLUMNS, "raw_text").mapInArrow(
            parse_batches, schema
        ),
        col("raw_text"),
    )


def inspect_payloads(payloads: DataFrame) -> DataFrame:
    """Explode payloads into typed elements, validate each one, and materialize the result.

    Returns one row per snapshot ``record`` or chart ``point`` with its index in ``pos``, and one with
    ``pos`` -1 for a body without elements. Invalid bodies and elements have a ``reason`` and their
    ``raw_text``. Payloads are deduplicated by ``seq``. Valid JSON is parsed regardless of size or depth.
    """
    needs_reparse = col("reason").eqNullSafe(
        "invalid_json"
    ) & js.may_exceed_parser_limits(col("raw_text"))
    inspected, (reparse_count,) = materialize_with_metrics(
        parse_payloads_natively(payloads), count(when(needs_reparse, True))
    )
    if not reparse_count:
        return inspected
    return inspected.where(~needs_reparse).unionByName(
        materialize(_reparse_rejected_payloads(inspected.where(needs_reparse)))
    )


def _filter_valid_elements(inspected: DataFrame) -> DataFrame:
    return inspected.where((col("pos") != WHOLE_BODY_POS) & col("reason").isNull())


def snapshot_records(inspected: DataFrame) -> DataFrame:
    """Select all valid asset records from snapshot payloads."""
    # The root locale applies full Unicode case mapping, regardless of the JVM locale.
    symbol = upper(collate("record.symbol", "UNICODE")).cast("string")
    return _filter_valid_elements(inspected.where(is_snapshot())).select(
        "seq",
        "pos",
        col("record.id").alias("asset_id"),
        symbol.alias("symbol"),
        lit(SNAPSHOT_CLASS).alias("instrument_class"),
        col("record.name").alias("description"),
        lit(SNAPSHOT_REGION).alias("region"),
        *[f"record.{name}" for name in NUMERIC_ATTRIBUTES],
        col("data_source_id").alias("source_id"),
        "fetched_at",
    )


def chart_points(inspected: DataFrame) -> DataFrame:
    """Select all valid price points, including duplicates from overlapping charts."""
    return _filter_valid_elements(inspected.where(~is_snapshot())).select(
        "seq",
        "pos",
        *SERIES_KEY,
        timestamp_millis(col("point.epoch_ms").try_cast("bigint")).alias("ts"),
        "point.close",
        "point.volume",
    )


def select_rejects(inspected: DataFrame) -> DataFrame:
    """Select the bodies and elements that cannot be ingested, with reason and raw text."""
    kind = when(is_snapshot(), "snapshot").otherwise("chart")
    return inspected.where(col("reason").isNotNull()).select(
        "seq",
        "pos",
        "data_source_id",
        kind.alias("kind"),
        "reason",
        "asset_id",
        "raw_text",
    )


def records_as_rejects(records: DataFrame, reason: str) -> DataFrame:
    """Convert well-formed but rejected snapshot records to the schema of :func:`select_rejects`."""
    return records.select(
        "seq",
        "pos",
        col("source_id").alias("data_source_id"),
        lit("snapshot").alias("kind"),
        lit(reason).alias("reason"),
        "asset_id",
        js.to_json_line(
            struct("asset_id", "symbol", "description", *NUMERIC_ATTRIBUTES)
        ).alias("raw_text"),
    )


def records_as_upserts(records: DataFrame) -> DataFrame:
    """Convert snapshot records to asset upserts. Missing numeric attributes keep their key with a null value."""
    entries = [
        expr
        for name, key in NUMERIC_ATTRIBUTES.items()
        for expr in (lit(key), col(name))
    ]
    upserts = records.withColumns(
        {"op": lit("upsert"), "attributes": create_map(*entries)}
    )
    return upserts.withColumnRenamed("fetched_at", "effective_at").drop(
        *NUMERIC_ATTRIBUTES
    )


def records_as_quotes(records: DataFrame) -> DataFrame:
    """Convert snapshot records to quotes, each with a ``sightings`` count of 1."""
    return records.select(
        "asset_id",
        col("source_id").alias("data_source_id"),
        "fetched_at",
        "seq",
        "pos",
        "symbol",
        *NUMERIC_ATTRIBUTES,
        lit(1).cast("bigint").alias("sightings"),
    )


def newest_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote row for each asset and provider, with ``sightings`` summed per key."""
    latest = last_per_key(
        quotes,
        SERIES_KEY,
        ("fetched_at", "seq", "pos"),
        F.sum("sightings").alias("all_sightings"),
    )
    return latest.drop("sightings").withColumnRenamed("all_sightings", "sightings")
