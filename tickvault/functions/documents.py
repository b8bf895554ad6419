"""Output documents for downstream consumers, with camelCase keys and ISO 8601 timestamps.

Each function takes a row as a struct and returns a struct to serialize with ``to_json_line``. JSON
has no NaN or infinity, so those become null.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, transform_values, when

from tickvault.functions.numbers import finite_or_null
from tickvault.functions.times import format_iso_timestamp
from tickvault.schemas import FEED_SEQ

# Explicit schemas for reading the documents back.
ASSET_DOCUMENT_SCHEMA = (
    "_id string, assetId string, symbol string, instrumentClass string, description string, "
    "regionOfOrigin string, attributes map<string, double>, sourceId string, "
    "validFrom string, validTo string, isDeleted boolean"
)
POINT_DOCUMENT_SCHEMA = (
    "_id string, assetId string, dataSourceId string, timestamp string, ingestedAt string, "
    "isDeleted boolean, close double, volume double"
)
SOURCE_DOCUMENT_SCHEMA = (
    "dataSourceId string, name string, type string, baseUrl string, registeredAt string"
)

# Disclaimer included with every forecast.
FORECAST_NOTE = "Simple linear trend forecast, not investment advice."

_NON_MEASURE_COLUMNS = (
    "point_id",
    "asset_id",
    "data_source_id",
    "ts",
    "ingested_at",
    "is_deleted",
    FEED_SEQ,
)


def _build_document(**fields: Column) -> Column:
    return struct(*[value.alias(key) for key, value in fields.items()])


def asset_document(version: Column) -> Column:
    """Build the document for an asset version."""
    return _build_document(
        _id=version["seq"].cast("string"),
        assetId=version["asset_id"],
        symbol=version["symbol"],
        instrumentClass=version["instrument_class"],
        description=version["description"],
        regionOfOrigin=version["region"],
        attributes=transform_values(
            version["attributes"], lambda _, value: finite_or_null(value)
        ),
        sourceId=version["source_id"],
        validFrom=format_iso_timestamp(version["valid_from"]),
        validTo=format_iso_timestamp(version["valid_to"]),
        isDeleted=version["is_deleted"],
    )


def point_document(point: Column, dtypes: Mapping[str, str]) -> Column:
    """Build the document for a point with all its measures. ``dtypes`` maps column names to data types."""
    measures = {
        name: (
            finite_or_null(point[name]) if dtype in ("double", "float") else point[name]
        )
        for name, dtype in dtypes.items()
        if name not in _NON_MEASURE_COLUMNS
    }
    return _build_document(
        _id=point["point_id"].cast("string"),
        assetId=point["asset_id"],
        dataSourceId=point["data_source_id"],
        timestamp=format_iso_timestamp(point["ts"]),
        ingestedAt=format_iso_timestamp(point["ingested_at"]),
        isDeleted=point["is_deleted"],
        **measures,
    )


def source_document(source: Column) -> Column:
    """Build the document for a provider's registry entry."""
    return _build_document(
        dataSourceId=source["data_source_id"],
        name=source["name"],
        type=source["source_type"],
        baseUrl=source["base_url"],
        registeredAt=format_iso_timestamp(source["registered_at"]),
    )


def trend_document(asset_id: Column, data_source_id: Column, trend: Column) -> Column:
    """Build the trend document for a series, or return null if it has no trend."""
    document = _build_document(
        assetId=asset_id,
        dataSourceId=data_source_id,
        periodStart=format_iso_timestamp(trend["period_start"]),
        periodEnd=format_iso_timestamp(trend["period_end"]),
        min=finite_or_null(trend["min_close"]),
        max=finite_or_null(trend["max_close"]),
        avg=finite_or_null(trend["avg_close"]),
        pctChange=finite_or_null(trend["pct_change"]),
        direction=trend["direction"],
    )
    return when(trend.isNotNull(), document)


def forecast_document(
    asset_id: Column, data_source_id: Column, forecast: Column
) -> Column:
    """Build the forecast document for a series."""
    return _build_document(
        assetId=asset_id,
        dataSourceId=data_source_id,
        method=forecast["method"],
        pointsUsed=forecast["points_used"],
        lastClose=finite_or_null(forecast["last_close"]),
        predictedNextClose=finite_or_null(forecast["predicted_next_close"]),
        note=lit(FORECAST_NOTE),
    )


def error_document(detail: Column | str) -> Column:
    """Build the error response for a failed request."""
    return _build_document(detail=lit(detail))
