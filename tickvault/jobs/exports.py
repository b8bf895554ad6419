"""Jobs that export warehouse tables and query responses as JSON Lines for downstream systems."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, struct

from tickvault.functions import documents
from tickvault.operators.lookups import get_available_assets
from tickvault.operators.series import filter_visible
from tickvault.scaling.keyed import union_by_name
from tickvault.sources.json_lines import read_documents, write_documents

# Fields included in each listing, for web clients and for assistant tools.
ASSET_LISTINGS = {
    "assets": ("assetId", "symbol", "instrumentClass"),
    "tool_assets": ("assetId", "symbol"),
}
SOURCE_LISTINGS = {
    "sources": ("dataSourceId", "name"),
    "tool_sources": ("dataSourceId", "name", "type", "baseUrl", "registeredAt"),
}


def export_assets(assets: DataFrame, folder: str) -> DataFrame:
    """Export all asset versions, including tombstones, and read the documents back."""
    write_documents(assets, documents.asset_document(struct(*assets.columns)), folder)
    return read_documents(assets.sparkSession, folder, documents.ASSET_DOCUMENT_SCHEMA)


def export_points(points: DataFrame, folder: str) -> DataFrame:
    """Export all non-retracted points and read the documents back."""
    document = documents.point_document(struct(*points.columns), dict(points.dtypes))
    write_documents(filter_visible(points), document, folder)
    return read_documents(points.sparkSession, folder, documents.POINT_DOCUMENT_SCHEMA)


def export_sources(datasources: DataFrame, folder: str) -> DataFrame:
    """Export the provider registry and read the documents back."""
    write_documents(
        datasources, documents.source_document(struct(*datasources.columns)), folder
    )
    return read_documents(
        datasources.sparkSession, folder, documents.SOURCE_DOCUMENT_SCHEMA
    )


def _export_listings(
    df: DataFrame, document: Column, listings: dict, schema: str, folder: str
) -> DataFrame:
    exported = []
    for name, keys in listings.items():
        write_documents(
            df, struct(*[document[key].alias(key) for key in keys]), f"{folder}/{name}"
        )
        exported.append(
            read_documents(df.sparkSession, f"{folder}/{name}", schema).withColumn(
                "listing", lit(name)
            )
        )
    return union_by_name(*exported)


def export_asset_listings(
    assets: DataFrame, folder: str, instrument_class: str | None = None
) -> DataFrame:
    """Export available instruments, optionally filtered by class, to a subfolder per listing and read them back."""
    available = get_available_assets(assets, instrument_class)
    document = documents.asset_document(struct(*assets.columns))
    return _export_listings(
        available, document, ASSET_LISTINGS, documents.ASSET_DOCUMENT_SCHEMA, folder
    )


def export_source_listings(datasources: DataFrame, folder: str) -> DataFrame:
    """Export the registered providers to a subfolder per listing and read them back."""
    document = documents.source_document(struct(*datasources.columns))
    return _export_listings(
        datasources, document, SOURCE_LISTINGS, documents.SOURCE_DOCUMENT_SCHEMA, folder
    )


def export_responses(responses: Sequence[DataFrame], folder: str) -> DataFrame:
    """Export responses of any type to one folder, one line per response, and read them back."""
    combined = union_by_name(*responses)
    write_documents(combined, struct(*combined.columns), folder)
    return combined.sparkSession.read.schema(combined.schema).json(folder)
