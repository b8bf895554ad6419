"""DuckDB reference SQL for the data read back by the export queries."""

from tickvault.plans.shared_sql import PRICE, finite_or_null


def _iso_timestamp_sql(ts: str) -> str:
    formatted = f"strftime(timezone('UTC', {ts}), '%Y-%m-%dT%H:%M:%S.%f+00:00')"
    return f"replace({formatted}, '.000000', '')"


EXPORTED_ASSETS = f"""
SELECT seq, asset_id, symbol, instrument_class, description, region, source_id,
       {_iso_timestamp_sql("valid_from")} AS valid_from_text, {_iso_timestamp_sql("valid_to")} AS valid_to_text, is_deleted,
       11 AS key_count, coalesce(cardinality(attributes), 0)::INTEGER AS attribute_count,
       {finite_or_null(PRICE)} AS current_price
FROM assets
"""

EXPORTED_POINTS = f"""
SELECT point_id, asset_id, data_source_id, {_iso_timestamp_sql("ts")} AS ts_text,
       {_iso_timestamp_sql("ingested_at")} AS ingested_at_text, {finite_or_null("close")} AS close,
       {finite_or_null("volume")} AS volume, 8 AS key_count
FROM timeseries WHERE NOT is_deleted
"""

LISTINGS = f"""
SELECT listing, class_filter, asset_id AS entry_id, symbol,
       if(listing = 'assets', instrument_class, NULL) AS instrument_class, NULL::VARCHAR AS name,
       NULL::VARCHAR AS source_type, NULL::VARCHAR AS base_url, NULL::VARCHAR AS registered_at_text,
       if(listing = 'assets', 'assetId,instrumentClass,symbol', 'assetId,symbol') AS key_names
FROM assets, (VALUES ('assets'), ('tool_assets')) l(listing), (VALUES (''), ('crypto')) f(class_filter)
WHERE valid_to IS NULL AND NOT is_deleted AND class_filter IN ('', assets.instrument_class)
UNION ALL
SELECT 'sources', NULL, data_source_id, NULL, NULL, name, NULL, NULL, NULL, 'dataSourceId,name'
FROM datasources
UNION ALL
SELECT 'tool_sources', NULL, data_source_id, NULL, NULL, name, source_type, base_url,
       {_iso_timestamp_sql("registered_at")}, 'baseUrl,dataSourceId,name,registeredAt,type'
FROM datasources
"""
