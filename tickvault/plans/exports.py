"""Queries that export JSON documents and read them back as a consumer would."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, explode, lit

from tickvault.functions.versions import attribute_count, current_price
from tickvault.jobs import exports
from tickvault.operators import responses, tool_calls
from tickvault.scaling.keyed import union_by_name
from tickvault.scaling.scratch import new_scratch_path
from tickvault.schemas import SERIES_KEY
from tickvault.sources.dataset import read_table, read_tables


def export_assets_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full version history as JSON Lines."""
    assets = read_table(spark, data_dir, "assets")
    return exports.export_assets(assets, new_scratch_path(spark, "assets")).select(
        col("_id").cast("bigint").alias("seq"),
        col("assetId").alias("asset_id"),
        "symbol",
        col("instrumentClass").alias("instrument_class"),
        "description",
        col("regionOfOrigin").alias("region"),
        col("sourceId").alias("source_id"),
        col("validFrom").alias("valid_from_text"),
        col("validTo").alias("valid_to_text"),
        col("isDeleted").alias("is_deleted"),
        "key_count",
        attribute_count(),
        current_price(),
    )


def export_timeseries_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all unretracted points as JSON Lines."""
    points = read_table(spark, data_dir, "timeseries")
    return exports.export_points(points, new_scratch_path(spark, "points")).select(
        col("_id").cast("bigint").alias("point_id"),
        col("assetId").alias("asset_id"),
        col("dataSourceId").alias("data_source_id"),
        col("timestamp").alias("ts_text"),
        col("ingestedAt").alias("ingested_at_text"),
        "close",
        "volume",
        "key_count",
    )


def export_listings(
    spark: SparkSession, data_dir: str, instrument_class: str | None = "crypto"
) -> DataFrame:
    """Export provider listings, plus active asset listings both unfiltered and filtered by `instrument_class`."""
    assets, sources = read_tables(spark, data_dir, "assets", "datasources")
    listings = [
        exports.export_source_listings(sources, new_scratch_path(spark, "sources"))
    ]
    for class_filter in dict.fromkeys(["", instrument_class or ""]):
        exported = exports.export_asset_listings(
            assets, new_scratch_path(spark, "assets"), class_filter
        )
        listings.append(exported.withColumn("class_filter", lit(class_filter)))
    return union_by_name(*listings).select(
        "listing",
        "class_filter",
        coalesce("assetId", "dataSourceId").alias("entry_id"),
        "symbol",
        col("instrumentClass").alias("instrument_class"),
        "name",
        col("type").alias("source_type"),
        col("baseUrl").alias("base_url"),
        col("registeredAt").alias("registered_at_text"),
        array_join("keys", ",").alias("key_names"),
    )


def export_tool_responses(
    spark: SparkSession, data_dir: str, page_size: int = 100
) -> DataFrame:
    """Export assistant tool-call responses for each probed asset and each requested series and its trend."""
    probes, requests, assets, points = read_tables(
        spark, data_dir, "probes", "series_requests", "assets", "timeseries"
    )
    series_tool = explode(lit([tool_calls.FETCH_SERIES, tool_calls.SUMMARIZE_TREND]))
    calls = union_by_name(
        probes.select(lit(tool_calls.GET_ASSET).alias("tool"), "asset_id"),
        requests.select(series_tool.alias("tool"), *SERIES_KEY),
    )
    tool_responses = tool_calls.build_tool_responses(calls, assets, points, page_size)
    return exports.export_responses(
        [tool_responses], new_scratch_path(spark, "responses")
    )


def export_responses(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Export a response status and JSON body for every asset, range and comparison request."""
    probes, requests, pairs = read_tables(
        spark, data_dir, "probes", "series_requests", "pairs"
    )
    assets, points = read_tables(spark, data_dir, "assets", "timeseries")
    response_dfs = [
        responses.build_asset_responses(probes, assets),
        responses.build_range_responses(requests, points, page_size),
        responses.build_comparison_responses(pairs, points),
    ]
    return exports.export_responses(response_dfs, new_scratch_path(spark, "responses"))


def export_analytics_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the provider, trend and forecast responses for each series request."""
    requests, sources, points = read_tables(
        spark, data_dir, "series_requests", "datasources", "timeseries"
    )
    response_dfs = [
        responses.build_source_responses(requests, sources),
        responses.build_trend_responses(requests, points),
        responses.build_forecast_responses(requests, points),
    ]
    return exports.export_responses(response_dfs, new_scratch_path(spark, "responses"))
