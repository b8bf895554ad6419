"""Compare every query that has an exact result with its DuckDB reference SQL, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql
from tests.helpers import LARGE_INPUT_CONF
from tickvault.plans import (
    assets,
    assets_sql,
    changes,
    changes_sql,
    exports,
    exports_sql,
    forecasts,
    forecasts_sql,
    ingestion,
    ingestion_sql,
    points,
    points_sql,
    providers,
    providers_sql,
    streams,
    streams_sql,
    trends,
    trends_sql,
)

REFERENCE_SQL = {
    ingestion.ingest_run: ingestion_sql.LOAD_REPORT,
    ingestion.ingest_first_load: ingestion_sql.FIRST_LOAD,
    ingestion.ingest_market_snapshot: ingestion_sql.HISTORY_WITH_SNAPSHOTS,
    ingestion.ingest_market_chart: ingestion_sql.NEW_CHART_POINTS,
    ingestion.ingest_and_report: ingestion_sql.SERIES_REPORT,
    ingestion.parse_market_snapshots: ingestion_sql.SNAPSHOT_RECORDS,
    ingestion.parse_market_charts: ingestion_sql.CHART_POINTS,
    ingestion.payload_rejects: ingestion_sql.REJECTS,
    ingestion.update_warehouse: ingestion_sql.UPDATE_REPORT,
    providers.register_sources: providers_sql.UPDATED_REGISTRY,
    providers.list_sources: providers_sql.SOURCE_LIST,
    providers.get_source: providers_sql.REQUESTED_SOURCES,
    providers.source_provenance: providers_sql.PROVENANCE,
    providers.compare_sources: providers_sql.PROVIDER_GAPS,
    changes.apply_asset_changes: changes_sql.MERGED_HISTORY,
    changes.upsert_assets: changes_sql.OPENED_VERSIONS,
    changes.delete_assets: changes_sql.ADDED_TOMBSTONES,
    changes.detect_asset_changes: changes_sql.UPSERT_PREVIEW,
    changes.asset_change_outcomes: changes_sql.CHANGE_OUTCOMES,
    changes.rebuild_asset_history: changes_sql.REBUILT_HISTORY,
    changes.repair_version_history: changes_sql.REPAIRED_HISTORY,
    assets.list_assets: assets_sql.ASSET_LIST,
    assets.current_version: assets_sql.CURRENT_VERSIONS,
    assets.version_as_of: assets_sql.VERSIONS_ON_MAY_FIRST,
    assets.get_asset: assets_sql.PROBE_ANSWERS,
    assets.asof_join: assets_sql.PROBED_VERSIONS,
    assets.audit_version_history: assets_sql.HISTORY_AUDIT,
    assets.asset_field_changes: assets_sql.FIELD_CHANGES,
    assets.listing_periods: assets_sql.LISTING_PERIODS,
    assets.universe_diff: assets_sql.UNIVERSE_DIFF,
    assets.daily_universe: assets_sql.DAILY_UNIVERSE,
    assets.attribute_profile: assets_sql.ATTRIBUTE_PROFILE,
    assets.symbol_lineage: assets_sql.SYMBOL_GROUPS,
    points.append_points: points_sql.APPENDED_POINTS,
    points.retract_points: points_sql.POINTS_AFTER_RETRACTION,
    points.compact_timeseries: points_sql.COMPACTED_POINTS,
    points.ignored_corrections: points_sql.IGNORED_CORRECTIONS,
    points.load_series: points_sql.NUMBERED_SERIES,
    points.timeseries_range: points_sql.POINTS_IN_RANGES,
    points.latest_points: points_sql.LATEST_POINTS,
    points.price_as_of: points_sql.PROBED_PRICES,
    points.points_with_asset_version: points_sql.LABELLED_POINTS,
    points.daily_bars: points_sql.DAILY_BARS,
    points.consolidated_prices: points_sql.CONSOLIDATED_PRICES,
    points.series_gaps: points_sql.SERIES_GAPS,
    points.suspect_ticks: points_sql.PRICE_SPIKES,
    points.orphan_series: points_sql.ORPHAN_SERIES,
    trends.trend: trends_sql.TRENDS,
    trends.refresh_trends: trends_sql.TRENDS_AFTER_APPEND,
    trends.range_trend: trends_sql.RANGE_TRENDS,
    trends.monthly_trend: trends_sql.MONTHLY_TRENDS,
    trends.rolling_trend: trends_sql.ROLLING_TRENDS,
    trends.trend_as_known: trends_sql.TRENDS_AS_OF_CUTOFF,
    trends.retraction_impact: trends_sql.RETRACTION_IMPACT,
    trends.compare_assets: trends_sql.PAIRED_TRENDS,
    trends.compare_assets_aligned: trends_sql.ALIGNED_COMPARISONS,
    trends.top_movers: trends_sql.TOP_MOVERS,
    trends.market_breadth: trends_sql.MARKET_BREADTH,
    trends.market_index: trends_sql.MARKET_INDEX,
    forecasts.forecast: forecasts_sql.FORECASTS,
    forecasts.forecast_recent: forecasts_sql.RECENT_FORECASTS,
    forecasts.forecast_backtest: forecasts_sql.BACKTEST,
    forecasts.forecast_without_outliers: forecasts_sql.ROBUST_FORECASTS,
    forecasts.asset_overview: forecasts_sql.OVERVIEW,
    exports.export_assets_json: exports_sql.EXPORTED_ASSETS,
    exports.export_timeseries_json: exports_sql.EXPORTED_POINTS,
    exports.export_listings: exports_sql.LISTINGS,
    streams.stream_ingest_run: streams_sql.INGESTION_EFFECTS,
    streams.stream_append_points: streams_sql.APPENDED_POINTS,
    streams.stream_asset_history: streams_sql.HISTORY_FROM_CHANGES,
    streams.stream_latest_quotes: streams_sql.LATEST_QUOTES,
    streams.stream_trend: streams_sql.TRENDS_WITH_COUNTS,
    streams.stream_daily_bars: streams_sql.FEED_BARS,
    streams.stream_points_with_version: streams_sql.LABELLED_FEED,
}


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, awkward_dir):
    """Run the selected checks concurrently, since a single check on small data leaves most cores idle."""
    datasets = {
        "sample": (sample_dir, {}),
        "awkward_as_if_large": (awkward_dir, LARGE_INPUT_CONF),
    }

    def check_query(query, dataset):
        data_dir, spark_conf = datasets[dataset]
        session = spark.newSession()
        for name, value in spark_conf.items():
            session.conf.set(name, value)
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["dataset"]): pool.submit(check_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward_as_if_large"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(checks, query, dataset):
    checks[query, dataset].result()
