"""Queries that summarize and compare price trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from tickvault.functions.summaries import TREND_COLUMNS
from tickvault.functions.times import Instant
from tickvault.jobs import reports
from tickvault.jobs.points import append_points
from tickvault.operators import comparisons, consolidation, market, ranges, trends
from tickvault.plans import BATCH_TIME
from tickvault.schemas import SERIES_KEY
from tickvault.sources.dataset import read_table, read_tables, create_scratch_warehouse
from tickvault.sources.tables import TIMESERIES


def trend(
    spark: SparkSession,
    data_dir: str,
    asset_id: str | None = None,
    data_source_id: str | None = None,
) -> DataFrame:
    """Write and return trend metrics (period, range, mean and change) for one series or all series."""
    warehouse = create_scratch_warehouse(spark, data_dir, TIMESERIES)
    published = reports.publish_trends(warehouse, asset_id, data_source_id)
    return published.select(*SERIES_KEY, *TREND_COLUMNS)


def refresh_trends(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Build the trend table, append the new points, and refresh only the affected series."""
    warehouse = create_scratch_warehouse(spark, data_dir, TIMESERIES)
    reports.refresh_trends(warehouse)
    appended = append_points(
        warehouse, read_table(spark, data_dir, "new_points"), batch_time
    )
    appended_counts = appended.groupBy(*SERIES_KEY).count()
    refreshed = reports.refresh_trends(warehouse).join(
        appended_counts, list(SERIES_KEY), "left"
    )
    return refreshed.select(
        *SERIES_KEY, zeroifnull("count").alias("points_added"), *TREND_COLUMNS
    )


def range_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trend within the date range of each request."""
    return ranges.compute_range_trends(
        *read_tables(spark, data_dir, "series_requests", "timeseries")
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the trend of every series for each calendar month."""
    return trends.compute_monthly_trends(read_table(spark, data_dir, "timeseries"))


def rolling_trend(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute the trailing-window trend of every series for each day on which it has a point."""
    rolling_trends = trends.compute_rolling_trends(
        read_table(spark, data_dir, "timeseries"), days
    )
    return rolling_trends.drop("period_start", "period_end")


def trend_as_known(
    spark: SparkSession, data_dir: str, cutoff: Instant = "2024-05-01"
) -> DataFrame:
    """Compute trends from the points ingested as of ``cutoff``, and count late-arriving points."""
    as_of_trends = trends.compute_trends_as_of(
        read_table(spark, data_dir, "timeseries"), cutoff
    )
    metric_columns = ("period_end", "avg_close", "pct_change", "direction")
    return as_of_trends.select(
        *SERIES_KEY, "point_count", "late_points", *metric_columns
    )


def retraction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how the pending retractions would change the trend of each affected series."""
    return trends.retraction_impact(
        *read_tables(spark, data_dir, "timeseries", "retractions")
    )


def compare_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trends of the two assets in each pair."""
    return comparisons.compare_assets(
        *read_tables(spark, data_dir, "pairs", "timeseries")
    )


def compare_assets_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two assets in each pair over their common trade dates."""
    return comparisons.compare_aligned(
        *read_tables(spark, data_dir, "pairs", "timeseries")
    )


def top_movers(
    spark: SparkSession,
    data_dir: str,
    start: Instant = "2024-06-01",
    end: Instant = "2024-07-01",
    places: int = 10,
) -> DataFrame:
    """Rank each provider's top gainers and losers among active assets over a period."""
    assets, points = read_tables(spark, data_dir, "assets", "timeseries")
    return market.top_movers(assets, points, start, end, places)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rising, falling and flat series by class and region, with the median change."""
    return market.compute_market_breadth(
        *read_tables(spark, data_dir, "assets", "timeseries")
    )


def market_index(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-01-02",
    last_date: str = "2024-06-30",
) -> DataFrame:
    """Compute a daily price index per instrument class, weighted by point-in-time market cap."""
    return consolidation.market_index(
        *read_tables(spark, data_dir, "timeseries", "assets"), first_date, last_date
    )
