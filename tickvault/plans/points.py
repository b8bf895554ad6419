"""Queries that write, read and validate price points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from tickvault.functions.times import Instant
from tickvault.jobs import points as jobs
from tickvault.jobs.answers import run_range_queries
from tickvault.jobs.reports import publish_daily_prices
from tickvault.operators import lookups, market, points, series, sketches
from tickvault.plans import BATCH_TIME
from tickvault.schemas import POINT_KEY, SERIES_KEY
from tickvault.sources.dataset import read_table, read_tables, create_scratch_warehouse
from tickvault.sources.tables import ASSETS, TIMESERIES

_NUMBERED_POINT = (
    "point_id",
    *SERIES_KEY,
    "pos",
    "ts",
    "close",
    "volume",
    "ingested_at",
)


def append_points(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Append new points, deduplicated by key (first write wins), and return the appended rows."""
    warehouse = create_scratch_warehouse(spark, data_dir, TIMESERIES)
    appended = jobs.append_points(
        warehouse, read_table(spark, data_dir, "new_points"), batch_time
    )
    return appended.select(
        *POINT_KEY, "close", "volume", "high", "low", "ingested_at", "is_deleted"
    )


def retract_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soft-delete retracted points and return the updated table with newly retracted rows flagged."""
    warehouse = create_scratch_warehouse(spark, data_dir, TIMESERIES)
    deleted = jobs.retract_points(warehouse, read_table(spark, data_dir, "retractions"))
    flagged = warehouse.read(TIMESERIES).join(
        deleted.select("point_id", lit(True).alias("hit")), "point_id", "left"
    )
    return flagged.select(
        "point_id",
        *POINT_KEY,
        "close",
        "is_deleted",
        isnotnull("hit").alias("newly_retracted")
    )


def compact_timeseries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the timeseries table without duplicates, keeping the first write for each key."""
    return jobs.compact_points(create_scratch_warehouse(spark, data_dir, TIMESERIES))


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List incoming points that an append would drop as duplicates even though their values differ."""
    return points.ignored_corrections(
        *read_tables(spark, data_dir, "new_points", "timeseries")
    )


def load_series(
    spark: SparkSession,
    data_dir: str,
    asset_id: str | None = None,
    data_source_id: str | None = None,
) -> DataFrame:
    """Load the full history of one or all series, with points numbered in chronological order."""
    filtered_points = series.filter_series(
        read_table(spark, data_dir, "timeseries"), asset_id, data_source_id
    )
    return series.load_series(filtered_points).select(*_NUMBERED_POINT)


def timeseries_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the points within each requested time range, numbered in chronological order."""
    warehouse = create_scratch_warehouse(spark, data_dir, TIMESERIES)
    results = run_range_queries(
        warehouse, read_table(spark, data_dir, "series_requests")
    )
    return results.select("request_id", *_NUMBERED_POINT)


def latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price of each series and its lag in days behind the provider's latest point."""
    latest = series.latest_points(read_table(spark, data_dir, "timeseries"))
    return latest.select(
        *SERIES_KEY, "point_id", "ts", "close", "volume", "ingested_at", "days_behind"
    )


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price from each provider as of each probe's timestamp."""
    return series.get_prices_as_of(
        *read_tables(spark, data_dir, "probes", "timeseries")
    )


def points_with_asset_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unretracted point to the asset version valid at its timestamp."""
    timeseries, assets = read_tables(spark, data_dir, "timeseries", "assets")
    return lookups.label_points(
        series.filter_visible(timeseries).select("point_id", *POINT_KEY, "close"),
        assets,
    )


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily and intraday points into one bar per series and day."""
    return series.aggregate_daily_bars(read_table(spark, data_dir, "timeseries")).drop(
        "first_ts"
    )


def consolidated_prices(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-01-01",
    last_date: str = "2024-06-30",
) -> DataFrame:
    """Write and return one daily price per active asset, consolidated across providers and forward-filled."""
    return publish_daily_prices(
        create_scratch_warehouse(spark, data_dir, TIMESERIES, ASSETS),
        first_date,
        last_date,
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges within each series for backfill planning."""
    return series.find_gaps(read_table(spark, data_dir, "timeseries"))


def suspect_ticks(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Find retraction candidates: isolated price spikes whose previous and next closes are similar."""
    return series.detect_spikes(read_table(spark, data_dir, "timeseries"), factor)


def orphan_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series with no active asset or no registered provider; writes don't enforce referential integrity."""
    return market.orphan_series(
        *read_tables(spark, data_dir, "assets", "timeseries", "datasources")
    )


def approx_close_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' median close and quantile range, which are robust to outliers."""
    return sketches.estimate_close_quantiles(read_table(spark, data_dir, "timeseries"))
