"""Queries that replay a full table through a stream, with restarts, and return the final state."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tickvault.functions.summaries import TREND_COLUMNS
from tickvault.functions.times import Instant
from tickvault.jobs.reports import read_trends
from tickvault.operators.versioning import LATE
from tickvault.plans import BATCH_TIME
from tickvault.plans.changes import history_outline
from tickvault.scaling.keyed import union_by_name
from tickvault.schemas import POINT_KEY, SERIES_KEY
from tickvault.sources import tables
from tickvault.sources.dataset import (
    read_table,
    create_scratch_landing,
    create_scratch_warehouse,
)
from tickvault.sources.warehouse import Snapshot
from tickvault.streaming import loads, views
from tickvault.streaming.runner import Route, replay_archive


def _run_stream_replay(
    spark: SparkSession,
    data_dir: str,
    feed: str,
    follow: Callable[[Route], StreamingQuery],
    *stored: tables.Table,
    arrival: str = "seq",
) -> tuple[Snapshot, Snapshot]:
    """Replay ``feed`` into a warehouse seeded with the ``stored`` tables and return before and after snapshots."""
    config = Route(
        create_scratch_landing(spark, data_dir),
        create_scratch_warehouse(spark, data_dir, *stored),
    )
    before = config.warehouse.snapshot()
    replay_archive(read_table(spark, data_dir, feed), feed, config, follow, arrival)
    return before, config.warehouse.snapshot()


def stream_append_points(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Append the point feed, deduplicating by key, and return the appended points."""
    follow = partial(loads.follow_points, batch_time=batch_time)
    before, after = _run_stream_replay(
        spark, data_dir, "new_points", follow, tables.TIMESERIES
    )
    return after.appended_since(before, tables.TIMESERIES).select(
        *POINT_KEY, col("feed_seq").alias("seq"), "close", "volume", "high", "low"
    )


def stream_ingest_run(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Ingest payloads as they arrive and count the new versions, late records and new points per asset."""
    follow = partial(loads.follow_payloads, batch_time=batch_time)
    before, after = _run_stream_replay(
        spark, data_dir, "payloads", follow, tables.ASSETS, tables.TIMESERIES
    )
    late_records = after.read(tables.REJECTED_PAYLOADS).where(col("reason") == LATE)
    deltas = union_by_name(
        before.read(tables.ASSETS).select("asset_id", lit(-1).alias("versions")),
        after.read(tables.ASSETS).select("asset_id", lit(1).alias("versions")),
        late_records.select("asset_id", "reason"),
        after.appended_since(before, tables.TIMESERIES).select("asset_id", "ts"),
    )
    counts_by_asset = deltas.groupBy("asset_id").agg(
        zeroifnull(F.sum("versions")).alias("versions_added"),
        count("reason").alias("late_records"),
        count("ts").alias("points_added"),
        F.max("ts").alias("last_added_ts"),
    )
    return counts_by_asset.where(
        greatest("versions_added", "late_records", "points_added") > 0
    )


def stream_asset_history(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Build a version history from the change feed, including late-arriving changes."""
    follow = partial(loads.follow_asset_changes, batch_time=batch_time)
    _, after = _run_stream_replay(spark, data_dir, "asset_changes", follow)
    return history_outline(after.read(tables.LIVE_ASSETS))


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest quote for each asset and provider."""
    _, after = _run_stream_replay(spark, data_dir, "payloads", views.follow_quotes)
    metric_columns = ("current_price", "market_cap", "circulating_supply")
    return after.read(tables.LIVE_QUOTES).select(
        *SERIES_KEY, "sightings", "fetched_at", "symbol", *metric_columns
    )


def stream_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the trend of each series as its points are ingested."""
    _, after = _run_stream_replay(
        spark, data_dir, "timeseries", views.follow_trends, arrival="point_id"
    )
    return read_trends(after, tables.LIVE_TRENDS).select(
        *SERIES_KEY, "point_count", *TREND_COLUMNS
    )


def stream_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily bars from the point feed, ignoring duplicates and incorporating late-arriving points."""
    _, after = _run_stream_replay(
        spark, data_dir, "new_points", views.follow_daily_bars
    )
    return after.read(tables.LIVE_BARS).drop("first_ts", "last_ts")


def stream_points_with_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label incoming points with their asset's version, and flag unregistered providers."""
    lookup_tables = (tables.ASSETS, tables.DATASOURCES)
    _, after = _run_stream_replay(
        spark, data_dir, "new_points", views.follow_labelled_points, *lookup_tables
    )
    label_columns = ("asset_state", "version_seq", "symbol", "source_registered")
    return after.read(tables.LABELLED_POINTS).select(
        "seq", *POINT_KEY, "close", *label_columns
    )
