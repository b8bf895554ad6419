"""Jobs that maintain the trend and forecast tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from tickvault.functions.summaries import MIN_TREND_POINTS, has_trend, trend_figures
from tickvault.functions.times import Instant
from tickvault.jobs.ingestion import ingest_charts
from tickvault.jobs.points import changes_between
from tickvault.operators import consolidation, forecasts, models, trends
from tickvault.operators.series import filter_series
from tickvault.scaling.keyed import semi_join_batch
from tickvault.scaling.scratch import materialize
from tickvault.schemas import SERIES_KEY
from tickvault.sources.tables import (
    ASSETS,
    DAILY_PRICES,
    DIRECTION_ERRORS,
    DIRECTION_FORECASTS,
    FORECASTS,
    SERIES_REPORT,
    TIMESERIES,
    TRENDS,
    Table,
)
from tickvault.sources.warehouse import Snapshot, Transaction, Warehouse

log = logging.getLogger(__name__)

# The commit of the point table that the trend table was computed from.
_POINTS_COMMIT_KEY = "points_commit"


def as_trend_rows(summaries: DataFrame) -> DataFrame:
    """Add the trend metric columns, keeping ``summary`` for incremental updates."""
    return summaries.withColumns(trend_figures(col("summary")))


def read_trends(snapshot: Snapshot, table: Table = TRENDS) -> DataFrame:
    """Read a trend table, excluding series with too few points to have a trend."""
    return snapshot.read(table).where(has_trend(col("summary"))).drop("summary")


def _overwrite_report(
    tx: Transaction, table: Table, new_rows: DataFrame, *series: str | None
) -> None:
    """Overwrite a whole report, or only the rows for the asset or provider in ``series``."""
    if tx.has(table) and series != (None, None):
        tx.swap(table, filter_series(tx.read(table), *series), new_rows)
    else:
        tx.overwrite(table, new_rows)


def publish_trends(
    warehouse: Warehouse, asset_id: str | None = None, data_source_id: str | None = None
) -> DataFrame:
    """Recompute, write and return the trends for all series, or for one asset or provider."""
    series = (asset_id, data_source_id)
    with warehouse.transaction() as tx:
        summaries = trends.summarize_series(filter_series(tx.read(TIMESERIES), *series))
        _overwrite_report(tx, TRENDS, as_trend_rows(summaries), *series)
        # After a partial refresh, the trends no longer correspond to a single commit of the point table.
        tx.record(
            TRENDS, _POINTS_COMMIT_KEY, tx.number if series == (None, None) else None
        )
    return filter_series(read_trends(warehouse.snapshot()), *series)


def _apply_point_changes(
    tx: Transaction, loaded: DataFrame, retracted: DataFrame
) -> None:
    if not loaded.isEmpty():
        stored = semi_join_batch(tx.read(TRENDS), loaded, SERIES_KEY).select(
            *SERIES_KEY, "summary"
        )
        merged = trends.combine_summaries(
            stored.unionByName(trends.summarize_series(loaded))
        )
        tx.upsert(TRENDS, materialize(as_trend_rows(merged)))
        tx.record(TRENDS, _POINTS_COMMIT_KEY, tx.number)
    if not retracted.isEmpty():
        stale_keys = materialize(retracted.select(*SERIES_KEY).distinct())
        tx.swap(
            TRENDS,
            stale_keys,
            as_trend_rows(
                trends.summarize_series(
                    semi_join_batch(tx.read(TIMESERIES), stale_keys, SERIES_KEY)
                )
            ),
        )
        tx.record(TRENDS, _POINTS_COMMIT_KEY, tx.number)


def refresh_trends(warehouse: Warehouse) -> DataFrame:
    """Incrementally refresh the trend table from the point table, and return it.

    Summaries of the points loaded since the last refresh are merged into the stored summaries, which
    is exact even for backfills. Aggregates such as the minimum are not invertible, so series with
    retractions are recomputed. The whole table is recomputed only after a compaction.
    """
    with warehouse.transaction() as tx:
        base_commit = tx.note(TRENDS, _POINTS_COMMIT_KEY)
        changes = (
            None
            if base_commit is None
            else changes_between(warehouse.snapshot(base_commit), tx)
        )
        if changes:
            _apply_point_changes(tx, *changes)
    return read_trends(warehouse.snapshot()) if changes else publish_trends(warehouse)


def publish_forecasts(
    warehouse: Warehouse, asset_id: str | None = None, data_source_id: str | None = None
) -> DataFrame:
    """Recompute, write and return the forecasts for all series, or for one asset or provider."""
    series = (asset_id, data_source_id)
    with warehouse.transaction() as tx:
        _overwrite_report(
            tx,
            FORECASTS,
            forecasts.forecast_next_close(filter_series(tx.read(TIMESERIES), *series)),
            *series
        )
    return filter_series(warehouse.read(FORECASTS), *series)


def publish_daily_prices(
    warehouse: Warehouse, first_date: str, last_date: str
) -> DataFrame:
    """Write and return one price, consolidated across providers, per active instrument and date in the range."""
    with warehouse.transaction() as tx:
        prices = consolidation.consolidated_prices(
            tx.read(TIMESERIES), tx.read(ASSETS), first_date, last_date
        )
        return tx.overwrite(DAILY_PRICES, prices)


def publish_directions(warehouse: Warehouse, split: Instant) -> DataFrame:
    """Train on days before ``split``, then write and return the probability of a price rise from ``split`` on.

    Holdout error metrics for the model and the base-rate baseline go to the ``direction_errors`` table.
    """
    with warehouse.transaction() as tx:
        predictions, base_rate = models.predict_direction(tx.read(TIMESERIES), split)
        written = tx.overwrite(DIRECTION_FORECASTS, predictions)
        metrics = tx.overwrite(
            DIRECTION_ERRORS, models.direction_errors(written, base_rate)
        )
    log.info("direction model on held-out days: %s", metrics.first().asDict())
    return written


def ingest_and_report(
    warehouse: Warehouse, payloads: DataFrame, batch_time: Instant
) -> DataFrame:
    """Append the chart points, then write and return the price change and forecast for each series."""
    first_new_id = (
        ingest_charts(warehouse, payloads, batch_time).agg(F.min("point_id")).first()[0]
    )
    points_added = count_if(col("point_id") >= lit(first_new_id)).alias("points_added")
    with warehouse.transaction() as tx:
        report = forecasts.compute_change_and_forecast(
            tx.read(TIMESERIES), points_added
        ).drop("last_close")
        return tx.overwrite(
            SERIES_REPORT, report.where(col("point_count") >= MIN_TREND_POINTS)
        )
