"""Queries for price forecasting and model training."""

from pyspark.sql import DataFrame, SparkSession

from tickvault.functions.times import Instant
from tickvault.jobs.reports import publish_directions, publish_forecasts
from tickvault.operators import forecasts, market, models, outliers
from tickvault.sources.dataset import read_table, read_tables, create_scratch_warehouse
from tickvault.sources.tables import TIMESERIES


def forecast(
    spark: SparkSession,
    data_dir: str,
    asset_id: str | None = None,
    data_source_id: str | None = None,
) -> DataFrame:
    """Write and return a linear regression forecast of the next close for one or all series."""
    return publish_forecasts(
        create_scratch_warehouse(spark, data_dir, TIMESERIES), asset_id, data_source_id
    )


def forecast_recent(
    spark: SparkSession, data_dir: str, days: int = 30, steps: int = 7
) -> DataFrame:
    """Forecast the next `steps` closes of each series from a lookback window of `days` days."""
    return forecasts.forecast_from_recent_closes(
        read_table(spark, data_dir, "timeseries"), days, steps
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear regression forecast against a naive previous-close baseline."""
    return forecasts.backtest(read_table(spark, data_dir, "timeseries"))


def forecast_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next close after removing outliers that distort the regression fit."""
    return outliers.compute_robust_forecasts(read_table(spark, data_dir, "timeseries"))


def asset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """List active assets with the provider, percent change and forecast for each of their series."""
    return market.build_market_overview(
        *read_tables(spark, data_dir, "assets", "timeseries", "datasources")
    )


def next_direction_model(
    spark: SparkSession, data_dir: str, split: Instant = "2024-06-01"
) -> DataFrame:
    """Model the probability of a higher next close, score the holdout period and report the error."""
    return publish_directions(
        create_scratch_warehouse(spark, data_dir, TIMESERIES), split
    )


def series_clusters(spark: SparkSession, data_dir: str, clusters: int = 5) -> DataFrame:
    """Cluster all series by drift and volatility."""
    return models.cluster_series(read_table(spark, data_dir, "timeseries"), clusters)
