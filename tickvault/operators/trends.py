"""Trends of price series: period, range, mean, percent change and direction.

Trends need only aggregates, not a sort, so hot keys are partially aggregated before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tickvault.functions.summaries import (
    has_trend,
    merge_summaries,
    summarize,
    trend_figures,
)
from tickvault.functions.times import Instant, timestamp_literal, utc_date, utc_month
from tickvault.operators.points import mark_retractions
from tickvault.operators.series import daily_series_window, filter_visible
from tickvault.scaling.keyed import prune_to_batch
from tickvault.schemas import SERIES_KEY


def summarize_series(points: DataFrame) -> DataFrame:
    """Return the ``summary`` of each series, regardless of length. Supports streaming DataFrames."""
    return filter_visible(points).groupBy(*SERIES_KEY).agg(summarize().alias("summary"))


def combine_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the partial summaries of each series, which must cover disjoint sets of points."""
    return summaries.groupBy(*SERIES_KEY).agg(
        merge_summaries(col("summary")).alias("summary")
    )


def summaries_to_trends(summaries: DataFrame, rounded: bool = True) -> DataFrame:
    """Replace ``summary`` with point count and trend columns, dropping rows with too few points."""
    summary = col("summary")
    eligible_summaries = summaries.where(has_trend(summary))
    return eligible_summaries.withColumns(trend_figures(summary, rounded)).drop(
        "summary"
    )


def compute_trends(points: DataFrame) -> DataFrame:
    """Return the trend of each series over its full history."""
    return summaries_to_trends(summarize_series(points))


def compute_monthly_trends(points: DataFrame) -> DataFrame:
    """Return the trend of each series within each UTC calendar month."""
    by_month = filter_visible(points).groupBy(
        *SERIES_KEY, utc_month(col("ts")).alias("month_start")
    )
    return summaries_to_trends(by_month.agg(summarize().alias("summary")))


def compute_rolling_trends(points: DataFrame, days: int = 30) -> DataFrame:
    """Return the unrounded trend over the trailing ``days`` days, for each date that has a point.

    The window slides over daily summaries, so its cost doesn't depend on the ticks per day.
    """
    by_date = filter_visible(points).groupBy(
        *SERIES_KEY, utc_date(col("ts")).alias("trade_date")
    )
    rolling_summary = merge_summaries(
        col("summary"), daily_series_window().rangeBetween(1 - days, 0)
    )
    daily_summaries = by_date.agg(summarize().alias("summary"))
    return summaries_to_trends(
        daily_summaries.withColumn("summary", rolling_summary), rounded=False
    )


def compute_trends_as_of(points: DataFrame, cutoff: Instant) -> DataFrame:
    """Compute trends from the points ingested at or before ``cutoff``.

    ``late_points`` counts points with an event time up to the cutoff that were ingested after it.
    """
    is_ingested = col("ingested_at") <= timestamp_literal(cutoff)
    relevant_points = filter_visible(points).where(
        is_ingested | (col("ts") <= timestamp_literal(cutoff))
    )
    summaries = relevant_points.groupBy(*SERIES_KEY).agg(
        count_if(~is_ingested).alias("late_points"),
        summarize(is_ingested).alias("summary"),
    )
    return summaries_to_trends(summaries)


def retraction_impact(points: DataFrame, retractions: DataFrame) -> DataFrame:
    """Return the trend of each affected series before and after applying ``retractions``."""
    flagged_points = mark_retractions(
        prune_to_batch(filter_visible(points), retractions, SERIES_KEY), retractions
    )
    summaries = flagged_points.groupBy(*SERIES_KEY).agg(
        summarize().alias("before"), summarize(~col("newly_retracted")).alias("after")
    )
    summary_columns = {side: col(side) for side in ("before", "after")}
    return summaries.where(col("after.points") < col("before.points")).select(
        *SERIES_KEY,
        *[
            summary["points"].alias(f"points_{side}")
            for side, summary in summary_columns.items()
        ],
        *[
            when(has_trend(summary), trend_figures(summary)[name]).alias(
                f"{name}_{side}"
            )
            for name in ("avg_close", "pct_change", "direction")
            for side, summary in summary_columns.items()
        ],
    )
