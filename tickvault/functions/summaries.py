"""Mergeable summaries (partial aggregates) of points, used to compute trends.

Summaries of disjoint sets of points merge into the summary of their union, in any order. This
supports rolling trends (days merge into windows), range trends (blocks merge into ranges) and
incremental updates of the trend table (new points merge into existing results).
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from tickvault.functions.numbers import (
    PERCENT_DECIMALS,
    PRICE_DECIMALS,
    change_direction,
    finite_or_null,
    percent_change,
)
from tickvault.schemas import POINT_ORDER

MIN_TREND_POINTS = 2
TREND_COLUMNS = (
    "period_start",
    "period_end",
    "min_close",
    "max_close",
    "avg_close",
    "pct_change",
    "direction",
)

_MERGE_AGGREGATES = {
    "points": F.sum,
    "closes": F.sum,
    "total": F.sum,
    "low": F.min,
    "high": F.max,
    "first": F.min,
    "last": F.max,
}


def summarize(condition: Column | None = None) -> Column:
    """Aggregate points, optionally filtered by ``condition``, into a summary.

    Every point is counted and can be first or last; price statistics use only finite closes.
    """
    close = finite_or_null(col("close"))
    point = struct(*POINT_ORDER, close.alias("close"))
    if condition is not None:
        close = when(condition, close)
        point = when(condition, point)
    return struct(
        count(point).alias("points"),
        count(close).alias("closes"),
        F.sum(close).alias("total"),
        F.min(close).alias("low"),
        F.max(close).alias("high"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
    )


def merge_summaries(summary: Column, window: WindowSpec | None = None) -> Column:
    """Aggregate summaries into one, over a group or over a ``window``."""
    aggregates = {
        name: agg_fn(summary[name]) for name, agg_fn in _MERGE_AGGREGATES.items()
    }
    return struct(
        *[
            (agg.over(window) if window else agg).alias(name)
            for name, agg in aggregates.items()
        ]
    )


def has_trend(summary: Column) -> Column:
    """Check whether a summary has enough points to compute a trend."""
    return summary["points"] >= MIN_TREND_POINTS


def trend_figures(summary: Column, rounded: bool = True) -> dict[str, Column]:
    """Return ``point_count`` and the ``TREND_COLUMNS``. Direction is based on the unrounded change."""

    def maybe_round(value: Column, decimals: int) -> Column:
        return F.round(value, decimals) if rounded else value

    change = percent_change(summary["first"]["close"], summary["last"]["close"])
    return {
        "point_count": summary["points"],
        "period_start": summary["first"]["ts"],
        "period_end": summary["last"]["ts"],
        "min_close": maybe_round(summary["low"], PRICE_DECIMALS),
        "max_close": maybe_round(summary["high"], PRICE_DECIMALS),
        "avg_close": maybe_round(
            try_divide(summary["total"], summary["closes"]), PRICE_DECIMALS
        ),
        "pct_change": maybe_round(change, PERCENT_DECIMALS),
        "direction": change_direction(change),
    }
