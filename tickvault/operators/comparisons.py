"""Compare two assets from one provider, or one asset across providers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tickvault.functions.numbers import percent_change, stddev_or_null
from tickvault.functions.summaries import MIN_TREND_POINTS, TREND_COLUMNS
from tickvault.operators.series import get_daily_closes
from tickvault.operators.trends import compute_trends
from tickvault.scaling.keyed import join_lookup, prune_to_batch
from tickvault.schemas import SERIES_KEY

SIDES = ("a", "b")
_PAIR_KEYS = ("asset_id_a", "asset_id_b", "data_source_id")
_MIN_CORRELATION_DAYS = 3
_CORRELATION_DECIMALS = 6


def _filter_points_for_pairs(pairs: DataFrame, points: DataFrame) -> DataFrame:
    asset_id = explode(array("asset_id_a", "asset_id_b")).alias("asset_id")
    return prune_to_batch(points, pairs.select(asset_id, "data_source_id"), SERIES_KEY)


def join_pair_trends(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Add the trend structs ``a`` and ``b`` to each pair. A side without a trend is null.

    The two trends are computed independently, so they may cover different periods.
    """
    trends_df = compute_trends(_filter_points_for_pairs(pairs, points))
    joined_df = pairs
    for side in SIDES:
        side_trends_df = trends_df.select(
            col("asset_id").alias(f"asset_id_{side}"),
            "data_source_id",
            struct(*TREND_COLUMNS).alias(side),
        )
        joined_df = join_lookup(
            joined_df, side_trends_df, [f"asset_id_{side}", "data_source_id"]
        )
    return joined_df.select(*pairs.columns, *SIDES)


def compare_assets(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Flatten the structs from :func:`join_pair_trends` into columns prefixed with ``a_`` and ``b_``."""
    flat_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for side in SIDES
        for name in TREND_COLUMNS
    ]
    return join_pair_trends(pairs, points).select(*pairs.columns, *flat_columns)


def compare_aligned(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Compute each pair's percent changes and correlation over the dates common to both assets.

    Metrics use daily closes and are computed once per distinct pair, even if it is requested repeatedly.
    """
    closes_df = get_daily_closes(_filter_points_for_pairs(pairs, points))

    def get_side_closes(side: str) -> DataFrame:
        return closes_df.withColumnsRenamed(
            {"asset_id": f"asset_id_{side}", "close": side}
        )

    def compute_pct_change(side: str) -> Column:
        total_change = percent_change(
            min_by(side, "trade_date"), max_by(side, "trade_date")
        )
        return when(count("*") >= MIN_TREND_POINTS, total_change).alias(
            f"{side}_pct_change"
        )

    distinct_pairs_df = pairs.select(*_PAIR_KEYS).distinct()
    aligned_df = join_lookup(
        distinct_pairs_df,
        get_side_closes("a"),
        ["asset_id_a", "data_source_id"],
        "inner",
    )
    aligned_df = join_lookup(
        aligned_df,
        get_side_closes("b"),
        ["asset_id_b", "data_source_id", "trade_date"],
        "inner",
    )
    # `corr` raises when either series is constant, so compute the correlation with `try_divide`.
    pearson = try_divide(covar_pop(*SIDES), stddev_or_null("a") * stddev_or_null("b"))
    correlation = when(count("*") >= _MIN_CORRELATION_DAYS, pearson)
    metrics_df = aligned_df.groupBy(*_PAIR_KEYS).agg(
        count("*").alias("common_days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        *[compute_pct_change(side) for side in SIDES],
        F.round(correlation, _CORRELATION_DECIMALS).alias("correlation"),
    )
    result_df = join_lookup(pairs, metrics_df, _PAIR_KEYS).drop(*_PAIR_KEYS)
    return result_df.withColumn("common_days", zeroifnull("common_days"))


def compare_sources(points: DataFrame) -> DataFrame:
    """Measure the gap in an asset's daily close between each pair of providers.

    The gap is the absolute difference as a percentage of the mean magnitude of the two closes. Ticks
    are aggregated first, so each side of the join has one row per asset, date and provider.
    """
    closes_df = get_daily_closes(points)
    left_df, right_df = (
        closes_df.withColumnsRenamed(
            {"data_source_id": f"source_{side}", "close": side}
        )
        for side in SIDES
    )
    close_a, close_b = col("a"), col("b")
    gap_pct = coalesce(
        try_divide(200 * F.abs(close_a - close_b), F.abs(close_a) + F.abs(close_b)),
        lit(0.0),
    )
    return (
        left_df.join(right_df, ["asset_id", "trade_date"])
        .where(col("source_a") < col("source_b"))
        .groupBy("asset_id", "source_a", "source_b")
        .agg(
            count("*").alias("common_days"),
            avg(gap_pct).alias("mean_gap_pct"),
            F.max(gap_pct).alias("max_gap_pct"),
        )
    )
