"""Test trends, forecasts and range queries against hand-computed results."""

import math

import pytest

from tests.helpers import day, create_df, settings, values
from tickvault import schemas
from tickvault.operators import comparisons, forecasts, outliers, ranges, series, trends

CLOSES = {
    "falling": [50, 40],
    "flat": [7, 9, 7],
    "zero": [0, 5],
    "negative": [-10, -5],
    "tiny": [1000000, 1000000.1],
    "hole": [math.nan, 2, 3, 4, 5],
    "one": [3],
}


def create_points_df(spark, closes, extra_rows=()):
    rows = [
        (asset, day(i + 1), False, close)
        for asset in closes
        for i, close in enumerate(closes[asset])
    ]
    indexed_rows = enumerate([*rows, *extra_rows])
    point_rows = [
        (i, asset, "feed", ts, day(99), is_deleted, close)
        for i, (asset, ts, is_deleted, close) in indexed_rows
    ]
    return create_df(spark, schemas.TIMESERIES, point_rows)


@pytest.fixture(scope="module")
def points(spark):
    closes = {8: 130, 1: 100, 2: 110, 3: 105, 4: 120}
    rising_rows = [
        ("rising", day(day_number), False, close)
        for day_number, close in closes.items()
    ]
    return create_points_df(
        spark, CLOSES, [*rising_rows, ("rising", day(5), True, 999)]
    )


def test_trends(points):
    columns = (
        "asset_id",
        "min_close",
        "max_close",
        "avg_close",
        "pct_change",
        "direction",
    )
    assert values(trends.compute_trends(points), *columns) == [
        ("falling", 40, 50, 45, -20, "down"),
        ("flat", 7, 9, 7.666667, 0, "flat"),
        ("hole", 2, 5, 3.5, None, "flat"),
        ("negative", -10, -5, -7.5, -50, "down"),
        ("rising", 100, 130, 113, 30, "up"),
        ("tiny", 1000000, 1000000.1, 1000000.05, 0, "up"),
        ("zero", 0, 5, 2.5, None, "flat"),
    ]


def test_forecast_ignores_time_gaps_and_is_null_for_missing_close(points):
    columns = ("asset_id", "points_used", "last_close", "predicted_next_close")
    actual = values(forecasts.forecast_next_close(points), *columns)
    assert actual == [("hole", 5, 5, None), ("rising", 5, 130, 134)]


def test_comparison_allows_missing_series_on_either_side(spark, points):
    pairs = [
        (1, "rising", "falling", "feed"),
        (2, "rising", "one", "feed"),
        (3, "x", "y", "feed"),
    ]
    comparison_df = comparisons.compare_assets(
        create_df(spark, schemas.PAIRS, pairs), points
    )
    actual = values(comparison_df, "pair_id", "a_pct_change", "b_direction")
    assert actual == [(1, 30, "down"), (2, 30, None), (3, None, None)]


def test_correlation_with_constant_series_is_null_regardless_of_partitioning(spark):
    constant_closes = {f"peg{tenths}": [tenths / 10] * 45 for tenths in range(1, 10)}
    points_df = create_points_df(spark, constant_closes | {"line": range(45)})
    pairs_df = create_df(
        spark,
        schemas.PAIRS,
        [(i, "line", b, "feed") for i, b in enumerate([*constant_closes, "line"])],
    )
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        assert values(
            comparisons.compare_aligned(pairs_df, points_df), "correlation"
        ) == [None] * 9 + [1]


def test_detects_spikes_but_not_level_shifts(spark):
    points_df = create_points_df(
        spark,
        {"spikes": [10, 100, 11, 1.1, 12], "jump": [10, 10, 100, 100], "end": [1, 99]},
    )
    assert values(series.detect_spikes(points_df), "asset_id", "close") == [
        ("spikes", 1.1),
        ("spikes", 100),
    ]


def test_range_bounds_are_inclusive_timestamps(spark, points):
    bounds = [
        ("2024-01-02", "2024-01-04"),
        ("2024-01-04T01:00:00+01:00", ""),
        ("2024-01-05", "2024-01-07"),
    ]
    bounds += [("2024-01-04", "2024-01-02"), (None, "soon")]
    request_rows = [
        (i, "rising", "feed", *endpoints) for i, endpoints in enumerate(bounds)
    ]
    requests_df = create_df(spark, schemas.SERIES_REQUESTS, request_rows)
    actual = values(
        ranges.get_points_in_ranges(requests_df, points), "request_id", "pos", "close"
    )
    assert actual == [(0, 0, 110), (0, 1, 105), (0, 2, 120), (1, 0, 120), (1, 1, 130)]


def test_backtest_has_zero_error_on_linear_series(spark):
    points_df = create_points_df(
        spark,
        {"constant": [1e9 + 0.1] * 9, "line": range(10, 37, 3), "short": range(5)},
    )
    actual = values(
        forecasts.backtest(points_df),
        "asset_id",
        "forecast_count",
        "mae",
        "rmse",
        "naive_mae",
    )
    assert actual == [("constant", 4, 0, 0, 0), ("line", 4, 0, 0, 3)]


def test_large_outlier_masks_smaller_outliers_until_removed(spark, at_both_sizes):
    closes_with_outliers = [
        0.1 * i + {20: 1e6, 50: 1e3, 70: 1}.get(i, 0) for i in range(100)
    ]
    points_df = create_points_df(
        spark, {"spoiled": closes_with_outliers, "clean": [0.1 * i for i in range(15)]}
    )
    columns = ("asset_id", "rounds", "points_dropped", "predicted_next_close")
    actual = values(outliers.compute_robust_forecasts(points_df, passes=4), *columns)
    assert actual == [("clean", 0, 0, 1.5), ("spoiled", 3, 3, 10)]
    assert values(
        outliers.compute_robust_forecasts(points_df, passes=1), "points_dropped"
    ) == [0, 1]
