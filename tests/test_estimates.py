"""Test that approximate aggregates stay within their error bounds and models generalise to unseen data."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, sin, when

from tests.helpers import day, create_df, collect_dicts, values
from tickvault import schemas
from tickvault.functions.times import timestamp_literal
from tickvault.jobs.reports import publish_directions
from tickvault.operators import models
from tickvault.plans import forecasts, providers
from tickvault.plans.points import approx_close_quantiles
from tickvault.sources.dataset import bootstrap_tables, read_table
from tickvault.sources.tables import DIRECTION_ERRORS, TIMESERIES

SPLIT_DATE = date(2024, 6, 1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def points(spark, data_dir):
    return sorted(
        collect_dicts(read_table(spark, data_dir, "timeseries")),
        key=lambda p: (p["ts"], p["point_id"]),
    )


def series_of(row):
    return row["asset_id"], row["data_source_id"]


def filter_priced_points(points):
    return [
        p
        for p in points
        if not p["is_deleted"] and p["close"] is not None and math.isfinite(p["close"])
    ]


def daily_closes(points):
    closes = defaultdict(dict)
    for point in filter_priced_points(points):
        if point["close"] > 0:
            closes[series_of(point)][point["ts"].date()] = point["close"]
    return closes


def assert_near_rank(estimate, samples, quantile, relative_error):
    sorted_samples = sorted(samples)
    ranks = range(
        bisect_left(sorted_samples, estimate) + 1,
        bisect_right(sorted_samples, estimate) + 1,
    )
    assert any(
        abs(rank - quantile * len(samples)) <= relative_error * len(samples) + 1
        for rank in ranks
    )


def test_close_quantiles(spark, data_dir, points):
    groups = defaultdict(list)
    for point in filter_priced_points(points):
        groups[series_of(point)].append(point["close"])
    actual = collect_dicts(approx_close_quantiles(spark, data_dir))
    assert {series_of(row): row["point_count"] for row in actual} == {
        key: len(groups[key]) for key in groups
    }
    for row in actual:
        for percentile in (5, 50, 95):
            assert_near_rank(
                row[f"p{percentile:02d}_close"],
                groups[series_of(row)],
                percentile / 100,
                0.01,
            )


def test_ingestion_lag(spark, data_dir, points):
    groups = defaultdict(list)
    for p in points:
        month = p["ingested_at"].date().replace(day=1)
        groups[p["data_source_id"], month].append(
            (p["ingested_at"] - p["ts"]).total_seconds()
        )
    for row in collect_dicts(providers.approx_ingestion_lag(spark, data_dir)):
        lags = groups.pop((row["data_source_id"], row["month_start"]))
        assert (row["point_count"], row["max_lag_seconds"]) == (len(lags), max(lags))
        for percentile in (50, 95, 99):
            assert_near_rank(
                row[f"p{percentile}_lag_seconds"], lags, percentile / 100, 0.002
            )
    assert not groups


def test_source_coverage(spark, data_dir, points):
    groups = defaultdict(list)
    for point in points:
        source = point["data_source_id"]
        month = point["ts"].date().replace(day=1)
        levels = [
            ("source_month", source, month),
            ("source", source, None),
            ("month", None, month),
        ]
        for key in [] if point["is_deleted"] else [*levels, ("total", None, None)]:
            groups[key].append(point["asset_id"])
    for row in collect_dicts(providers.approx_source_coverage(spark, data_dir)):
        assets = groups.pop(
            (row["group_level"], row["data_source_id"], row["month_start"])
        )
        assert row["point_count"] == len(assets)
        assert row["approx_assets"] == pytest.approx(len(set(assets)), rel=0.05, abs=2)
    assert not groups


def test_direction_model_scores_exactly_the_holdout_days(spark, data_dir, points):
    expected = [
        (*series_key, trade_date, closes[next_date] > closes[trade_date])
        for series_key, closes in daily_closes(points).items()
        for trade_date, next_date in pairwise(sorted(closes)[1:])
        if trade_date >= SPLIT_DATE
    ]
    predictions_df = forecasts.next_direction_model(spark, data_dir)
    actual = values(
        predictions_df, *schemas.SERIES_KEY, "trade_date", "went_up", "p_up"
    )
    assert [row[:4] for row in actual] == sorted(expected)
    assert all(0 <= row[4] <= 1 for row in actual)


def test_direction_model_beats_baseline_without_lookahead_bias(warehouse, sample_dir):
    published_df = publish_directions(
        bootstrap_tables(warehouse, sample_dir, TIMESERIES), "2024-06-01"
    )
    errors = warehouse.read(DIRECTION_ERRORS).first()
    assert errors.model_error < errors.baseline_error

    noise = when(
        col("ts") >= timestamp_literal("2024-06-11"), 1.5 + sin("point_id")
    ).otherwise(1)
    perturbed_df = warehouse.read(TIMESERIES).withColumn("close", col("close") * noise)
    original_predictions, perturbed_predictions = (
        values(
            df.where("trade_date <= '2024-06-10'"),
            *schemas.SERIES_KEY,
            "trade_date",
            "p_up",
        )
        for df in (
            published_df,
            models.predict_direction(perturbed_df, "2024-06-01")[0],
        )
    )
    assert [row[3] for row in original_predictions] == pytest.approx(
        [row[3] for row in perturbed_predictions]
    )


def test_models_handle_empty_or_constant_training_data(spark):
    rows = [(i, "a", "feed", day(i), day(i), False, 5.0) for i in range(1, 9)]
    constant_df = create_df(spark, schemas.TIMESERIES, rows)
    assert values(models.predict_direction(constant_df, day(1))[0], "p_up") == [0.5] * 6
    assert values(models.predict_direction(constant_df, day(6))[0], "p_up") == [0.0] * 2
    assert values(
        models.cluster_series(constant_df), "return_count", "drift", "cluster_id"
    ) == [(7, 0, 0)]


def test_series_are_assigned_to_nearest_centroid(spark, data_dir, points):
    returns = {
        key: np.diff(np.log(list(closes.values())))
        for key, closes in daily_closes(points).items()
    }
    actual = collect_dicts(forecasts.series_clusters(spark, data_dir))
    assert sorted(map(series_of, actual)) == sorted(
        key for key in returns if len(returns[key]) >= 5
    )
    features = np.array([(row["drift"], row["volatility"]) for row in actual])
    expected_features = [
        (returns[series_of(row)].mean(), returns[series_of(row)].std())
        for row in actual
    ]
    np.testing.assert_allclose(features, expected_features, atol=1e-9)

    features, labels = features / features.std(axis=0), np.array(
        [row["cluster_id"] for row in actual]
    )
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.98


def test_reseeds_empty_clusters_while_distinct_points_remain(spark):
    features_df = create_df(
        spark, "place array<double>", [([x],) for x in (0.0, 0.0, 1.0, 5.0, 100.0)]
    )
    assert sorted(
        models.refine_clusters(features_df, [[1.0], [100.0], [100.0]], 3)
    ) == [[pytest.approx(1 / 3)], [5], [100]]
    assert len(models.refine_clusters(features_df, [[1.0]], 5)) == 4
