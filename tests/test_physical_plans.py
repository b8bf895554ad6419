"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand, timestamp_seconds, when

from tests.helpers import day, create_df, settings, values
from tickvault import schemas
from tickvault.operators import payloads, ranges, series, trends
from tickvault.operators.points import ignored_corrections
from tickvault.plans.catalog import QUERIES
from tickvault.scaling import keyed
from tickvault.session import MAX_BROADCAST_BYTES
from tickvault.sources.dataset import read_table, read_tables

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        capsys.readouterr()
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan))


def test_trend_is_partially_aggregated_before_single_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(
        trends.compute_trends(
            series.filter_series(read_table(spark, sample_dir, "timeseries"), "x")
        )
    )
    assert plan.count("Exchange") == 1 and "partial_min" in plan
    assert "EqualTo(asset_id,x)" in get_pushed_filters(plan)
    assert "volume" not in plan


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("list_assets", "IsNull(valid_to)"),
        ("version_as_of", "LessThanOrEqual(valid_from"),
        ("top_movers", "GreaterThanOrEqual(ts"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of, name, expected):
    assert expected in get_pushed_filters(plan_of(QUERIES[name](spark, sample_dir)))


@pytest.mark.parametrize(
    "name",
    [
        "forecast_recent",
        "forecast_backtest",
        "forecast_without_outliers",
        "listing_periods",
    ],
)
def test_chained_scans_share_one_shuffle(spark, sample_dir, plan_of, name):
    assert plan_of(QUERIES[name](spark, sample_dir)).count("Exchange") == 1


@pytest.mark.parametrize(
    "name",
    ["asof_join", "price_as_of", "range_trend", "daily_universe", "market_breadth"],
)
def test_plan_avoids_nested_loop_joins_single_partition_and_python_udfs(
    spark, sample_dir, plan_of, name
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES[name](spark, sample_dir))
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python|Broadcast", plan)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("forecast_recent", "timeseries"),
        ("forecast_backtest", "timeseries"),
        ("listing_periods", "assets"),
    ],
)
def test_chained_scans_read_source_once_when_keys_are_sliced(
    spark, awkward_dir, as_if_large, plan_of, name, table
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert "_slice" in plan and plan.count(f"{table}.parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 3


@pytest.mark.parametrize("select", [payloads.snapshot_records, payloads.chart_points])
def test_payload_is_parsed_once(spark, sample_dir, plan_of, select):
    plan = plan_of(
        select(
            payloads.parse_payloads_natively(read_table(spark, sample_dir, "payloads"))
        )
    )
    assert plan.count("parseJson") == 1


def test_typical_malformed_payloads_skip_fallback_parser(spark, sample_dir, plan_of):
    assert "Union" not in plan_of(
        payloads.inspect_payloads(read_table(spark, sample_dir, "payloads"))
    )


def test_range_requests_scan_and_sort_only_requested_days(
    spark, awkward_dir, at_both_sizes, plan_of
):
    requests = [
        (1, "hot", "big", "2024-05-01", "2024-05-01T09:00:00"),
        (2, "hot", "big", "2024-06-02", "2024-06-02"),
    ]
    points_df = read_table(spark, awkward_dir, "timeseries")
    merged_df = ranges.interleave_bounds(
        create_df(spark, schemas.SERIES_REQUESTS, requests), points_df
    ).rows
    assert "GreaterThanOrEqual(ts" in get_pushed_filters(
        plan_of(merged_df)
    ) and "LessThan(ts" in get_pushed_filters(plan_of(merged_df))
    assert {ts.date().isoformat() for ts in values(merged_df, "ts") if ts} == {
        "2024-05-01",
        "2024-06-02",
    }


def test_batch_keys_are_broadcast_only_below_threshold(
    spark, sample_dir, as_if_large, plan_of
):
    points_df, probes_df = read_tables(spark, sample_dir, "timeseries", "probes")
    with settings(spark, NO_BROADCAST_CONF):
        assert "BroadcastHashJoin" in plan_of(
            keyed.prune_to_batch(points_df, probes_df, ["asset_id"])
        )
    with settings(spark, NO_BROADCAST_CONF | {MAX_BROADCAST_BYTES: "100"}):
        plan = plan_of(keyed.prune_to_batch(points_df, probes_df, ["asset_id"]))
    assert "Exchange" not in plan and "LessThanOrEqual(asset_id" in get_pushed_filters(
        plan
    )


def test_prunes_table_by_day_when_batch_exceeds_broadcast_threshold(spark, as_if_large):
    table_df = spark.range(24 * 10).select(
        "id", timestamp_seconds(col("id") * 3600).alias("ts")
    )
    batch_df = table_df.where("id BETWEEN 0 AND 9 OR id BETWEEN 230 AND 239")
    with settings(spark, {MAX_BROADCAST_BYTES: "200"}):
        assert values(keyed.prune_to_batch(table_df, batch_df, ["ts"]), "id") == [
            *range(24),
            *range(216, 240),
        ]
        assert values(
            keyed.semi_join_batch(table_df, batch_df, ["ts"]), "id"
        ) == values(batch_df, "id")


def test_prunes_table_when_batch_days_exceed_broadcast_threshold(spark, as_if_large):
    table_df = spark.range(20_000).select(
        "id", timestamp_seconds(col("id") * 86_400).alias("ts")
    )
    batch_df = table_df.where("id % 10 = 0")
    expected_ids = range(0, 20_000, 10)
    with settings(spark, {MAX_BROADCAST_BYTES: "6000"}):
        remaining_ids = values(keyed.prune_to_batch(table_df, batch_df, ["ts"]), "id")
        assert set(expected_ids) <= set(remaining_ids) and len(
            remaining_ids
        ) < 1.1 * len(expected_ids)
        assert values(keyed.semi_join_batch(table_df, batch_df, ["ts"]), "id") == [
            *expected_ids
        ]


def test_ignored_corrections_query_uses_one_shuffle(spark, awkward_dir, plan_of):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            plan_of(QUERIES["ignored_corrections"](spark, awkward_dir)).count(
                "Exchange"
            )
            == 1
        )


def test_ignored_corrections_query_slices_hot_keys(spark, as_if_large, plan_of):
    stored_points = [
        (8, "a", "p", day(1), day(2), False, 1.0),
        (7, "a", "p", day(1), day(2), True, 0.0),
    ]
    new_points = [
        (seq, asset_id, "p", day(1), float(seq % 2))
        for seq, asset_id in enumerate(["a", "b", None] * 100)
    ]
    corrections_df = ignored_corrections(
        create_df(spark, schemas.NEW_POINTS, new_points * 2),
        create_df(spark, schemas.TIMESERIES, stored_points),
    )
    assert "_slice" in plan_of(corrections_df)
    assert values(
        corrections_df, "seq", "kept_from", "kept_is_retracted", "kept_close"
    ) == sorted(
        [(seq, "stored", True, 0) for seq in range(3, 300, 6)]
        + [(seq, "batch", False, 1) for seq in range(4, 300, 6)]
    )


def test_lookup_join_splits_skewed_partition(spark, as_if_large, plan_of):
    skewed_df = spark.range(0, 90_000, 1, 8).withColumn(
        "k", when(rand(0) < 0.5, 0).otherwise(col("id"))
    )
    low_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, NO_BROADCAST_CONF | low_thresholds):
        joined_df = keyed.join_lookup(
            skewed_df, skewed_df.groupBy("k").count(), "k"
        ).agg(F.max("id"), F.sum("count"))
        joined_df.collect()
        assert "skew=true" in plan_of(joined_df)
