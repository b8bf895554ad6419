"""Tests for the point append, retraction and compaction jobs and their downstream reports."""

import pytest

from tests.helpers import (
    LARGE_INPUT_CONF,
    FailingWarehouse,
    InjectedFailure,
    day,
    create_df,
    settings,
    values,
)
from tickvault import schemas
from tickvault.jobs import answers, reports
from tickvault.jobs import points as jobs
from tickvault.operators.series import filter_visible
from tickvault.operators.trends import compute_trends
from tickvault.sources import tables
from tickvault.sources.dataset import bootstrap_tables
from tickvault.sources.warehouse import Warehouse


def append(warehouse, *points):
    rows = [
        (seq, asset, "feed", day_num and day(day_num), close)
        for seq, asset, day_num, close in points
    ]
    return jobs.append_points(
        warehouse, create_df(warehouse.spark, schemas.NEW_POINTS, rows), day(30)
    )


def retract(warehouse, asset, day_num):
    rows = [
        (1, asset, "feed", day(day_num)),
        (2, asset, "feed", day(day_num)),
        (3, asset, None, None),
    ]
    jobs.retract_points(
        warehouse, create_df(warehouse.spark, schemas.RETRACTIONS, rows)
    )


def collect_visible_points(warehouse):
    return values(filter_visible(warehouse.read(tables.TIMESERIES)), "ts", "close")


@pytest.fixture
def filled(spark, warehouse):
    keys = [(asset, day_num) for asset in "ab" for day_num in (2, 3, 4, 5, 5)]
    rows = [
        (100 + i, asset, "feed", day(day_num), day(9), False, 1.0 + i)
        for i, (asset, day_num) in enumerate(keys)
    ]
    with warehouse.transaction() as tx:
        tx.append(tables.TIMESERIES, create_df(spark, schemas.TIMESERIES, rows))
    return warehouse


def test_first_write_wins_even_after_retraction(warehouse, at_both_sizes):
    first_batch_df = append(
        warehouse, (2, "a", 2, 11), (1, "a", 2, 10), (3, "a", 3, 20)
    )
    second_batch_df = append(warehouse, (4, "a", 3, 99), (5, "a", 1, 5))
    assert collect_visible_points(warehouse) == [
        (day(1), 5),
        (day(2), 10),
        (day(3), 20),
    ]
    assert max(values(first_batch_df, "point_id")) < min(
        values(second_batch_df, "point_id")
    )
    retract(warehouse, "a", 3)
    assert append(warehouse, (6, "a", 3, 21)).isEmpty()
    assert collect_visible_points(warehouse) == [(day(1), 5), (day(2), 10)]
    assert len(set(values(warehouse.read(tables.TIMESERIES), "point_id"))) == 3


@pytest.mark.parametrize(
    "tuning",
    [{}, LARGE_INPUT_CONF, LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": "3"}],
)
def test_point_ids_follow_key_order_regardless_of_size_and_partitioning(
    spark, warehouse, tuning
):
    keys = sorted((asset, day_num) for asset in "abc" for day_num in range(1, 100))
    with settings(spark, tuning):
        appended_df = append(
            warehouse, *[(-seq, *key, 1) for seq, key in enumerate(keys)]
        )
    assert values(appended_df, "point_id", "asset_id", "ts") == [
        (i, a, day(d)) for i, (a, d) in enumerate(keys, 1)
    ]


def test_retraction_rewrites_one_partition_without_shuffle(
    filled, capsys, at_both_sizes
):
    class PlanPrintingWarehouse(Warehouse):
        def write_files(self, table, df):
            df.explain()
            return super().write_files(table, df)

    other_month_files = set(append(filled, (1, "a", 45, 1)).inputFiles())
    retract(PlanPrintingWarehouse(filled.spark, filled.folder), "a", 5)
    plan = capsys.readouterr().out
    assert "Sort" in plan and plan.count("Exchange") == plan.count("BroadcastExchange")
    assert other_month_files < set(filled.read(tables.TIMESERIES).inputFiles())
    assert values(filled.read(tables.TIMESERIES).where("is_deleted"), "point_id") == [
        103,
        104,
    ]


def test_append_and_retract_are_idempotent(filled):
    def run_jobs():
        append(filled, (1, "a", 9, 1), (2, "a", None, 2), (2, "a", None, 2))
        retract(filled, "a", 5)
        return filled.snapshot().number

    assert run_jobs() == run_jobs()
    assert values(filled.read(tables.REJECTED_POINTS), "seq", "reason") == [
        (2, "no_time")
    ]


def test_new_measure_columns_are_added_and_null_for_existing_points(spark, filled):
    schema = (
        "seq bigint, asset_id string, data_source_id string, ts timestamp, bid_size int"
    )
    jobs.append_points(
        filled, create_df(spark, schema, [(1, "b", "feed", day(9), 7)]), day(30)
    )
    latest_df = filled.read(tables.TIMESERIES).where("point_id >= 109")
    assert values(latest_df, "ingested_at", "close", "bid_size") == [
        (day(9), 10, None),
        (day(30), None, 7),
    ]


@pytest.mark.parametrize(
    "name",
    ["is_deleted", "Ingested_At", "point_id", "TS", "bid.size", "_slice", "feed_seq"],
)
def test_rejects_reserved_measure_names(spark, warehouse, name):
    batch_df = create_df(spark, schemas.NEW_POINTS, []).selectExpr(
        "*", f"1 AS `{name}`"
    )
    with pytest.raises(ValueError, match=name.lower()):
        jobs.append_points(warehouse, batch_df, day(30))


def test_failed_rewrite_leaves_table_unchanged(filled):
    points_before = collect_visible_points(filled)
    failing_warehouse = FailingWarehouse(filled, tables.TIMESERIES)
    with pytest.raises(InjectedFailure):
        retract(failing_warehouse, "a", 5)
    with pytest.raises(InjectedFailure):
        jobs.compact_points(failing_warehouse)
    assert collect_visible_points(filled) == points_before


def test_bootstrapped_partitioned_table_preserves_columns_and_source_files(
    spark, tmp_path, warehouse
):
    rows = [
        (i, asset, "feed", day(1), day(9), False, 1.0) for i, asset in enumerate("abc")
    ]
    source_df = create_df(spark, schemas.TIMESERIES, rows).selectExpr(
        "*", "'x' AS venue"
    )
    source_df.write.partitionBy("asset_id").parquet(
        str(tmp_path / "timeseries.parquet")
    )
    bootstrap_tables(warehouse, str(tmp_path), tables.TIMESERIES)
    append(warehouse, (1, "d", 2, 2))
    retract(warehouse, "a", 1)
    retract(warehouse, "b", 1)
    assert values(
        warehouse.read(tables.TIMESERIES), "asset_id", "is_deleted", "venue"
    ) == [
        ("a", True, "x"),
        ("b", True, "x"),
        ("c", False, "x"),
        ("d", False, None),
    ]
    assert (
        values(warehouse.snapshot(1).read(tables.TIMESERIES), "is_deleted")
        == [False] * 3
    )


def test_compaction_is_idempotent(filled):
    assert sum(values(jobs.compact_points(filled), "copies_dropped")) == 2
    assert values(jobs.compact_points(filled), "copies_dropped") == [0] * 8


def test_trend_refresh_reflects_backfills_and_retractions(filled, at_both_sizes):
    def refresh_and_collect():
        return values(
            reports.refresh_trends(filled), "asset_id", "point_count", "pct_change"
        )

    assert refresh_and_collect() == [("a", 5, 400), ("b", 5, 66.6667)]
    append(filled, (1, "a", 1, 10), (2, "c", 1, 1))
    assert refresh_and_collect() == [("a", 6, -50), ("b", 5, 66.6667)]
    commit_number = filled.snapshot().number
    assert refresh_and_collect() and filled.snapshot().number == commit_number
    retract(filled, "b", 5)
    assert refresh_and_collect() == [("a", 6, -50), ("b", 3, 33.3333)]


def test_only_compaction_triggers_full_trend_refresh(
    filled, monkeypatch, at_both_sizes
):
    publish = reports.publish_trends
    full_refreshes = []
    publish(filled)
    monkeypatch.setattr(
        reports,
        "publish_trends",
        lambda warehouse: full_refreshes.append(1) or publish(warehouse),
    )

    def refresh_and_verify():
        columns = ("asset_id", "point_count", "min_close", "avg_close", "pct_change")
        actual = values(reports.refresh_trends(filled), *columns)
        assert actual == values(
            compute_trends(filled.read(tables.TIMESERIES)), *columns
        )
        return [row[:2] for row in actual]

    append(filled, (1, "a", 1, 10), (2, "c", 1, 1), (3, "c", 2, 2))
    retract(filled, "b", 2)
    assert refresh_and_verify() == [("a", 6), ("b", 4), ("c", 2)]
    append(filled, (4, "a", 7, 0.5), (5, "a", 8, 3), (6, "b", 7, 1))
    retractions = [
        (1, "a", "feed", day(7)),
        (2, "c", "feed", day(1)),
        (3, "c", "feed", day(2)),
    ]
    jobs.retract_points(
        filled, create_df(filled.spark, schemas.RETRACTIONS, retractions)
    )
    with filled.transaction() as tx:
        tx.consolidate(tables.TIMESERIES)
    assert refresh_and_verify() == [("a", 7), ("b", 5)] and not full_refreshes
    jobs.compact_points(filled)
    assert refresh_and_verify() == [("a", 6), ("b", 4)] and full_refreshes


def test_republishing_one_series_preserves_other_forecasts(filled):
    assert values(reports.publish_forecasts(filled), "predicted_next_close") == [6, 11]
    retract(filled, "a", 2)
    assert reports.publish_forecasts(filled, "a", "feed").isEmpty()
    assert values(filled.read(tables.FORECASTS), "asset_id") == ["b"]


def test_range_requests_without_points_are_reported(spark, filled):
    requests = [
        (1, "a", "feed", "2024-01-05"),
        (2, "a", "feed", "2024-01-06"),
        (3, "a", "feed", None, "soon"),
    ]
    result_df = answers.run_range_queries(
        filled, create_df(spark, schemas.SERIES_REQUESTS, requests)
    )
    assert values(result_df, "request_id", "pos", "point_id") == [
        (1, 0, 103),
        (1, 1, 104),
    ]
    assert values(filled.read(tables.RANGE_QUERY_MISSES), "request_id") == [2]
    assert values(filled.read(tables.REJECTED_REQUESTS), "request_id", "reason") == [
        (3, "bad_to_date")
    ]
