"""Tests for batch and streaming ingestion from the landing zone. All provider responses are synthetic."""

import json

import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from tests.helpers import FailingWarehouse, InjectedFailure, day, create_df, values
from tickvault import schemas
from tickvault.jobs import exports, ingestion, reports
from tickvault.jobs.assets import apply_changes
from tickvault.jobs.points import append_points, ingest_point_batch
from tickvault.jobs.update import update_warehouse
from tickvault.operators.market import count_records_per_asset
from tickvault.sources import tables
from tickvault.sources.warehouse import Warehouse
from tickvault.streaming import loads, views
from tickvault.streaming.runner import Route


def snapshot(seq, day_number, **prices):
    records = [
        {"id": coin, "symbol": coin, "name": coin, "current_price": prices[coin]}
        for coin in prices
    ]
    return seq, "feed", None, day(day_number), json.dumps(records)


def make_chart_payload(seq, asset_id, *day_numbers):
    prices = [[day(day_number).timestamp() * 1000, seq] for day_number in day_numbers]
    return seq, "feed", asset_id, day(20), json.dumps({"prices": prices})


def deliver(landing, feed, *rows):
    landing.deliver(
        feed, create_df(landing.spark, schemas.BY_NAME[feed], list(rows)).coalesce(1)
    )


def test_ingestion_resumes_after_failure_in_last_stage(landing, warehouse):
    registrations = [
        (seq, "feed", f"N{seq}", None, None, day(9 - seq)) for seq in (1, 2)
    ]
    deliver(landing, "source_registrations", *registrations)
    deliver(
        landing,
        "payloads",
        snapshot(1, 5, a=1),
        snapshot(2, 6, a=2),
        make_chart_payload(3, "a", 1, 2),
    )
    deliver(
        landing,
        "payloads",
        (5, "feed", "a", day(7), "<html>"),
        make_chart_payload(3, "a", 1, 2),
    )
    deliver(landing, "payloads", make_chart_payload(4, "a", 2, 3))

    def get_record_counts():
        counts_df = count_records_per_asset(
            warehouse.read(tables.ASSETS), warehouse.read(tables.TIMESERIES)
        )
        return values(
            counts_df, "version_count", "open_versions", "point_count", "point_keys"
        )

    with pytest.raises(InjectedFailure):
        ingestion.run_ingestion(
            landing, FailingWarehouse(warehouse, tables.TIMESERIES), day(30)
        )
    assert get_record_counts() == [(2, 1, 0, 0)]
    ingestion.run_ingestion(landing, warehouse, day(30))
    assert get_record_counts() == [(2, 1, 3, 3)]
    assert values(warehouse.read(tables.DATASOURCES), "name", "registered_at") == [
        ("N1", day(8))
    ]
    quarantined_df = warehouse.read(tables.REJECTED_PAYLOADS)
    assert values(quarantined_df, "reason", "raw_text") == [("invalid_json", "<html>")]

    commit_number = warehouse.snapshot().number
    report_df = ingestion.run_ingestion(landing, warehouse, day(31))
    assert warehouse.snapshot().number == commit_number
    assert (
        values(report_df, "rows_before") == values(report_df, "rows_after") == [1, 2, 3]
    )


def test_chart_load_reports_new_point_count_per_asset(spark, warehouse):
    charts_df = create_df(
        spark,
        schemas.PAYLOADS,
        [
            make_chart_payload(1, "a", 1, 2),
            make_chart_payload(2, "a", 2, 3),
            make_chart_payload(3, "b", 1),
        ],
    )
    ingestion.ingest_charts(warehouse, charts_df, day(30))
    assert values(warehouse.read(tables.CHART_LOADS), "asset_id", "points") == [
        ("a", 3),
        ("b", 1),
    ]


def test_incremental_run_quarantines_late_records(spark, warehouse):
    for batch in [snapshot(1, 5, a=1)], [snapshot(2, 5, a=2, b=1), snapshot(3, 6, a=3)]:
        ingestion.ingest_snapshots(warehouse, create_df(spark, schemas.PAYLOADS, batch))
    assets_df = warehouse.read(tables.ASSETS)
    assert values(assets_df, "asset_id", "valid_from", "valid_to") == [
        ("a", day(5), day(6)),
        ("a", day(6), None),
        ("b", day(5), None),
    ]
    assert len(set(values(assets_df, "seq"))) == 3
    assert values(
        warehouse.read(tables.REJECTED_PAYLOADS), "seq", "asset_id", "reason"
    ) == [(2, "a", "late")]


def test_record_without_seq_fails_job(tmp_path, landing, warehouse):
    deliver(landing, "payloads", snapshot(1, 5, a=1))
    line = '{"data_source_id": "feed", "fetched_at": "2024-01-01"}'
    (tmp_path / "landing/payloads/cut.jsonl").write_text(line)
    with pytest.raises(PySparkException, match="has no seq"):
        ingestion.ingest_snapshots(warehouse, landing.read("payloads"))
    assert warehouse.snapshot().number == 0


def test_incremental_run_skips_processed_files(tmp_path, landing, warehouse):
    deliver(landing, "payloads", snapshot(1, 5, a=1), make_chart_payload(2, "a", 1))
    standalone_record = {
        "seq": 3,
        "data_source_id": "feed",
        "fetched_at": "2024-01-06T00:00:00Z",
        "payload": "<html>",
    }
    (tmp_path / "landing/payloads/loose[1].jsonl").write_text(
        json.dumps(standalone_record)
    )
    ingestion.run_ingestion(landing, warehouse, day(30))
    for processed_file in (tmp_path / "landing").rglob("[pl]*.json*"):
        processed_file.write_text("corrupted on purpose")
    deliver(
        landing,
        "payloads",
        snapshot(1, 5, a=1),
        (3, "feed", None, day(6), "<html>"),
        make_chart_payload(4, "a", 1, 2),
    )
    ingestion.run_ingestion(landing, warehouse, day(31))
    assert values(warehouse.read(tables.TIMESERIES), "ts", "close") == [
        (day(1), 2),
        (day(2), 4),
    ]
    assert values(warehouse.read(tables.SEEN_PAYLOADS), "seq") == [1, 2, 3, 4]
    assert values(warehouse.read(tables.REJECTED_PAYLOADS), "seq") == [3]


def test_directory_is_ignored_until_success_marker_exists(tmp_path, landing):
    (delivery_dir := tmp_path / "landing/payloads/today").mkdir(parents=True)
    assert landing.deliveries("payloads") == []
    (delivery_dir / "_SUCCESS").touch()
    assert landing.deliveries("payloads") == ["today"]


@pytest.mark.parametrize("is_stream", [False, True])
def test_loads_25_mb_payloads(tmp_path, landing, warehouse, is_stream):
    padding = "x" * 25_000_000
    record = {"id": "a", "symbol": "a", "name": "A", "notes": padding}
    bodies = {"a": {"prices": [[0, 2.5]], "notes": padding}, None: [record]}
    metadata = {"data_source_id": "feed", "fetched_at": "2024-01-06T00:00:00Z"}
    (payloads_dir := tmp_path / "landing/payloads").mkdir(parents=True)
    for seq, (asset_id, body) in enumerate(bodies.items()):
        row = metadata | {"seq": seq, "asset_id": asset_id, "payload": json.dumps(body)}
        (payloads_dir / f"{seq}.jsonl").write_text(json.dumps(row))
    if is_stream:
        loads.follow_payloads(Route(landing, warehouse)).awaitTermination()
    else:
        ingestion.run_ingestion(landing, warehouse, day(30))
    assert values(warehouse.read(tables.TIMESERIES), "close") == [2.5]
    assert values(warehouse.read(tables.ASSETS), "symbol") == ["A"]


def test_delete_is_ordered_after_snapshot_with_same_timestamp(spark, warehouse):
    ingestion.ingest_snapshots(
        warehouse, create_df(spark, schemas.PAYLOADS, [snapshot(9, 5, a=1)])
    )
    apply_changes(
        warehouse,
        create_df(spark, schemas.ASSET_CHANGES, [(1, "delete", day(5), "a")]),
        day(30),
    )
    assert values(warehouse.read(tables.ASSETS), "is_deleted", "valid_to") == [
        (False, day(5)),
        (True, None),
    ]


def test_update_applies_all_feeds_atomically_and_in_order(landing, warehouse):
    deliver(
        landing,
        "payloads",
        snapshot(7, 5, a=1),
        snapshot(8, 9, a=3),
        make_chart_payload(9, "a", 1, 2),
    )
    deliver(
        landing, "asset_changes", (1, "delete", day(5), "a"), (2, "merge", day(5), "a")
    )
    deliver(
        landing,
        "new_points",
        make_tick(1, 2, 50),
        make_tick(2, 3, 3),
        make_tick(3, None, 1),
    )
    deliver(landing, "retractions", (1, "a", "feed", day(1)))
    with pytest.raises(InjectedFailure):
        update_warehouse(
            landing, FailingWarehouse(warehouse, tables.REJECTED_POINTS), day(30)
        )
    assert warehouse.read(tables.ASSETS).isEmpty()

    report_df = update_warehouse(landing, warehouse, day(30))
    assert values(report_df, *report_df.columns) == [
        ("a", 3, 3, 1, False, "A", "feed", 3, 6)
    ]
    versions = values(warehouse.read(tables.ASSETS), "valid_from", "seq", "is_deleted")
    assert [is_deleted for *_, is_deleted in versions] == [False, True, False]
    commit_number = warehouse.snapshot().number
    assert values(
        update_warehouse(landing, warehouse, day(31)), "versions_added", "points_added"
    ) == [(0, 0)]
    assert warehouse.snapshot().number == commit_number


class LostAcknowledgement(Warehouse):
    """Warehouse that raises after committing, so Spark treats the micro-batch as failed and replays it."""

    def _publish(self, changed_tables, expected) -> None:
        super()._publish(changed_tables, expected)
        raise InjectedFailure


@pytest.fixture
def feed_to(landing, warehouse):
    """Return a helper that streams two batches and forces a replay of the second."""

    def run_with_replay(start_stream, feed, first_batch, second_batch):
        deliver(landing, feed, *first_batch)
        start_stream(Route(landing, warehouse)).awaitTermination()
        deliver(landing, feed, *second_batch)
        with pytest.raises(StreamingQueryException):
            start_stream(
                Route(landing, LostAcknowledgement(warehouse.spark, warehouse.folder))
            ).awaitTermination()
        start_stream(Route(landing, warehouse)).awaitTermination()
        return warehouse.snapshot()

    return run_with_replay


def make_tick(seq, day_number, close):
    return seq, "a", "feed", day_number and day(day_number), close


EARLY_TICKS = [make_tick(1, 300.5, 5), make_tick(2, 300.7, None), make_tick(3, None, 1)]
LATE_TICKS = [
    make_tick(1, 300.5, 5),
    make_tick(3, None, 1),
    make_tick(4, 300.7, 9),
    make_tick(5, 300.1, 4),
    make_tick(6, 1, 2),
]


def test_streamed_points_are_written_exactly_once_regardless_of_lateness(feed_to):
    final_snapshot = feed_to(loads.follow_points, "new_points", EARLY_TICKS, LATE_TICKS)
    assert values(final_snapshot.read(tables.TIMESERIES), "feed_seq", "close") == [
        (1, 5),
        (2, None),
        (5, 4),
        (6, 2),
    ]
    assert values(final_snapshot.read(tables.REJECTED_POINTS), "seq") == [3]


def test_point_export_excludes_feed_seq(tmp_path, landing, warehouse):
    deliver(landing, "new_points", make_tick(1, 1, 5))
    loads.follow_points(Route(landing, warehouse)).awaitTermination()
    (keys,) = values(
        exports.export_points(warehouse.read(tables.TIMESERIES), str(tmp_path / "out")),
        "keys",
    )
    assert "high" in keys and "feed_seq" not in keys


def test_loaded_points_update_live_trend_exactly_once(landing, warehouse):
    config = Route(landing, warehouse)

    def refresh_live_trend():
        views.follow_trends(config).awaitTermination()
        return values(
            reports.read_trends(warehouse.snapshot(), tables.LIVE_TRENDS),
            "point_count",
            "pct_change",
        )

    append_points(
        warehouse,
        create_df(
            landing.spark, schemas.NEW_POINTS, [make_tick(1, 1, 2), make_tick(2, 2, 3)]
        ),
        day(30),
    )
    assert refresh_live_trend() == [(2, 50)]
    deliver(landing, "new_points", make_tick(3, 3, 4))
    loads.follow_points(config).awaitTermination()
    deliver(landing, "payloads", make_chart_payload(8, "a", 4))
    ingestion.run_ingestion(landing, warehouse, day(30))
    assert len(landing.deliveries("timeseries")) == 3
    assert refresh_live_trend() == [(4, 300)]


def test_label_transitions_are_recomputed_only_when_history_changes(
    spark, landing, warehouse
):
    def label_new_point(seq):
        deliver(landing, "new_points", make_tick(seq, 9, 1))
        views.follow_labelled_points(Route(landing, warehouse)).awaitTermination()
        return warehouse.snapshot().states[tables.LABEL_TRANSITIONS.name]

    initial_table_state = label_new_point(1)
    assert label_new_point(2) == initial_table_state
    ingestion.ingest_snapshots(
        warehouse, create_df(spark, schemas.PAYLOADS, [snapshot(1, 5, a=1)])
    )
    assert label_new_point(3) != initial_table_state
    asset_states = values(warehouse.read(tables.LABELLED_POINTS), "seq", "asset_state")
    assert asset_states == [(1, "unknown"), (2, "unknown"), (3, "live")]


def test_running_stream_retries_batch_after_commit_conflict(landing, warehouse):
    concurrent_batches = [
        create_df(landing.spark, schemas.NEW_POINTS, [make_tick(9, 300.5, 7)])
    ]

    def process_batch(tx, batch_df):
        ingest_point_batch(tx, batch_df, day(400))
        if concurrent_batches:
            append_points(warehouse, concurrent_batches.pop(), day(400))

    config = Route(landing, warehouse, interval="1 second")
    deliver(landing, "new_points", *EARLY_TICKS)
    query = config.start("points", config.read("new_points"), process_batch)
    query.processAllAvailable()
    query.stop()
    assert values(warehouse.read(tables.TIMESERIES), "point_id", "close") == [
        (1, 7),
        (2, None),
    ]


def test_late_point_updates_daily_bar(feed_to):
    bars_df = feed_to(
        views.follow_daily_bars, "new_points", EARLY_TICKS, LATE_TICKS
    ).read(tables.LIVE_BARS)
    assert values(bars_df, "point_count", "first_close", "last_close") == [
        (1, 2, 2),
        (2, 4, 5),
    ]


def test_streamed_points_are_labelled_exactly_once(feed_to):
    final_snapshot = feed_to(
        views.follow_labelled_points, "new_points", EARLY_TICKS, LATE_TICKS
    )
    labels = values(
        final_snapshot.read(tables.LABELLED_POINTS),
        "seq",
        "asset_state",
        "source_registered",
    )
    assert labels == [(seq, "unknown", False) for seq in (1, 2, 4, 5, 6)]


def test_late_point_becomes_start_of_live_trend(feed_to):
    first_batch = [(1, "a", "feed", day(300), day(400), False, 3)]
    second_batch = [(2, "a", "feed", day(1), day(401), False, 2)]
    final_snapshot = feed_to(
        views.follow_trends, "timeseries", first_batch, second_batch
    )
    trends_df = reports.read_trends(final_snapshot, tables.LIVE_TRENDS)
    assert values(trends_df, "point_count", "pct_change") == [(2, 50)]


def test_older_snapshot_is_counted_but_does_not_overwrite_quote(feed_to):
    newer = snapshot(1, 9, a=1)
    older = snapshot(2, 8, a=2)
    final_snapshot = feed_to(views.follow_quotes, "payloads", [newer], [newer, older])
    assert values(
        final_snapshot.read(tables.LIVE_QUOTES), "sightings", "current_price"
    ) == [(2, 1)]


def test_record_older_than_noop_update_is_rejected_as_late(feed_to):
    first_batch = [
        snapshot(1, 5, a=1, b=1),
        snapshot(2, 9, a=1),
        make_chart_payload(3, "a", 2),
    ]
    second_batch = [
        snapshot(1, 5, a=1, b=1),
        snapshot(4, 7, a=2),
        snapshot(5, 5, b=2),
        make_chart_payload(6, "a", 1, 2),
    ]
    final_snapshot = feed_to(
        loads.follow_payloads, "payloads", first_batch, second_batch
    )
    assert values(
        final_snapshot.read(tables.ASSETS),
        "asset_id",
        "attributes.currentPrice",
        "valid_to",
    ) == [
        ("a", 1, None),
        ("b", 1, day(5)),
        ("b", 2, None),
    ]
    assert values(final_snapshot.read(tables.REJECTED_PAYLOADS), "seq", "reason") == [
        (4, "late")
    ]
    assert values(final_snapshot.read(tables.TIMESERIES), "ts", "close") == [
        (day(1), 6),
        (day(2), 3),
    ]


def test_late_changes_recompute_which_changes_are_noops(feed_to):
    def make_change(seq, day_number, symbol, op="upsert"):
        return seq, op, day(day_number), "a", symbol

    first_batch = [
        make_change(1, 1, "X"),
        make_change(2, 3, "X"),
        make_change(3, 6, "Y"),
        make_change(4, 7, None, "delete"),
    ]
    second_batch = [
        make_change(5, 2, "Z"),
        make_change(6, 5, "Y"),
        make_change(2, 3, "X"),
        make_change(7, 9, "X", "merge"),
    ]
    final_snapshot = feed_to(
        loads.follow_asset_changes, "asset_changes", first_batch, second_batch
    )
    assert values(
        final_snapshot.read(tables.LIVE_ASSETS),
        "valid_from",
        "valid_to",
        "seq",
        "symbol",
    ) == [
        (day(1), day(2), 1, "X"),
        (day(2), day(3), 5, "Z"),
        (day(3), day(5), 2, "X"),
        (day(5), day(7), 6, "Y"),
        (day(7), None, 4, "Y"),
    ]
    assert values(final_snapshot.read(tables.REJECTED_CHANGES), "seq", "reason") == [
        (7, "invalid")
    ]
