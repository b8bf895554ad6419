"""Streams that incrementally maintain derived tables: trends, daily bars, quotes and labelled points."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tickvault.jobs.deliveries import publish_new_points
from tickvault.jobs.reports import as_trend_rows
from tickvault.operators import payloads, points, series
from tickvault.operators.lookups import label_handovers, label_points_from_transitions
from tickvault.operators.registry import with_registration
from tickvault.operators.trends import summarize_series
from tickvault.scaling.keyed import first_per_key, semi_join_batch, prune_to_batch
from tickvault.scaling.scratch import materialize
from tickvault.schemas import POINT_KEY
from tickvault.sources import tables
from tickvault.sources.warehouse import Transaction
from tickvault.streaming.runner import Route

# Table property recording which version of the assets table the label transitions were built from.
_ASSETS_STATE_KEY = "assets_state"


def _merge_into(
    tx: Transaction,
    table: tables.Table,
    df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge ``df`` with the matching stored rows into one row per key, and upsert the result."""
    if tx.has(table):
        df = df.unionByName(semi_join_batch(tx.read(table), df, table.key))
    tx.upsert(table, materialize(merge_fn(df)))


def follow_trends(route: Route) -> StreamingQuery:
    """Maintain ``trends_live`` as points are loaded.

    Reads the ``timeseries`` feed. Once this stream has been started, every load publishes its new points
    to that feed. The state is one fixed-size summary per series, which a point can update however late
    it arrives. Later retractions are not applied; use ``refresh_trends`` for those.
    """

    def apply_batch(tx: Transaction, summaries_df: DataFrame) -> None:
        tx.upsert(tables.LIVE_TRENDS, as_trend_rows(summaries_df))

    points_df = route.read("timeseries")
    publish_new_points(route.warehouse, route.landing)
    return route.start("trends", summarize_series(points_df), apply_batch, "update")


def follow_daily_bars(route: Route) -> StreamingQuery:
    """Maintain ``daily_bars_live`` from a point feed. A late point updates the bar for its event date."""

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_points_df = tx.missing_from(
            tables.SEEN_BAR_POINTS, batch_df.where(points.has_timestamp())
        )
        deduplicated_df = first_per_key(
            new_points_df.select(*POINT_KEY, "seq", "close", "volume"),
            POINT_KEY,
            ["seq"],
        )
        appended_df = tx.append(tables.SEEN_BAR_POINTS, deduplicated_df)
        points_df = appended_df.withColumns(
            {"point_id": col("seq"), "is_deleted": lit(False)}
        )
        _merge_into(
            tx,
            tables.LIVE_BARS,
            series.aggregate_daily_bars(points_df),
            series.merge_bars,
        )

    return route.start("daily_bars", route.read("new_points"), apply_batch)


def follow_quotes(route: Route) -> StreamingQuery:
    """Maintain ``quotes_live``, the latest snapshot values per asset and provider."""

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_payloads_df = tx.missing_from(tables.SEEN_QUOTE_PAYLOADS, batch_df)
        tx.meanwhile(
            tx.append,
            tables.SEEN_QUOTE_PAYLOADS,
            new_payloads_df.select("seq").distinct(),
        )
        records_df = payloads.snapshot_records(
            payloads.inspect_payloads(new_payloads_df)
        )
        quotes_df = materialize(
            payloads.newest_quotes(payloads.records_as_quotes(records_df))
        )
        _merge_into(tx, tables.LIVE_QUOTES, quotes_df, payloads.newest_quotes)

    return route.start(
        "quotes", route.read("payloads").where(payloads.is_snapshot()), apply_batch
    )


def follow_labelled_points(route: Route) -> StreamingQuery:
    """Append each incoming point to ``labelled_points`` with the asset version as of its timestamp.

    The history is flattened into ``LABEL_TRANSITIONS`` once per version of ``assets``, not once per batch.
    """

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_points_df = tx.missing_from(
            tables.LABELLED_POINTS, batch_df.where(points.has_timestamp())
        )
        assets_state = tx.states.get(tables.ASSETS.name, "none")
        if tx.note(tables.LABEL_TRANSITIONS, _ASSETS_STATE_KEY) != assets_state:
            tx.overwrite(
                tables.LABEL_TRANSITIONS, label_handovers(tx.read(tables.ASSETS))
            )
            tx.record(tables.LABEL_TRANSITIONS, _ASSETS_STATE_KEY, assets_state)
        transitions_df = prune_to_batch(
            tx.read(tables.LABEL_TRANSITIONS), batch_df, ["asset_id"]
        )
        labelled_df = label_points_from_transitions(
            new_points_df.dropDuplicates(["seq"]), transitions_df, row_id="seq"
        )
        tx.append(
            tables.LABELLED_POINTS,
            with_registration(labelled_df, tx.read(tables.DATASOURCES)),
        )

    return route.start("labelled_points", route.read("new_points"), apply_batch)
