"""Streams that load the points table and the version history.

These streams use no event-time watermark: points and changes are accepted however late they are,
and duplicates can arrive at any time. Deduplication therefore uses sorted tables, committed with
each batch, instead of a state store that would grow without bound.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from tickvault.functions.times import Instant, instant_or_now
from tickvault.jobs import ingestion
from tickvault.jobs.points import ingest_point_batch
from tickvault.operators import versioning
from tickvault.scaling.keyed import prune_to_batch
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.sources.tables import (
    CHANGE_LOG,
    FETCH_WATERMARKS,
    LIVE_ASSETS,
    REJECTED_CHANGES,
)
from tickvault.sources.warehouse import Transaction
from tickvault.streaming.runner import Route


def follow_points(
    route: Route, batch_time: Instant | None = None, schema: str | None = None
) -> StreamingQuery:
    """Append a feed of points, deduplicated by key. ``feed_seq`` records each point's source delivery."""

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        ingest_point_batch(tx, batch_df, instant_or_now(batch_time), keeps_seq=True)

    return route.start(
        "points", route.read("new_points", schema), apply_batch, loads_points=True
    )


def follow_payloads(route: Route, batch_time: Instant | None = None) -> StreamingQuery:
    """Ingest provider responses as they arrive, committing each batch's versions and points atomically.

    Snapshot records are applied in arrival order. Each asset's latest fetch time is stored separately
    from its history, because even a no-op record advances the high-water mark used to detect late records.
    """

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        parsed_df = ingestion.parse_new_payloads(tx, batch_df)
        snapshots_df = ingestion.store_snapshots(
            tx, parsed_df, tx.read(FETCH_WATERMARKS)
        )
        tx.meanwhile(
            tx.upsert,
            FETCH_WATERMARKS,
            materialize(versioning.compute_fetch_watermarks(snapshots_df)),
        )
        ingestion.store_charts(tx, parsed_df, instant_or_now(batch_time))

    return route.start(
        "payloads", route.read("payloads"), apply_batch, loads_points=True
    )


def follow_asset_changes(
    route: Route, batch_time: Instant | None = None
) -> StreamingQuery:
    """Maintain the ``assets_live`` history, applying late-arriving changes in effective-time order.

    All changes are logged, since a late change can make a previous no-op take effect. Each batch
    reads the log and the history only from its earliest new change onward.
    """

    def apply_batch(tx: Transaction, batch_df: DataFrame) -> None:
        changes_df = versioning.deduplicate_changes(
            batch_df, instant_or_now(batch_time)
        )
        invalid_df = changes_df.where(~versioning.is_known_op())
        tx.meanwhile(
            tx.append_missing,
            REJECTED_CHANGES,
            invalid_df.withColumn("reason", lit(versioning.INVALID)),
        )

        unlogged_df = tx.missing_from(
            replace(CHANGE_LOG, key=("seq",)),
            changes_df.where(versioning.is_known_op()),
        )
        new_changes_df, (min_effective_micros,) = materialize_with_metrics(
            unlogged_df, F.min(unix_micros("effective_at"))
        )
        if min_effective_micros is None:
            return
        start_ts = timestamp_micros(lit(min_effective_micros))
        log_df = prune_to_batch(
            tx.read(CHANGE_LOG).where(col("effective_at") >= start_ts),
            new_changes_df,
            ["asset_id"],
        )
        history_df = tx.read(LIVE_ASSETS).where(
            isnull("valid_to") | (col("valid_to") >= start_ts)
        )
        revised_df, replaced_df = versioning.revise_history(
            new_changes_df,
            log_df.unionByName(new_changes_df),
            prune_to_batch(history_df, new_changes_df, ["asset_id"]),
        )
        tx.meanwhile(tx.append, CHANGE_LOG, new_changes_df)
        tx.swap(LIVE_ASSETS, materialize(replaced_df), revised_df)

    return route.start("asset_changes", route.read("asset_changes"), apply_batch)
