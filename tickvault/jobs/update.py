"""Update a warehouse from all of its feeds in a single commit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnull, lit, struct, when, zeroifnull

from tickvault.functions.numbers import finite_or_null
from tickvault.functions.times import Instant
from tickvault.functions.versions import current_price, version_rank
from tickvault.jobs import assets, ingestion, points
from tickvault.jobs.deliveries import publish_new_points, new_deliveries
from tickvault.scaling.keyed import prune_to_batch, union_by_name
from tickvault.sources.landing import Landing
from tickvault.sources.tables import ASSETS, TIMESERIES
from tickvault.sources.warehouse import Snapshot, Warehouse

FEEDS = (
    "source_registrations",
    "payloads",
    "asset_changes",
    "new_points",
    "retractions",
)


def build_update_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report each asset's additions and retractions between two snapshots, along with its current state."""

    def select_signed_rows(snapshot: Snapshot, sign: int) -> DataFrame:
        state = struct(
            version_rank().alias("rank"),
            "is_deleted",
            "symbol",
            "source_id",
            current_price(),
        )
        is_after = lit(sign > 0)
        is_deleted = col("is_deleted")
        return union_by_name(
            snapshot.read(ASSETS).select(
                "asset_id",
                lit(sign).alias("versions_added"),
                when(is_after & isnull("valid_to"), state).alias("state"),
            ),
            snapshot.read(TIMESERIES).select(
                "asset_id",
                lit(sign).alias("points_added"),
                when(is_deleted, sign).alias("points_retracted"),
                when(is_after & ~is_deleted, finite_or_null(col("close"))).alias(
                    "close"
                ),
            ),
        )

    count_columns = ("versions_added", "points_added", "points_retracted")
    return (
        union_by_name(select_signed_rows(before, -1), select_signed_rows(after, 1))
        .groupBy("asset_id")
        .agg(
            *[zeroifnull(F.sum(name)).alias(name) for name in count_columns],
            *[
                F.max("state")[name].alias(name)
                for name in ("is_deleted", "symbol", "source_id", "current_price")
            ],
            avg("close").alias("avg_close"),
        )
    )


def update_warehouse(
    landing: Landing, warehouse: Warehouse, batch_time: Instant
) -> DataFrame:
    """Apply all new deliveries, and return the report from :func:`build_update_report`.

    Snapshots and asset changes are merged in one time-ordered pass, so neither causes the other to be
    flagged as late; snapshots come first on ties. Charts take precedence over the point feed on
    duplicate keys. Retractions are applied last, so they also affect points loaded in the same run.
    """
    before = warehouse.set_up().snapshot()
    with new_deliveries(
        landing, warehouse, *FEEDS
    ) as deliveries, warehouse.transaction() as tx:
        registrations, payloads, changes, new_points, retractions = deliveries
        ingestion.store_sources(tx, registrations)
        parsed = ingestion.parse_new_payloads(tx, payloads)
        asset_ids = union_by_name(
            parsed.select(col("record.id").alias("asset_id")),
            changes.select("asset_id"),
        )
        history = prune_to_batch(tx.read(ASSETS), asset_ids.dropna(), ["asset_id"])
        upserts = ingestion.to_on_time_upserts(
            ingestion.accept_records(tx, parsed, history)
        )
        assets.merge_changes(
            tx,
            union_by_name(
                upserts, assets.accept_changes(tx, changes, history, batch_time)
            ),
            history,
        )
        ingestion.store_charts(tx, parsed, batch_time)
        points.ingest_point_batch(tx, new_points, batch_time)
        points.store_retractions(tx, retractions)
    publish_new_points(warehouse, landing)
    return build_update_report(before, warehouse.snapshot())
