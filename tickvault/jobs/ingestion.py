"""Ingest provider responses from the landing zone: register providers, version assets and append points.

Providers and versions are committed first, then points. Each commit includes its rejected records and
the list of processed payloads, so an interrupted run can be resumed by rerunning it. Runs are
incremental: only new deliveries in the landing folder are read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tickvault.functions.times import Instant
from tickvault.jobs.assets import merge_changes, assign_internal_seqs
from tickvault.jobs.deliveries import publish_new_points, new_deliveries
from tickvault.jobs.points import store_points
from tickvault.operators import payloads as parsing
from tickvault.operators import registry, versioning
from tickvault.scaling.keyed import prune_to_batch, union_by_name
from tickvault.sources.landing import Landing
from tickvault.sources.tables import (
    ASSETS,
    CHART_LOADS,
    DATASOURCES,
    REJECTED_PAYLOADS,
    SEEN_PAYLOADS,
    TIMESERIES,
    Table,
)
from tickvault.sources.warehouse import Snapshot, Transaction, Warehouse

_ARRIVAL_ORDER = ("seq", "pos")


def parse_new_payloads(tx: Transaction, payloads: DataFrame) -> DataFrame:
    """Parse the payloads that have not been processed yet. Each payload is parsed only once."""
    return parsing.inspect_payloads(tx.missing_from(SEEN_PAYLOADS, payloads))


def _mark_processed_and_quarantine(
    tx: Transaction, parsed: DataFrame, *extra_rejects: DataFrame
) -> None:
    """Mark payloads as processed, using the first row of each, and quarantine rejected records."""
    tx.meanwhile(tx.append, SEEN_PAYLOADS, parsed.where(col("pos") <= 0).select("seq"))
    tx.meanwhile(
        tx.append,
        REJECTED_PAYLOADS,
        union_by_name(parsing.select_rejects(parsed), *extra_rejects),
    )


def accept_records(
    tx: Transaction,
    parsed: DataFrame,
    assets: DataFrame,
    watermarks: DataFrame | None = None,
) -> DataFrame:
    """Mark snapshots as processed, quarantine late records, and return all records with an ``is_late`` flag."""
    flagged = versioning.flag_late_records(
        parsing.snapshot_records(parsed), assets, watermarks
    )
    flagged = assign_internal_seqs(tx, flagged, _ARRIVAL_ORDER, "version_seq")
    late_rejects = parsing.records_as_rejects(flagged.where("is_late"), versioning.LATE)
    _mark_processed_and_quarantine(
        tx, parsed.where(parsing.is_snapshot()), late_rejects
    )
    return flagged


def to_on_time_upserts(flagged: DataFrame) -> DataFrame:
    """Convert the on-time records from :func:`accept_records` to asset upserts."""
    return parsing.records_as_upserts(flagged.where(~col("is_late"))).withColumn(
        "seq", col("version_seq")
    )


def store_snapshots(
    tx: Transaction, parsed: DataFrame, watermarks: DataFrame | None = None
) -> DataFrame:
    """Merge on-time snapshot records into the asset history, and return all records with an ``is_late`` flag."""
    assets = prune_to_batch(
        tx.read(ASSETS), parsing.snapshot_records(parsed), ["asset_id"]
    )
    flagged = accept_records(tx, parsed, assets, watermarks)
    merge_changes(tx, to_on_time_upserts(flagged), assets)
    return flagged


def store_charts(tx: Transaction, parsed: DataFrame, batch_time: Instant) -> DataFrame:
    """Append and return the chart points that are not yet in the warehouse."""
    _mark_processed_and_quarantine(tx, parsed.where(~parsing.is_snapshot()))
    return store_points(tx, parsing.chart_points(parsed), batch_time, _ARRIVAL_ORDER)


def store_sources(tx: Transaction, registrations: DataFrame) -> None:
    """Append the providers that are not yet registered."""
    tx.meanwhile(
        tx.append,
        DATASOURCES,
        registry.find_new_sources(registrations, tx.read(DATASOURCES)),
    )


def register_sources(warehouse: Warehouse, registrations: DataFrame) -> DataFrame:
    """Register and return new providers, leaving existing entries unchanged."""
    with warehouse.transaction() as tx:
        return tx.append(
            DATASOURCES, registry.find_new_sources(registrations, tx.read(DATASOURCES))
        )


def ingest_snapshots(warehouse: Warehouse, payloads: DataFrame) -> None:
    """Ingest the market snapshots in ``payloads`` as asset versions."""
    with warehouse.transaction() as tx:
        store_snapshots(
            tx, parse_new_payloads(tx, payloads.where(parsing.is_snapshot()))
        )


def ingest_charts(
    warehouse: Warehouse, payloads: DataFrame, batch_time: Instant
) -> DataFrame:
    """Ingest the price charts in ``payloads`` as points, and return the newly appended points.

    The number of new points per asset is recorded in the ``chart_loads`` table.
    """
    with warehouse.transaction() as tx:
        appended = store_charts(
            tx,
            parse_new_payloads(tx, payloads.where(~parsing.is_snapshot())),
            batch_time,
        )
        tx.append(
            CHART_LOADS,
            appended.groupBy(*CHART_LOADS.key).agg(count("*").alias("points")),
        )
    return appended


def build_load_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count rows per core table and provider before and after a load."""

    def union_snapshots(
        table: Table, provider_col: str, time_col: str, is_live: Column
    ) -> DataFrame:
        group_columns = [
            lit(table.name).alias("table_name"),
            col(provider_col).alias("provider"),
        ]
        return union_by_name(
            before.read(table).select(*group_columns),
            after.read(table).select(
                *group_columns, col(time_col).alias("time"), is_live.alias("is_live")
            ),
        )

    is_not_deleted = ~col("is_deleted")
    combined = union_by_name(
        union_snapshots(DATASOURCES, "data_source_id", "registered_at", lit(True)),
        union_snapshots(
            ASSETS, "source_id", "valid_from", is_not_deleted & col("valid_to").isNull()
        ),
        union_snapshots(TIMESERIES, "data_source_id", "ts", is_not_deleted),
    )
    return combined.groupBy("table_name", "provider").agg(
        count_if(isnull("is_live")).alias("rows_before"),
        count("is_live").alias("rows_after"),
        count_if("is_live").alias("live_rows"),
        F.max("time").alias("latest_time"),
    )


def run_ingestion(
    landing: Landing, warehouse: Warehouse, batch_time: Instant
) -> DataFrame:
    """Run all three stages on new deliveries, and return the report from :func:`build_load_report`."""
    before = warehouse.set_up().snapshot()
    with new_deliveries(landing, warehouse, "source_registrations", "payloads") as (
        registrations,
        payloads,
    ):
        with warehouse.transaction() as tx:
            store_sources(tx, registrations)
            parsed = parse_new_payloads(tx, payloads)
            store_snapshots(tx, parsed)
            tx.commit()
            store_charts(tx, parsed, batch_time)
    publish_new_points(warehouse, landing)
    return build_load_report(before, warehouse.snapshot())
