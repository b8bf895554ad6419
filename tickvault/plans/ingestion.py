"""Queries that parse and load provider responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tickvault.functions.times import Instant
from tickvault.functions.versions import current_price, version_rank
from tickvault.jobs import ingestion, reports, update
from tickvault.operators import payloads
from tickvault.operators.history import number_versions
from tickvault.plans import BATCH_TIME
from tickvault.scaling.keyed import union_by_name
from tickvault.schemas import POINT_KEY, TRACKED_TEXT_FIELDS
from tickvault.sources.dataset import (
    read_table,
    create_scratch_landing,
    create_scratch_warehouse,
)
from tickvault.sources.tables import ASSETS, CORE_TABLES, REJECTED_PAYLOADS, TIMESERIES


def parse_market_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten snapshot payloads into typed asset records, one per valid snapshot entry."""
    snapshots = read_table(spark, data_dir, "payloads").where(payloads.is_snapshot())
    return payloads.snapshot_records(payloads.inspect_payloads(snapshots))


def parse_market_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten chart payloads into typed points, pairing prices and volumes by position."""
    charts = read_table(spark, data_dir, "payloads").where(~payloads.is_snapshot())
    return payloads.chart_points(payloads.inspect_payloads(charts))


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid payload bodies, records and price entries, and return the rejection reasons."""
    inspected = payloads.inspect_payloads(read_table(spark, data_dir, "payloads"))
    with create_scratch_warehouse(spark, data_dir).transaction() as tx:
        quarantined = tx.append(REJECTED_PAYLOADS, payloads.select_rejects(inspected))
    return quarantined.select("seq", "pos", "data_source_id", "kind", "reason")


def ingest_market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge landed snapshots into the version history and return the full updated history."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS)
    ingestion.ingest_snapshots(warehouse, _read_landed_payloads(spark, data_dir))
    return number_versions(warehouse.read(ASSETS)).select(
        "asset_id",
        "version_no",
        *TRACKED_TEXT_FIELDS,
        current_price(),
        "source_id",
        "valid_from",
        "valid_to",
        "is_deleted",
    )


def ingest_market_chart(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Append and return the points from landed charts that are not already stored."""
    warehouse = create_scratch_warehouse(spark, data_dir, TIMESERIES)
    appended = ingestion.ingest_charts(
        warehouse, _read_landed_payloads(spark, data_dir), batch_time
    )
    return appended.select(*POINT_KEY, "close", "volume", "ingested_at", "is_deleted")


def ingest_run(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Run the full ingestion job and return before and after row counts per table and provider."""
    landing = create_scratch_landing(
        spark, data_dir, "source_registrations", "payloads"
    )
    warehouse = create_scratch_warehouse(spark, data_dir, *CORE_TABLES)
    return ingestion.run_ingestion(landing, warehouse, batch_time)


def update_warehouse(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Apply all five feeds in one run and report each asset's change counts and current state."""
    landing = create_scratch_landing(spark, data_dir, *update.FEEDS)
    return update.update_warehouse(
        landing, create_scratch_warehouse(spark, data_dir, *CORE_TABLES), batch_time
    )


def ingest_first_load(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Fill an empty warehouse from the landed responses, and sum up what it holds of each asset."""
    landing = create_scratch_landing(
        spark, data_dir, "source_registrations", "payloads"
    )
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingestion.run_ingestion(landing, warehouse, batch_time)
    version_struct = struct(
        version_rank().alias("rank"), "symbol", "description"
    ).alias("version")
    loaded_rows = union_by_name(
        warehouse.read(ASSETS).select("asset_id", version_struct),
        warehouse.read(TIMESERIES).select("asset_id", "ts"),
    )
    return loaded_rows.groupBy("asset_id").agg(
        F.max("version")["symbol"].alias("symbol"),
        F.max("version")["description"].alias("description"),
        count("version").alias("version_count"),
        count("ts").alias("point_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def ingest_and_report(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Ingest landed charts and return the updated percent change and forecast for each series."""
    warehouse = create_scratch_warehouse(spark, data_dir, TIMESERIES)
    return reports.ingest_and_report(
        warehouse, _read_landed_payloads(spark, data_dir), batch_time
    )


def _read_landed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return create_scratch_landing(spark, data_dir, "payloads").read("payloads")
