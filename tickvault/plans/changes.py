"""Queries that apply, preview or audit changes to the asset version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickvault.functions.times import Instant
from tickvault.functions.versions import current_price
from tickvault.jobs import assets as jobs
from tickvault.operators import versioning
from tickvault.plans import BATCH_TIME
from tickvault.scaling.scratch import materialize
from tickvault.schemas import TRACKED_TEXT_FIELDS
from tickvault.sources.dataset import read_table, read_tables, create_scratch_warehouse
from tickvault.sources.tables import ASSETS


def history_outline(history: DataFrame) -> DataFrame:
    """Select the validity interval, symbol, price and provider of each version."""
    validity_columns = ("valid_from", "valid_to", "is_deleted")
    return history.select(
        "seq", "asset_id", *validity_columns, "symbol", current_price(), "source_id"
    )


def _apply_changes_by_op(
    op: str, spark: SparkSession, data_dir: str, batch_time: Instant
) -> DataFrame:
    changes = read_table(spark, data_dir, "asset_changes").where(col("op") == op)
    return jobs.apply_changes(
        create_scratch_warehouse(spark, data_dir, ASSETS), changes, batch_time
    )


def apply_asset_changes(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Merge upserts and deletes into the version history and return the full updated history."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS)
    jobs.apply_changes(
        warehouse, read_table(spark, data_dir, "asset_changes"), batch_time
    )
    return warehouse.read(ASSETS).select(
        *ASSETS.key,
        "valid_to",
        "is_deleted",
        *TRACKED_TEXT_FIELDS,
        current_price(),
        "source_id",
    )


def upsert_assets(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Merge only the upserts and return the inserted versions."""
    new_versions = _apply_changes_by_op(versioning.UPSERT, spark, data_dir, batch_time)
    return new_versions.select(
        "seq",
        "asset_id",
        "symbol",
        "source_id",
        current_price(),
        "valid_from",
        "valid_to",
        "replaced_seq",
    )


def delete_assets(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Merge only the deletes and return the inserted tombstones."""
    tombstones = _apply_changes_by_op(versioning.DELETE, spark, data_dir, batch_time)
    return tombstones.select(
        "asset_id",
        "seq",
        "valid_from",
        "is_deleted",
        col("replaced_seq").alias("closed_seq"),
        *TRACKED_TEXT_FIELDS,
        "source_id",
        current_price(),
    )


def detect_asset_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview upserts: classify each asset as new, changed, revived or unchanged and flag differing fields."""
    return versioning.preview_upserts(
        *read_tables(spark, data_dir, "asset_changes", "assets")
    )


def asset_change_outcomes(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Report the outcome of each change in the batch: applied, no-op or rejected, with the reason."""
    changes, assets = read_tables(spark, data_dir, "asset_changes", "assets")
    validated = versioning.validate_changes(
        versioning.deduplicate_changes(changes, batch_time), assets
    )
    return versioning.compute_change_outcomes(materialize(validated), assets)


def rebuild_asset_history(
    spark: SparkSession, data_dir: str, batch_time: Instant = BATCH_TIME
) -> DataFrame:
    """Rebuild the history in effective-time order, including late-arriving changes that a merge rejects."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS)
    changes = read_table(spark, data_dir, "asset_changes")
    return history_outline(jobs.rebuild_history(warehouse, changes, batch_time))


def repair_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set each version's `valid_to` to the next version's `valid_from` and flag the repaired rows."""
    repaired = jobs.repair_history(create_scratch_warehouse(spark, data_dir, ASSETS))
    was_repaired = ~col("valid_to").eqNullSafe(col("old_valid_to"))
    return repaired.select(
        "seq", "asset_id", "valid_from", "is_deleted", "old_valid_to", "valid_to"
    ).withColumn("was_repaired", was_repaired)
