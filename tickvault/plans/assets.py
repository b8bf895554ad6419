"""Queries over the instrument version history."""

from pyspark.sql import Column, DataFrame, SparkSession

from tickvault.functions.times import Instant
from tickvault.functions.versions import attribute_count, current_price, market_cap
from tickvault.jobs.answers import run_as_of_lookups
from tickvault.operators import history, lineage, lookups, universe
from tickvault.operators.series import filter_series
from tickvault.schemas import TRACKED_TEXT_FIELDS
from tickvault.sources.dataset import read_table, read_tables, create_scratch_warehouse
from tickvault.sources.tables import ASSETS


def _detail_columns() -> list[Column | str]:
    metrics = [market_cap(), current_price(), attribute_count()]
    return [
        "asset_id",
        "seq",
        *TRACKED_TEXT_FIELDS,
        *metrics,
        "source_id",
        "valid_from",
    ]


def list_assets(
    spark: SparkSession, data_dir: str, instrument_class: str | None = None
) -> DataFrame:
    """List the currently available instruments, optionally filtered by class."""
    available_assets = lookups.get_available_assets(
        read_table(spark, data_dir, "assets"), instrument_class
    )
    return available_assets.select("asset_id", "symbol", "instrument_class")


def current_version(
    spark: SparkSession, data_dir: str, asset_id: str | None = None
) -> DataFrame:
    """Return the current version of one or all assets, including tombstones."""
    versions = lookups.get_current_versions(
        filter_series(read_table(spark, data_dir, "assets"), asset_id)
    )
    return versions.select(*_detail_columns(), "is_deleted")


def version_as_of(
    spark: SparkSession,
    data_dir: str,
    as_of: Instant = "2024-05-01T00:00:00Z",
    asset_id: str | None = None,
) -> DataFrame:
    """Return the version valid at ``as_of`` for one or all assets, including tombstones."""
    versions = lookups.get_versions_as_of(
        filter_series(read_table(spark, data_dir, "assets"), asset_id), as_of
    )
    return versions.select(*_detail_columns(), "valid_to", "is_deleted")


def get_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current or point-in-time asset details for each probe, excluding deleted assets."""
    warehouse = create_scratch_warehouse(spark, data_dir, ASSETS)
    results = run_as_of_lookups(warehouse, read_table(spark, data_dir, "probes"))
    return results.select("probe_id", *_detail_columns(), "valid_to")


def asof_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each probe to the version valid at its timestamp, keeping unmatched probes and tombstones."""
    probes, assets = read_tables(spark, data_dir, "probes", "assets")
    pruned_versions = lookups.prune_version_columns(
        assets, "symbol", "instrument_class", current_price(), "source_id"
    )
    fields = ("seq", "symbol", "instrument_class", "current_price", "source_id")
    validity_fields = ("valid_from", "valid_to", "is_deleted")
    return lookups.lookup_probe_versions(probes, pruned_versions).select(
        *probes.columns, *[f"version.{name}" for name in (*fields, *validity_fields)]
    )


def audit_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each asset's history has exactly one valid version at any time."""
    return history.audit_history(read_table(spark, data_dir, "assets"))


def asset_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field and attribute changes between consecutive versions."""
    changes = history.diff_consecutive_versions(read_table(spark, data_dir, "assets"))
    value_columns = ("old_text", "new_text", "old_number", "new_number")
    return changes.select(
        "seq", "field_name", "asset_id", "valid_from", "change_type", *value_columns
    )


def listing_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each instrument was available, from listing to deletion."""
    return history.listing_periods(read_table(spark, data_dir, "assets"))


def universe_diff(
    spark: SparkSession,
    data_dir: str,
    old: Instant = "2024-04-01",
    new: Instant = "2024-07-01",
) -> DataFrame:
    """Compare the available instruments at two points in time."""
    return universe.universe_diff(read_table(spark, data_dir, "assets"), old, new)


def daily_universe(
    spark: SparkSession,
    data_dir: str,
    first_date: str = "2024-01-01",
    last_date: str = "2024-07-01",
) -> DataFrame:
    """Count available instruments per day and class, including those later delisted."""
    return universe.daily_universe(
        read_table(spark, data_dir, "assets"), first_date, last_date
    )


def attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile attribute frequencies and value ranges for each class of live instruments."""
    pruned_versions = lookups.prune_version_columns(
        read_table(spark, data_dir, "assets"), "instrument_class", "attributes"
    )
    return universe.attribute_profile(lookups.get_live_assets(pruned_versions))


def symbol_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group instruments linked by shared or reassigned ticker symbols."""
    return lineage.group_assets_by_symbol(read_table(spark, data_dir, "assets"))
