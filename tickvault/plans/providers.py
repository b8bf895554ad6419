"""Queries about data providers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickvault.jobs import ingestion
from tickvault.operators import comparisons, registry, sketches
from tickvault.sources.dataset import read_table, read_tables, create_scratch_warehouse
from tickvault.sources.tables import DATASOURCES


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new providers and return the full registry with an ``is_new`` flag."""
    warehouse = create_scratch_warehouse(spark, data_dir, DATASOURCES)
    new_sources = ingestion.register_sources(
        warehouse, read_table(spark, data_dir, "source_registrations")
    )
    flags = new_sources.select("data_source_id", lit(True).alias("is_new"))
    return (
        warehouse.read(DATASOURCES)
        .join(flags, "data_source_id", "left")
        .fillna({"is_new": False})
    )


def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every registered provider by id and name."""
    return read_table(spark, data_dir, "datasources").select("data_source_id", "name")


def get_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry entry for each provider referenced in the series requests."""
    return registry.get_requested_sources(
        *read_tables(spark, data_dir, "series_requests", "datasources")
    )


def source_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the versions and points from each provider, including unregistered providers."""
    return registry.summarize_provenance(
        *read_tables(spark, data_dir, "datasources", "assets", "timeseries")
    )


def compare_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the differences between providers' daily closes for the same asset."""
    return comparisons.compare_sources(read_table(spark, data_dir, "timeseries"))


def approx_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many assets are priced per provider and month, with totals."""
    return sketches.estimate_source_coverage(read_table(spark, data_dir, "timeseries"))


def approx_ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between event time and ingestion time for each provider."""
    return sketches.estimate_ingestion_lag(read_table(spark, data_dir, "timeseries"))
