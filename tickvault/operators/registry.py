"""Data provider registry and per-provider provenance statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, zeroifnull

from tickvault.scaling.keyed import first_per_key, union_by_name
from tickvault.schemas import SERIES_KEY


def find_new_sources(registrations: DataFrame, datasources: DataFrame) -> DataFrame:
    """Return a registry row for each unregistered provider, built from its first registration request."""
    first_registrations = first_per_key(registrations, ["data_source_id"], ["seq"])
    return first_registrations.join(datasources, "data_source_id", "left_anti").select(
        "data_source_id",
        "name",
        "source_type",
        "base_url",
        col("requested_at").alias("registered_at"),
    )


def get_requested_sources(requests: DataFrame, datasources: DataFrame) -> DataFrame:
    """Return the registry row for each distinct provider in ``requests``."""
    requested_ids = requests.select("data_source_id").distinct()
    return datasources.join(requested_ids, "data_source_id", "left_semi")


def with_registration(df: DataFrame, datasources: DataFrame) -> DataFrame:
    """Add the provider's ``source_name`` and a ``source_registered`` flag."""
    source_lookup = datasources.select(
        "data_source_id",
        col("name").alias("source_name"),
        lit(True).alias("source_registered"),
    )
    joined = df.join(source_lookup, "data_source_id", "left")
    return joined.withColumn("source_registered", isnotnull("source_registered"))


def summarize_provenance(
    datasources: DataFrame, assets: DataFrame, points: DataFrame
) -> DataFrame:
    """Count asset versions, points and series per provider, including unregistered providers."""
    series_stats = points.groupBy(*SERIES_KEY).agg(
        count("*").alias("points"),
        count_if("is_deleted").alias("retracted"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max("ingested_at").alias("ingested_at"),
    )
    versions = assets.select(
        col("source_id").alias("data_source_id"), lit(1).alias("version")
    )
    registered = datasources.select("data_source_id", "name", lit(1).alias("entry"))
    combined = union_by_name(
        series_stats, versions.where(isnotnull("data_source_id")), registered
    )
    return combined.groupBy("data_source_id").agg(
        (count("entry") > 0).alias("is_registered"),
        F.max("name").alias("name"),
        count("version").alias("version_count"),
        zeroifnull(F.sum("points")).alias("point_count"),
        zeroifnull(F.sum("retracted")).alias("retracted_count"),
        count("asset_id").alias("series_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
