"""Point-in-time universe: the instruments available at a given time, even if later delisted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    sequence,
    unix_micros,
    when,
)

from tickvault.functions.numbers import finite_or_null, floor_div
from tickvault.functions.times import MICROS_PER_DAY, Instant, epoch_micros
from tickvault.functions.versions import market_cap, tracked_fields_struct
from tickvault.operators.lookups import get_live_assets
from tickvault.scaling.keyed import last_per_key
from tickvault.schemas import VERSION_ORDER


def universe_diff(assets: DataFrame, old: Instant, new: Instant) -> DataFrame:
    """Classify each asset live at either instant as listed, delisted, changed or unchanged."""

    def get_snapshot(name: str, as_of: Instant) -> DataFrame:
        return get_live_assets(assets, as_of).select(
            "asset_id",
            col("seq").alias(f"{name}_seq"),
            col("symbol").alias(f"{name}_symbol"),
            tracked_fields_struct().alias(name),
        )

    status = (
        when(col("old").isNull(), "listed")
        .when(col("new").isNull(), "delisted")
        .when(col("old") == col("new"), "unchanged")
        .otherwise("changed")
    )
    joined = get_snapshot("old", old).join(get_snapshot("new", new), "asset_id", "full")
    return joined.select(
        "asset_id",
        status.alias("status"),
        "old_seq",
        "old_symbol",
        "new_seq",
        "new_symbol",
    )


def get_daily_live_versions(
    assets: DataFrame,
    first_date: Instant,
    last_date: Instant,
    *fields: Column | str,
    micros_into_day: int = 0,
) -> DataFrame:
    """Return ``seq`` and ``fields`` of each asset's live version at a fixed time on each UTC ``date``.

    Each version is exploded into the dates it covers rather than joined to a calendar. Short-lived
    versions of a frequently updated asset that cover no date are dropped before the shuffle.
    """

    def ceil_to_snapshot_day(ts_col: str) -> Column:
        return -floor_div(micros_into_day - unix_micros(ts_col), MICROS_PER_DAY)

    first_day, last_day = (
        epoch_micros(date) // MICROS_PER_DAY for date in (first_date, last_date)
    )
    start = greatest(ceil_to_snapshot_day("valid_from"), lit(first_day)).cast("int")
    end = least(ceil_to_snapshot_day("valid_to") - 1, lit(last_day)).cast("int")
    daily_versions = assets.where(start <= end).select(
        "asset_id",
        *VERSION_ORDER,
        "is_deleted",
        *fields,
        explode(sequence(start, end)).alias("day"),
    )
    live_versions = last_per_key(
        daily_versions, ["asset_id", "day"], VERSION_ORDER
    ).where(~col("is_deleted"))
    return live_versions.withColumn("date", date_from_unix_date("day")).drop(
        "day", "valid_from", "is_deleted"
    )


def daily_universe(
    assets: DataFrame, first_date: Instant, last_date: Instant
) -> DataFrame:
    """Count live assets and sum their market cap by instrument class at each midnight UTC."""
    live_versions = get_daily_live_versions(
        assets,
        first_date,
        last_date,
        "instrument_class",
        finite_or_null(market_cap()).alias("market_cap"),
    )
    return live_versions.groupBy(
        col("date").alias("as_of_date"), "instrument_class"
    ).agg(
        count("*").alias("asset_count"),
        count("market_cap").alias("valued_count"),
        F.sum("market_cap").alias("total_market_cap"),
    )


def attribute_profile(versions: DataFrame) -> DataFrame:
    """Compute attribute statistics per instrument class. Expects one version per asset."""
    value = finite_or_null(col("value"))
    class_counts = versions.groupBy(col("instrument_class").alias("counted_class")).agg(
        count("*").alias("class_assets")
    )
    profiles = (
        versions.select(
            "instrument_class", explode("attributes").alias("attribute_key", "value")
        )
        .groupBy("instrument_class", "attribute_key")
        .agg(
            count("*").alias("present_count"),
            count(value).alias("valued_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("avg_value"),
        )
    )
    is_same_class = col("instrument_class").eqNullSafe(col("counted_class"))
    return profiles.join(class_counts, is_same_class).select(
        "instrument_class", "attribute_key", "class_assets", *profiles.columns[2:]
    )
