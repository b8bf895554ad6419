"""Reports that join price series with their instruments and providers.

Points are always aggregated to one row per series before being joined to another table.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tickvault.functions.numbers import change_direction
from tickvault.functions.times import Instant, timestamp_literal
from tickvault.functions.versions import version_rank
from tickvault.operators.forecasts import compute_change_and_forecast
from tickvault.operators.lookups import get_live_assets, prune_version_columns
from tickvault.operators.registry import with_registration
from tickvault.operators.series import filter_visible
from tickvault.operators.trends import (
    summaries_to_trends,
    summarize_series,
    compute_trends,
)
from tickvault.scaling.keyed import join_lookup, union_by_name
from tickvault.scaling.scratch import materialize
from tickvault.scaling.timeline import Timeline, row_index
from tickvault.schemas import POINT_KEY, SERIES_KEY


def build_market_overview(
    assets: DataFrame, points: DataFrame, datasources: DataFrame
) -> DataFrame:
    """Return the change and forecast for each series of each live asset. Assets with no series get one row."""
    series = with_registration(compute_change_and_forecast(points), datasources)
    live_assets = get_live_assets(
        prune_version_columns(assets, "symbol", "instrument_class")
    )
    return live_assets.join(series, "asset_id", "left").select(
        *SERIES_KEY,
        "symbol",
        "instrument_class",
        "source_name",
        zeroifnull("point_count").alias("point_count"),
        "pct_change",
        "predicted_next_close",
    )


def top_movers(
    assets: DataFrame, points: DataFrame, start: Instant, end: Instant, top_n: int = 10
) -> DataFrame:
    """Rank each provider's biggest gainers and losers in ``[start, end)`` among the live assets.

    Spark applies the rank limit within each partition before the shuffle, so even a provider with
    most of the series shuffles only its top rows from each partition.
    """
    in_period = points.where(
        (col("ts") >= timestamp_literal(start)) & (col("ts") < timestamp_literal(end))
    )
    change = col("pct_change")
    movers = (
        compute_trends(in_period)
        .where(change != 0)
        .withColumn("direction", change_direction(change))
    )
    rank_window = Window.partitionBy("data_source_id", "direction").orderBy(
        F.abs(change).desc(), "asset_id"
    )
    return (
        join_lookup(
            movers,
            get_live_assets(prune_version_columns(assets, "symbol")),
            "asset_id",
            "inner",
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select(
            "data_source_id", "direction", "place", "asset_id", "symbol", "pct_change"
        )
    )


def _rollup_groups() -> Column:
    """Return the three rollup keys of a series as structs, which makes joins on their fields null-safe."""

    def build_group_key(level: str, *group_cols: str) -> Column:
        key_fields = [
            (col(name) if name in group_cols else lit(None).cast("string")).alias(name)
            for name in ("instrument_class", "region")
        ]
        return struct(lit(level).alias("group_level"), *key_fields)

    return array(
        build_group_key("region", "instrument_class", "region"),
        build_group_key("class", "instrument_class"),
        build_group_key("total"),
    )


def compute_market_breadth(assets: DataFrame, points: DataFrame) -> DataFrame:
    """Count rising, falling and flat series of live assets by class and region, with subtotals.

    The median change is exact. Spark's built-in median would buffer each group, including the grand
    total, in one task's memory, so the changes are ranked on a timeline and the middle values averaged.
    """
    live_assets = get_live_assets(
        prune_version_columns(assets, "instrument_class", "region")
    )
    trends = join_lookup(
        summaries_to_trends(summarize_series(points), rounded=False),
        live_assets,
        "asset_id",
        "inner",
    )
    trends = materialize(
        trends.select(*SERIES_KEY, "pct_change", "instrument_class", "region")
    )
    members = trends.select(
        explode(_rollup_groups()).alias("group"), "pct_change", *SERIES_KEY
    )

    change = col("pct_change")
    counts = members.groupBy("group").agg(
        count("*").alias("series_count"),
        *[
            count_if(change_direction(change) == direction).alias(f"{direction}_count")
            for direction in ("up", "down", "flat")
        ],
        count(change).alias("changes"),
    )
    ranked = Timeline.of(
        members.where(change.isNotNull()), ["group"], ["pct_change", *SERIES_KEY]
    )
    medians = (
        join_lookup(ranked.scan(pos=row_index()).rows, counts, "group", "inner")
        .where(F.abs(2 * col("pos") + 1 - col("changes")) <= 1)
        .groupBy("group")
        .agg(avg(change).alias("median_pct_change"))
    )
    return (
        counts.join(medians, "group", "left")
        .select("group.*", "*")
        .drop("group", "changes")
    )


def orphan_series(
    assets: DataFrame, points: DataFrame, datasources: DataFrame
) -> DataFrame:
    """Find the series whose asset is not live or whose provider is not registered."""
    is_deleted = max_by("is_deleted", when(col("valid_to").isNull(), version_rank()))
    state = (
        when(is_deleted.isNull(), "closed")
        .when(is_deleted, "deleted")
        .otherwise("live")
    )
    asset_states = assets.groupBy("asset_id").agg(state.alias("asset_state"))
    series = filter_visible(points).groupBy(*SERIES_KEY)
    series_stats = series.agg(
        count("*").alias("point_count"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return (
        with_registration(
            join_lookup(series_stats, asset_states, "asset_id"), datasources
        )
        .fillna({"asset_state": "unknown"})
        .where((col("asset_state") != "live") | ~col("source_registered"))
        .select(
            *SERIES_KEY,
            "asset_state",
            "source_registered",
            "point_count",
            "first_ts",
            "last_ts",
        )
    )


def count_records_per_asset(assets: DataFrame, points: DataFrame) -> DataFrame:
    """Count each asset's versions and points to detect loads that dropped or duplicated records."""
    writes_per_key = points.groupBy(*POINT_KEY).agg(count("*").alias("writes"))
    versions = assets.select("asset_id", col("valid_to").isNull().alias("is_open"))
    return (
        union_by_name(versions, writes_per_key)
        .groupBy("asset_id")
        .agg(
            count("is_open").alias("version_count"),
            count_if("is_open").alias("open_versions"),
            zeroifnull(F.sum("writes")).alias("point_count"),
            count("writes").alias("point_keys"),
        )
    )
