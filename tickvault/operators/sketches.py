"""Approximate aggregations using mergeable sketches, whose size doesn't grow with the group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    unix_micros,
    xxhash64,
)

from tickvault.functions.times import utc_month
from tickvault.operators.series import filter_priced, filter_visible
from tickvault.schemas import SERIES_KEY


def _percentiles(
    value: Column, percents: Sequence[int], accuracy: int, suffix: str
) -> list[Column]:
    """Build ``pNN_<suffix>`` aggregates; Spark shares one sketch across the identical expressions."""
    estimates = percentile_approx(
        value, [percent / 100 for percent in percents], accuracy
    )
    return [
        estimates[i].alias(f"p{percent:02d}_{suffix}")
        for i, percent in enumerate(percents)
    ]


def estimate_close_quantiles(points: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p5, p50 and p95 close of each series, with rank error within ``n / accuracy``."""
    return (
        filter_priced(points)
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("point_count"),
            *_percentiles(col("close"), (5, 50, 95), accuracy, "close"),
        )
    )


def estimate_ingestion_lag(points: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate ingestion lag percentiles per provider and ingestion month."""
    lag_seconds = (unix_micros("ingested_at") - unix_micros("ts")) / 1e6
    by_month = points.groupBy(
        "data_source_id", utc_month(col("ingested_at")).alias("month_start")
    )
    return by_month.agg(
        count("*").alias("point_count"),
        F.max(lag_seconds).alias("max_lag_seconds"),
        *_percentiles(lag_seconds, (50, 95, 99), accuracy, "lag_seconds"),
    )


def estimate_source_coverage(points: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct asset counts per provider and month, with subtotals and a grand total.

    HyperLogLog sketches are built once, at the finest grain, and unioned for the subtotals.
    The standard error is about ``2 ** (-precision / 2)``, which is 0.8% by default.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    monthly_sketches = (
        filter_visible(points)
        .groupBy("data_source_id", utc_month(col("ts")).alias("month_start"))
        .agg(
            count("*").alias("points"),
            hll_sketch_agg(xxhash64("asset_id"), precision).alias("assets"),
        )
    )
    group_levels = lit(["source_month", "source", "month", "total"])
    return (
        monthly_sketches.cube("data_source_id", "month_start")
        .agg(
            get(group_levels, grouping_id().cast("int")).alias("group_level"),
            F.sum("points").alias("point_count"),
            hll_sketch_estimate(hll_union_agg("assets")).alias("approx_assets"),
        )
        .select(
            "group_level",
            "data_source_id",
            "month_start",
            "point_count",
            "approx_assets",
        )
    )
