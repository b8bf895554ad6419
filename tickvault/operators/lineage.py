"""Group assets that are linked, directly or transitively, by having shared a ticker symbol.

The groups are connected components, found with the alternating large-star/small-star algorithm of
Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never
grows, and a chain of n assets takes about log n iterations rather than n.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    nullif,
    posexplode,
    when,
)

from tickvault.scaling.keyed import join_lookup
from tickvault.scaling.scratch import materialize


def _find_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    min_parents = _find_min_parents(edges).withColumnRenamed("child", "parent")
    joined = join_lookup(edges, min_parents, "parent")
    return joined.select("child", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and attach its other parents to that minimum."""
    new_child = when(col("parent") == col("least"), col("child")).otherwise(
        col("parent")
    )
    joined = join_lookup(edges, _find_min_parents(edges), "child", "inner")
    return joined.select(
        new_child.alias("child"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has no other edge."""
    endpoints = edges.select(posexplode(array("child", "parent")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.where((col("end") == 0) & (col("edges") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node to its root, the minimum node of its component. Roots have no row of their own.

    ``edges`` and the result have the columns ``child`` and ``parent``, with ``parent < child``.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def group_assets_by_symbol(assets: DataFrame) -> DataFrame:
    """Return each asset's group ID (the minimum ``asset_id``) and the group's asset and symbol counts."""
    symbol = nullif(col("symbol"), lit("")).alias("symbol")
    asset_symbols = materialize(assets.select("asset_id", symbol).distinct())
    with_symbol = asset_symbols.where(col("symbol").isNotNull())
    # Linking a symbol's assets to the one with the minimum ID connects them without generating all pairs.
    min_asset_per_symbol = with_symbol.groupBy("symbol").agg(
        F.min("asset_id").alias("parent")
    )
    edges = join_lookup(with_symbol, min_asset_per_symbol, "symbol", "inner").where(
        col("asset_id") != col("parent")
    )
    roots = find_component_roots(edges.select(col("asset_id").alias("child"), "parent"))

    symbol_counts = min_asset_per_symbol.select(
        col("parent").alias("asset_id"), lit(1).alias("owned")
    )
    members = (
        asset_symbols.select("asset_id", lit(0).alias("owned"))
        .unionByName(symbol_counts)
        .groupBy("asset_id")
        .agg(F.sum("owned").alias("owned"))
        .join(roots.withColumnRenamed("child", "asset_id"), "asset_id", "left")
        .select("asset_id", coalesce("parent", "asset_id").alias("group_id"), "owned")
    )
    group_sizes = members.groupBy("group_id").agg(
        count("*").alias("group_assets"), F.sum("owned").alias("group_symbols")
    )
    return join_lookup(members, group_sizes, "group_id", "inner").select(
        "asset_id", "group_id", "group_assets", "group_symbols"
    )
