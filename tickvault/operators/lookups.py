"""Query the version history: current versions, point-in-time snapshots and per-row as-of joins.

A history may have gaps, overlaps and several open versions. One rule resolves them all: of the
versions whose interval ``[valid_from, valid_to)`` contains the timestamp, the one with the greatest
``(valid_from, seq)`` is effective. Tombstones are treated like any other version.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, unix_micros

from tickvault.functions.times import Instant, timestamp_literal
from tickvault.functions.versions import asset_state, is_valid_at, market_cap
from tickvault.operators.handovers import END_OF_TIME, build_version_transitions
from tickvault.scaling.keyed import last_per_key, prune_to_batch, union_by_name
from tickvault.scaling.timeline import Timeline, last_before
from tickvault.schemas import VERSION_ORDER


def get_available_assets(
    assets: DataFrame, instrument_class: str | None = None
) -> DataFrame:
    """Return every open, non-deleted version, optionally filtered by instrument class."""
    available = assets.where(col("valid_to").isNull() & ~col("is_deleted"))
    return (
        available.where(col("instrument_class") == instrument_class)
        if instrument_class
        else available
    )


def get_current_versions(assets: DataFrame) -> DataFrame:
    """Return the open version of each asset that has one, even if it is a tombstone."""
    return last_per_key(
        assets.where(col("valid_to").isNull()), ["asset_id"], VERSION_ORDER
    )


def get_versions_as_of(assets: DataFrame, as_of: Instant) -> DataFrame:
    """Return the version of each asset effective at ``as_of``, even if it is a tombstone."""
    return last_per_key(
        assets.where(is_valid_at(timestamp_literal(as_of))), ["asset_id"], VERSION_ORDER
    )


def prune_version_columns(assets: DataFrame, *fields: Column | str) -> DataFrame:
    """Select only ``fields`` and the columns needed to resolve a version.

    Downstream steps pack whole rows into structs, where Spark can no longer prune unused columns.
    """
    return assets.select("asset_id", *VERSION_ORDER, "valid_to", "is_deleted", *fields)


def get_live_assets(assets: DataFrame, as_of: Instant | None = None) -> DataFrame:
    """Return each asset's current version, or its version at ``as_of``, excluding deleted assets."""
    versions = (
        get_versions_as_of(assets, as_of) if as_of else get_current_versions(assets)
    )
    return versions.where(~col("is_deleted"))


def _forward_fill_versions(
    df: DataFrame, transitions: DataFrame, time_col: str, row_id: str
) -> DataFrame:
    transition_rows = transitions.select(
        "asset_id",
        col("at").alias("_at"),
        lit(False).alias("_asks"),
        col("turn").alias("_turn"),
        struct("version").alias("_answer"),
    )
    probe_rows = df.withColumns(
        {
            "_at": coalesce(unix_micros(time_col), lit(END_OF_TIME - 1)),
            "_asks": lit(True),
            "_turn": col(row_id),
        }
    )
    timeline = Timeline.of(
        union_by_name(probe_rows, transition_rows),
        ["asset_id"],
        ["_at", "_asks", "_turn"],
    )
    filled = timeline.scan(_answer=last_before(col("_answer"))).rows
    return filled.where("_asks").select(*df.columns, "_answer.version")


def asof_join(
    df: DataFrame, assets: DataFrame, time_col: str, row_id: str
) -> DataFrame:
    """Add to each row its asset's ``version`` struct as of ``time_col``, or null if there is none.

    A null timestamp matches the current version. ``row_id`` names a unique integer column.

    A range join on the asset would compare each row with every version of that asset. Instead, the
    rows are unioned and sorted with the version transitions, and the version is forward-filled.
    """
    return _forward_fill_versions(
        df, build_version_transitions(assets), time_col, row_id
    )


def lookup_probe_versions(probes: DataFrame, assets: DataFrame) -> DataFrame:
    """Look up the ``version`` for each ``(probe_id, asset_id, t)``, reading only the requested assets."""
    return asof_join(
        probes, prune_to_batch(assets, probes, ["asset_id"]), "t", "probe_id"
    )


def label_handovers(assets: DataFrame) -> DataFrame:
    """Return the version transitions needed for labelling. They can be cached until the history changes."""
    return build_version_transitions(
        prune_version_columns(assets, "symbol", "instrument_class", market_cap())
    )


def label_points(
    points: DataFrame, assets: DataFrame, row_id: str = "point_id"
) -> DataFrame:
    """Label each point with its asset's version as of the point's timestamp, without look-ahead bias."""
    return label_points_from_transitions(points, label_handovers(assets), row_id)


def label_points_from_transitions(
    points: DataFrame, transitions: DataFrame, row_id: str
) -> DataFrame:
    """Label points like :func:`label_points`, using the output of :func:`label_handovers`."""
    return _forward_fill_versions(points, transitions, "ts", row_id).select(
        *points.columns,
        asset_state(col("version.is_deleted")).alias("asset_state"),
        col("version.seq").alias("version_seq"),
        "version.symbol",
        "version.instrument_class",
        "version.market_cap",
    )
