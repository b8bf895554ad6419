"""Apply upserts and deletes to a Type 2 slowly changing dimension (SCD2) with tombstones.

Whether a change takes effect depends only on the previous change: after any upsert the asset has
that upsert's fields, and after any delete it is not live. No iteration over changes is needed.
One scan in time order classifies them all, and a second links those that take effect.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickvault.functions.times import Instant, timestamp_literal
from tickvault.functions.versions import (
    comparable_field,
    tracked_fields_struct,
    version_rank,
)
from tickvault.operators.lookups import get_current_versions
from tickvault.scaling.keyed import last_per_key, join_lookup
from tickvault.scaling.timeline import Timeline, lead_value, max_before, lag_value
from tickvault.schemas import (
    INTERNAL_SEQ_RANGE,
    TRACKED_FIELDS,
    VERSION_COLUMNS,
    VERSION_FIELDS,
    VERSION_ORDER,
)

UPSERT = "upsert"
DELETE = "delete"

# Reasons for rejecting a change.
INVALID = "invalid"
LATE = "late"

_EFFECTIVE_OUTCOMES = ("new", "changed", "revived", "deleted")


def is_known_op() -> Column:
    """Return whether a change's ``op`` is supported (upsert or delete)."""
    return col("op").isin(UPSERT, DELETE)


def _change_sort_key() -> Column:
    return struct(col("effective_at").alias("valid_from"), "seq")


def deduplicate_changes(changes: DataFrame, batch_time: Instant) -> DataFrame:
    """Deduplicate changes on ``seq`` and default a null ``effective_at`` to ``batch_time``."""
    timestamped = changes.withColumn(
        "effective_at", coalesce("effective_at", timestamp_literal(batch_time))
    )
    return timestamped.dropDuplicates(["seq"])


def validate_changes(changes: DataFrame, assets: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each change, or null if it can be merged.

    A change is late unless it sorts after every stored version of its asset. Merging a late change
    would create an inverted validity interval; use :func:`rebuild_history` to apply it instead.
    """
    latest_ranks = assets.groupBy("asset_id").agg(F.max(version_rank()).alias("newest"))
    reason = when(~is_known_op(), INVALID).when(
        _change_sort_key() <= col("newest"), LATE
    )
    return join_lookup(changes, latest_ranks, "asset_id").select(
        *changes.columns, reason.alias("reason")
    )


def flag_late_records(
    records: DataFrame, assets: DataFrame, watermarks: DataFrame | None = None
) -> DataFrame:
    """Add ``not_before``, the earliest allowed fetch time, and ``is_late`` to each snapshot record.

    A record must be fetched after every stored version of its asset. A live feed also passes its
    ``watermarks``, each asset's ``not_before`` after its last record. Records are then checked in
    arrival order: one is late if an earlier arrival, in any batch, has a later fetch time.
    """
    valid_from_micros = unix_micros("valid_from")
    # A version created by a change ranks above any created by a record at the same timestamp.
    earliest_allowed = timestamp_micros(
        F.max(valid_from_micros + (col("seq") > INTERNAL_SEQ_RANGE[-1]).cast("int"))
    )
    version_bounds = assets.groupBy("asset_id").agg(
        F.max(valid_from_micros).alias("newest"), earliest_allowed.alias("earliest")
    )
    after_latest_version = timestamp_micros(col("newest") + 1)
    if watermarks is None:
        lower_bounds = version_bounds.select(
            "asset_id", after_latest_version.alias("not_before")
        )
        with_watermark = join_lookup(records, lower_bounds, "asset_id")
    else:
        lower_bound = greatest(coalesce("not_before", after_latest_version), "earliest")
        lower_bounds = version_bounds.join(watermarks, "asset_id", "full").select(
            "asset_id", lower_bound.alias("not_before")
        )
        arrival_timeline = Timeline.of(records, ["asset_id"], ["seq", "pos"])
        with_prior_max = arrival_timeline.scan(ahead=max_before(col("fetched_at"))).rows
        with_watermark = join_lookup(with_prior_max, lower_bounds, "asset_id")
        with_watermark = with_watermark.withColumn(
            "not_before", greatest("not_before", "ahead")
        ).drop("ahead")
    is_late = coalesce(col("fetched_at") < col("not_before"), lit(False))
    return with_watermark.withColumn("is_late", is_late)


def compute_fetch_watermarks(flagged_records: DataFrame) -> DataFrame:
    """Return the per-asset watermarks to pass to :func:`flag_late_records` for the next batch."""
    watermark = F.max(greatest("not_before", "fetched_at"))
    return flagged_records.groupBy("asset_id").agg(watermark.alias("not_before"))


def _classify_changes(changes: DataFrame, seeds: DataFrame | None) -> Timeline:
    """Add the prior state that :func:`_outcome` needs. A seed is an asset's starting version."""
    change_rows = changes.select(
        "asset_id",
        col("effective_at").alias("valid_from"),
        "seq",
        *VERSION_FIELDS,
        (col("op") == DELETE).alias("is_deleted"),
        lit(False).alias("is_seed"),
    )
    rows = change_rows
    if seeds is not None:
        rows = change_rows.unionByName(
            seeds.withColumn("is_seed", lit(True)).select(*change_rows.columns)
        )
    is_deleted = col("is_deleted")
    return Timeline.of(rows, ["asset_id"], VERSION_ORDER, gauge=change_rows).scan(
        before=lag_value(struct(is_deleted, tracked_fields_struct().alias("state"))),
        existed=max_before(col("is_seed") | ~is_deleted),
    )


def _outcome() -> Column:
    was_live = ~col("before.is_deleted")
    is_unchanged = tracked_fields_struct() == col("before.state")
    return (
        when(col("is_deleted"), when(was_live, "deleted").otherwise("ignored"))
        .when(was_live, when(is_unchanged, "unchanged").otherwise("changed"))
        .when(col("existed"), "revived")
        .otherwise("new")
    )


def compute_change_outcomes(
    validated_changes: DataFrame, assets: DataFrame
) -> DataFrame:
    """Return the ``outcome`` a merge would have for each change from :func:`validate_changes`."""
    reason = col("reason")
    classified = _classify_changes(
        validated_changes.where(reason.isNull()), get_current_versions(assets)
    ).rows
    accepted = classified.where(~col("is_seed")).select(
        "seq",
        "asset_id",
        col("valid_from").alias("effective_at"),
        _outcome().alias("outcome"),
    )
    rejected = validated_changes.where(reason.isNotNull()).withColumnRenamed(
        "reason", "outcome"
    )
    return accepted.unionByName(rejected.select(*accepted.columns))


def chain_versions(changes: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Apply deduplicated, valid changes in time order, after at most one seed version per asset.

    Returns the seeds (``is_seed``) and the new versions, each ending where the next begins, with
    the previous version's ``seq`` as ``replaced_seq``. A tombstone copies the version it closes,
    including its provider. No-op changes are dropped first, so they can't affect the tombstone.
    """
    is_seed = col("is_seed")
    linked = (
        _classify_changes(changes, seeds)
        .where(is_seed | _outcome().isin(*_EFFECTIVE_OUTCOMES))
        .scan(
            replaced=lag_value(struct("seq", *VERSION_FIELDS)),
            valid_to=lead_value(col("valid_from")),
        )
    )
    is_new_tombstone = col("is_deleted") & ~is_seed
    fields = {
        name: when(is_new_tombstone, col("replaced")[name]).otherwise(col(name))
        for name in VERSION_FIELDS
    }
    return linked.rows.withColumns(fields).select(
        *VERSION_COLUMNS, "is_seed", col("replaced.seq").alias("replaced_seq")
    )


def compute_history_delta(changes: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the rows that accepted changes update or insert: closed versions and their successors."""
    chained = chain_versions(changes, get_current_versions(assets))
    return chained.where(~col("is_seed") | col("valid_to").isNotNull())


def versions_as_changes(assets: DataFrame) -> DataFrame:
    """Convert each version back into the change that created it."""
    op = when(col("is_deleted"), DELETE).otherwise(UPSERT)
    effective_at = col("valid_from").alias("effective_at")
    return assets.select(
        "seq", op.alias("op"), effective_at, "asset_id", *VERSION_FIELDS
    )


def rebuild_history(changes: DataFrame, assets: DataFrame) -> DataFrame:
    """Rebuild the full history from stored versions and deduplicated changes, including late ones."""
    new_changes = changes.where(is_known_op()).join(assets, "seq", "left_anti")
    change_log = versions_as_changes(assets)
    return chain_versions(
        change_log.unionByName(new_changes.select(*change_log.columns))
    ).select(*VERSION_COLUMNS)


def revise_history(
    new_changes: DataFrame, change_log: DataFrame, history: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply possibly late changes incrementally, replaying from each asset's earliest new change.

    ``change_log`` holds all changes, including ``new_changes``; ``history`` was built without the
    new ones. Returns the revised versions, starting at each asset's last unaffected version, and
    the stored versions they replace.
    """
    earliest = col("earliest")
    replay_starts = new_changes.groupBy("asset_id").agg(
        F.min(_change_sort_key()).alias("earliest")
    )
    stored_versions = join_lookup(history, replay_starts, "asset_id", "inner")
    seeds = last_per_key(
        stored_versions.where(version_rank() < earliest), ["asset_id"], VERSION_ORDER
    )
    changes_to_replay = join_lookup(
        change_log, replay_starts, "asset_id", "inner"
    ).where(_change_sort_key() >= earliest)
    revised_versions = chain_versions(changes_to_replay, seeds).select(*VERSION_COLUMNS)
    return revised_versions, seeds.unionByName(
        stored_versions.where(version_rank() >= earliest)
    ).select(*VERSION_COLUMNS)


def preview_upserts(changes: DataFrame, assets: DataFrame) -> DataFrame:
    """Compare each asset's latest upsert (by ``seq``) with its current version, field by field."""
    upserts = changes.where(col("op") == UPSERT).select(
        "asset_id", "seq", *TRACKED_FIELDS
    )
    current_versions = get_current_versions(assets).select(
        "asset_id", struct("seq", "is_deleted", *TRACKED_FIELDS).alias("current")
    )
    current = col("current")
    outcome = (
        when(current.isNull(), "new")
        .when(current["is_deleted"], "revived")
        .when(tracked_fields_struct() == tracked_fields_struct(current), "unchanged")
        .otherwise("changed")
    )
    diff_flags = {
        f"{name}_differs": ~comparable_field(name).eqNullSafe(
            comparable_field(name, current)
        )
        for name in TRACKED_FIELDS
    }
    return (
        last_per_key(upserts, ["asset_id"], ["seq"])
        .join(current_versions, "asset_id", "left")
        .select(
            "asset_id",
            col("seq").alias("change_seq"),
            current["seq"].alias("current_seq"),
            outcome.alias("outcome"),
            *[
                when(current.isNotNull(), flag).alias(name)
                for name, flag in diff_flags.items()
            ],
        )
    )
