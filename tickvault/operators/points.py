"""Write semantics of the points table: first write wins per key, and rows are never hard-deleted."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when

from tickvault.functions.numbers import finite_or_null
from tickvault.functions.times import Instant, timestamp_literal
from tickvault.scaling.keyed import first_per_key, join_lookup, prune_to_batch
from tickvault.scaling.timeline import Timeline, first_before
from tickvault.schemas import FEED_SEQ, POINT_KEY

# Reserved columns populated by the warehouse. Feeds must not send them as measures.
_METADATA_COLUMNS = ("point_id", "ingested_at", "is_deleted", FEED_SEQ)
_MEASURE_NAME_PATTERN = re.compile(r"[a-z]\w*")


def has_timestamp() -> Column:
    """Return whether an incoming point has the timestamp required for its key."""
    return col("ts").isNotNull()


def validate_measure_names(batch: DataFrame) -> None:
    """Raise ValueError if a measure name collides with a key or metadata column, or is not a simple identifier."""
    names = [name.lower() for name in batch.columns]
    conflicts = {
        name for name in names if name in _METADATA_COLUMNS or names.count(name) > 1
    }
    invalid_names = sorted(
        conflicts
        | {name for name in names if not _MEASURE_NAME_PATTERN.fullmatch(name)}
    )
    if invalid_names:
        raise ValueError(f"measures must not be named {', '.join(invalid_names)}")


def deduplicate_new_points(
    batch: DataFrame, stored: DataFrame, order_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row to arrive for each key not already in ``stored``.

    Soft-deleted rows count as existing keys, so resending a retracted point does not restore it.
    """
    timestamped = batch.where(has_timestamp())
    existing_keys = (
        prune_to_batch(stored, timestamped, POINT_KEY).select(*POINT_KEY).distinct()
    )
    return first_per_key(timestamped, POINT_KEY, order_cols).join(
        existing_keys, list(POINT_KEY), "left_anti"
    )


def prepare_points_to_append(
    batch: DataFrame,
    stored: DataFrame,
    batch_time: Instant,
    order_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Apply :func:`deduplicate_new_points` and add ingestion metadata for ``batch_time``, keeping all columns."""
    new_points = deduplicate_new_points(batch, stored, order_cols)
    return new_points.withColumns(
        {"ingested_at": timestamp_literal(batch_time), "is_deleted": lit(False)}
    )


def mark_retractions(points: DataFrame, retractions: DataFrame) -> DataFrame:
    """Soft-delete points with a retracted key, setting ``newly_retracted`` on those not already deleted."""
    keys = (
        retractions.select(*POINT_KEY)
        .dropna()
        .distinct()
        .withColumn("_asked", lit(True))
    )
    has_retraction = isnotnull("_asked")
    is_deleted = col("is_deleted")
    flags = {
        "is_deleted": is_deleted | has_retraction,
        "newly_retracted": has_retraction & ~is_deleted,
    }
    return join_lookup(points, keys, POINT_KEY).withColumns(flags).drop("_asked")


def deduplicate_points(points: DataFrame) -> DataFrame:
    """Keep the first row written for each key, and count its duplicates in ``copies_dropped``."""
    return first_per_key(
        points, POINT_KEY, ["point_id"], (count("*") - 1).alias("copies_dropped")
    )


def ignored_corrections(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming points that are dropped as duplicates but differ in value from the first write.

    Stored and incoming writes for each key are sorted into one timeline, so each row is shuffled once.
    """
    measures = [finite_or_null(col(name)).alias(name) for name in ("close", "volume")]
    incoming = batch.dropna(subset=list(POINT_KEY))

    def select_writes(
        df: DataFrame, is_new: bool, seq_col: str, is_retracted: Column
    ) -> DataFrame:
        return df.select(
            *POINT_KEY,
            lit(is_new).alias("is_new"),
            col(seq_col).alias("number"),
            is_retracted.alias("is_retracted"),
            *measures,
        )

    existing = select_writes(
        prune_to_batch(stored, incoming, POINT_KEY),
        False,
        "point_id",
        col("is_deleted"),
    )
    order_cols = ("is_new", "number", "is_retracted", "close", "volume")
    timeline = Timeline.of(
        existing.unionByName(select_writes(incoming, True, "seq", lit(False))),
        POINT_KEY,
        order_cols,
    )
    values_differ = struct("close", "volume") != struct("kept.close", "kept.volume")
    return (
        timeline.scan(kept=first_before(struct(*order_cols)))
        .rows.where(col("is_new") & isnotnull("kept") & values_differ)
        .select(
            col("number").alias("seq"),
            *POINT_KEY,
            when(col("kept.is_new"), "batch").otherwise("stored").alias("kept_from"),
            col("kept.is_retracted").alias("kept_is_retracted"),
            col("kept.close").alias("kept_close"),
            col("close").alias("offered_close"),
            col("kept.volume").alias("kept_volume"),
            col("volume").alias("offered_volume"),
        )
        .distinct()
    )
