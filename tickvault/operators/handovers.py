"""Flatten a version history into transitions: the timestamps at which the effective version changes.

In a consistent history these are just the version start times. Interrupted, concurrent and backdated
writes leave two kinds of non-contiguous version. A version *overlaps* if the next starts before it
ends, and leaves a *gap* if it ends before the next starts. During a gap, lookups fall back to the
latest overlapping version that is still valid, if any, and fall back again when that one ends.

Fallbacks are resolved from the non-contiguous versions alone, without comparing them pairwise,
however deeply their intervals nest. Times are epoch microseconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from tickvault.functions.blocks import blocks_containing, split_range_into_blocks
from tickvault.scaling.keyed import join_lookup
from tickvault.scaling.scratch import materialize, materialize_if_expensive
from tickvault.scaling.timeline import Timeline, count_before, lead_value, last_before

# Sentinel end time for open versions, later than any timestamp in use.
END_OF_TIME = 1 << 62

# Boundary event types, in tie-break order for equal timestamps. _LULL marks the start of a gap.
_LULL, _STOP, _START = range(3)


def _find_non_contiguous_versions(intervals: DataFrame) -> DataFrame:
    """Return the versions that do not end exactly where the next one starts."""
    timeline = Timeline.of(intervals, ["asset_id"], ["start", "seq"])
    with_next = timeline.scan(next_start=lead_value(col("start"))).rows
    with_next = with_next.withColumn(
        "next_start", coalesce("next_start", lit(END_OF_TIME))
    )
    return with_next.where(col("stop") != col("next_start"))


def _build_boundary_events(non_contiguous: DataFrame) -> DataFrame:
    """Build events for gap starts and both boundaries of overlapping versions, and number the fallbacks.

    ``is_fallback`` is true when a gap starts or a version ends within a gap. ``number`` is the
    1-based index, per asset, of the first fallback at or after the event.
    """

    def build_event(time_col: str, event_type: int) -> Column:
        return struct(col(time_col).alias("at"), lit(event_type).alias("kind"))

    overlaps_next = col("stop") > col("next_start")
    overlap_events = array(build_event("start", _START), build_event("stop", _STOP))
    event_array = when(overlaps_next, overlap_events).otherwise(
        array(build_event("stop", _LULL))
    )
    rank = struct("start", "seq").alias("rank")
    events = non_contiguous.select(
        "asset_id", rank, "next_start", "version", inline(event_array)
    )

    is_gap_start = col("kind") == _LULL
    is_fallback = is_gap_start | coalesce(col("at") < col("lull_end"), lit(False))
    numbered = (
        Timeline.of(events, ["asset_id"], ["at", "kind", "rank"])
        .scan(lull_end=last_before(when(is_gap_start, col("next_start"))))
        .scan(number=count_before(is_fallback))
    )
    return numbered.rows.withColumns(
        {"number": col("number") + 1, "is_fallback": is_fallback}
    )


def _resolve_fallbacks(events: DataFrame) -> DataFrame:
    """Find the highest-ranked valid version at each fallback by joining on blocks of fallback numbers."""
    fallback_number = col("number")
    max_rank_per_block = (
        events.where(col("kind") != _LULL)
        .groupBy("asset_id", "rank")
        .agg(F.min(fallback_number).alias("first"), F.max(fallback_number).alias("end"))
        .where(col("first") < col("end"))
        .withColumn("block", explode(split_range_into_blocks(col("first"), col("end"))))
        .groupBy("asset_id", "block")
        .agg(F.max("rank").alias("rank"))
    )
    containing_block = explode(blocks_containing(fallback_number)).alias("block")
    fallback_blocks = events.where("is_fallback").select(
        "asset_id", "at", fallback_number.alias("turn"), containing_block
    )
    max_rank_per_fallback = (
        join_lookup(fallback_blocks, max_rank_per_block, ["asset_id", "block"])
        .groupBy("asset_id", "at", "turn")
        .agg(F.max("rank").alias("rank"))
    )
    versions = events.where(col("kind") == _START).select("asset_id", "rank", "version")
    return max_rank_per_fallback.join(versions, ["asset_id", "rank"], "left").drop(
        "rank"
    )


def build_version_transitions(assets: DataFrame) -> DataFrame:
    """Return ``asset_id``, ``at``, ``turn`` and the ``version`` struct effective from that time.

    The version is null when none is valid. For transitions at the same time, the highest ``turn`` applies.
    """
    intervals = assets.select(
        "asset_id",
        unix_micros("valid_from").alias("start"),
        coalesce(unix_micros("valid_to"), lit(END_OF_TIME)).alias("stop"),
        "seq",
        struct(*[name for name in assets.columns if name != "asset_id"]).alias(
            "version"
        ),
    ).where(col("start") < col("stop"))
    start_transitions = intervals.withColumnsRenamed(
        {"start": "at", "seq": "turn"}
    ).drop("stop")
    events = materialize(
        _build_boundary_events(
            materialize_if_expensive(_find_non_contiguous_versions(intervals))
        )
    )
    return start_transitions.unionByName(
        materialize_if_expensive(_resolve_fallbacks(events))
    )
