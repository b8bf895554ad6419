"""Run batches of time-range queries without O(requests * points) work.

A range join on the series key would compare every request with every point of its series. Instead,
request bounds are sorted together with the points, and a running count gives the exact index range
of each request. Points on days outside all requested ranges are pruned before the sort.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tickvault.functions.barriers import with_optimizer_barrier
from tickvault.functions.blocks import blocks_containing, split_range_into_blocks
from tickvault.functions.numbers import floor_div
from tickvault.functions.summaries import merge_summaries, summarize
from tickvault.functions.times import MICROS_PER_DAY, epoch_day, parse_instant
from tickvault.operators.series import filter_visible
from tickvault.operators.trends import summaries_to_trends
from tickvault.scaling.keyed import join_lookup, can_broadcast, prune_to_batch
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.scaling.timeline import Timeline, count_before, sum_before
from tickvault.schemas import SERIES_KEY
from tickvault.session import is_small_input, get_shuffle_partitions

# On timestamp ties, lower bounds sort before points and upper bounds after, so both are inclusive.
_LOWER, _POINT, _UPPER = 0, 1, 2
_UNBOUNDED = 1 << 62

# Requests join to points in buckets (runs) of 2**6. One task explodes at most 2**14 buckets of a request (a bundle).
_RUN_BITS = 6
_BUNDLE_BITS = 14


def with_bounds(requests: DataFrame) -> DataFrame:
    """Parse the bounds into ``lower`` and ``upper``; a null or empty string leaves that side unbounded.

    A request with a bound that is not an ISO 8601 date or time gets a rejection ``reason``.
    """

    def is_malformed(raw_col: str, parsed_col: str) -> Column:
        return (col(raw_col) != "") & col(parsed_col).isNull()

    parsed = requests.select(
        "*",
        with_optimizer_barrier(
            lower=parse_instant(col("from_date")), upper=parse_instant(col("to_date"))
        ),
    )
    reason = when(is_malformed("from_date", "lower"), "bad_from_date").when(
        is_malformed("to_date", "upper"), "bad_to_date"
    )
    return parsed.withColumn("reason", reason)


def _merge_intervals(intervals: Column) -> Column:
    """Merge overlapping or adjacent day intervals in a sorted array."""

    def merge_next(merged: Column, interval: Column) -> Column:
        latest = merged[0]
        extended = latest.withField("last", greatest(latest["last"], interval["last"]))
        can_merge = interval["first"] <= latest["last"] + 1
        return when(
            can_merge, array_prepend(F.slice(merged, 2, size(merged)), extended)
        ).otherwise(array_prepend(merged, interval))

    return aggregate(intervals, array(get(intervals, 0)), merge_next)


def _prune_points_to_ranges(points: DataFrame, ranges: DataFrame) -> DataFrame:
    """Filter points to the series and days covered by ``ranges``, without shuffling them.

    The batch's overall bounds are pushed down to the scan. The per-series day intervals, whose count
    is bounded by the number of calendar days, are broadcast if they are small enough.
    """
    start_day, stop_day = (
        floor_div(col(name), MICROS_PER_DAY) for name in ("start", "stop")
    )
    day_ranges = ranges.groupBy(*SERIES_KEY, start_day.alias("first")).agg(
        F.max(stop_day).alias("last")
    )
    intervals = day_ranges.groupBy(*SERIES_KEY).agg(
        sort_array(collect_list(struct("first", "last"))).alias("_spans")
    )
    intervals, (entry_count, key_bytes, min_day, max_day, *asset_id_bounds) = (
        materialize_with_metrics(
            intervals.withColumn("_spans", _merge_intervals(col("_spans"))),
            F.sum(size("_spans") + 1),
            F.sum(octet_length(concat(*SERIES_KEY))),
            F.min(array_min("_spans.first")),
            F.max(array_max("_spans.last")),
            F.min("asset_id"),
            F.max("asset_id"),
        )
    )
    if entry_count is None:
        return points.limit(0)
    points = points.where(col("asset_id").between(*asset_id_bounds))
    start = min_day * MICROS_PER_DAY
    stop = (max_day + 1) * MICROS_PER_DAY
    if start > -_UNBOUNDED:
        points = points.where(col("ts") >= timestamp_micros(lit(start)))
    if stop < _UNBOUNDED:
        points = points.where(col("ts") < timestamp_micros(lit(stop)))
    if not can_broadcast(points.sparkSession, entry_count, key_bytes or 0):
        return prune_to_batch(points, intervals, SERIES_KEY)
    day = epoch_day(col("ts"))
    is_in_range = exists(
        "_spans", lambda interval: day.between(interval["first"], interval["last"])
    )
    return (
        points.join(broadcast(intervals), list(SERIES_KEY))
        .where(is_in_range)
        .drop("_spans")
    )


def interleave_bounds(requests: DataFrame, points: DataFrame) -> Timeline:
    """Sort the lower and upper bounds of each valid request into one timeline with the candidate points."""
    start, stop = col("start"), col("stop")
    ranges = (
        with_bounds(requests)
        .withColumn("start", coalesce(unix_micros("lower"), lit(-_UNBOUNDED)))
        .withColumn("stop", coalesce(unix_micros("upper"), lit(_UNBOUNDED)))
        .where(isnull("reason") & (start <= stop))
    )
    endpoints = array(
        struct(start.alias("_at"), lit(_LOWER).alias("_kind")),
        struct(stop.alias("_at"), lit(_UPPER).alias("_kind")),
    )
    bounds = ranges.select(
        *SERIES_KEY, col("request_id").alias("_id"), inline(endpoints)
    )
    candidate_points = _prune_points_to_ranges(
        filter_visible(points), ranges
    ).withColumns(
        {"_at": unix_micros("ts"), "_kind": lit(_POINT), "_id": col("point_id")}
    )
    merged = candidate_points.unionByName(bounds, allowMissingColumns=True)
    return Timeline.of(merged, SERIES_KEY, ["_at", "_kind", "_id"])


def _get_counter_ranges(bounds: DataFrame, counter: Column) -> DataFrame:
    """Return the counter values at each request's bounds as ``start`` and ``stop``, dropping empty ranges."""
    by_request = bounds.groupBy(*SERIES_KEY, col("_id").alias("request_id"))
    ranges = by_request.agg(F.min(counter).alias("start"), F.max(counter).alias("stop"))
    return ranges.where(col("start") < col("stop"))


def get_points_in_ranges(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the visible points in each requested range, numbered by ``pos`` in chronological order."""
    is_point = col("_kind") == _POINT
    point_index = col("_place")
    timeline = interleave_bounds(requests, points).scan(
        _place=count_before(is_point), _open_ranges=sum_before(_POINT - col("_kind"))
    )
    in_range = timeline.rows.where(~is_point | (col("_open_ranges") > 0))
    indexed = materialize(in_range.drop("_at", "_open_ranges"))

    first_bucket = shiftright("start", _RUN_BITS)
    last_bucket = shiftright(col("stop") - 1, _RUN_BITS)
    bundle_end = least(col("bundle") + ((1 << _BUNDLE_BITS) - 1), last_bucket)
    bundles = _get_counter_ranges(indexed.where(~is_point), point_index).withColumn(
        "bundle", explode(sequence(first_bucket, last_bucket, lit(1 << _BUNDLE_BITS)))
    )
    if not is_small_input(indexed):
        bundles = bundles.repartition(
            get_shuffle_partitions(points.sparkSession), "request_id", "bundle"
        )
    request_buckets = bundles.withColumn(
        "_run", explode(sequence("bundle", bundle_end))
    )
    bucketed_points = indexed.where(is_point).withColumn(
        "_run", shiftright(point_index, _RUN_BITS)
    )
    # Force a sort-merge join: Spark's size estimate ignores explode, so it might broadcast `request_buckets`.
    return (
        bucketed_points.join(request_buckets.hint("merge"), [*SERIES_KEY, "_run"])
        .where((point_index >= col("start")) & (point_index < col("stop")))
        .select(
            "request_id", (point_index - col("start")).alias("pos"), *points.columns
        )
    )


def compute_range_trends(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the trend within each requested range, reading each point once.

    The bounds, numbered from 1, split a series into segments. Segments are pre-aggregated and merged
    into aligned blocks, so each request only merges the few blocks between its two bounds.
    """
    is_bound = col("_kind") != _POINT
    segment = col("segment")
    summary = col("summary")
    with_bound_counts = (
        interleave_bounds(requests, points).scan(earlier=count_before(is_bound)).rows
    )
    segmented = with_bound_counts.withColumn(
        "segment", col("earlier") + is_bound.cast("int")
    )
    segments = materialize(
        segmented.where(segment > 0)
        .groupBy(*SERIES_KEY, "segment")
        .agg(
            max_by("_id", is_bound).alias("_id"), summarize(~is_bound).alias("summary")
        )
    )
    blocks = (
        segments.where(summary["points"] > 0)
        .withColumn("block", explode(blocks_containing(segment)))
        .groupBy(*SERIES_KEY, "block")
        .agg(merge_summaries(summary).alias("summary"))
    )
    request_blocks = _get_counter_ranges(segments, segment).withColumn(
        "block", explode(split_range_into_blocks(col("start"), col("stop")))
    )
    matched_blocks = join_lookup(
        request_blocks, blocks, [*SERIES_KEY, "block"], "inner"
    )
    return summaries_to_trends(
        matched_blocks.groupBy("request_id").agg(
            merge_summaries(summary).alias("summary")
        )
    )
