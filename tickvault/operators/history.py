"""Audit, repair and summarize a version history by comparing adjacent versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    inline,
    lit,
    map_keys,
    max_by,
    struct,
    transform,
    try_element_at,
    when,
)

from tickvault.functions.versions import version_rank
from tickvault.scaling.timeline import (
    Timeline,
    count_before,
    lead_value,
    row_index,
    lag_value,
)
from tickvault.schemas import TRACKED_TEXT_FIELDS, VERSION_ORDER

_COMPARED_AS_TEXT = (*TRACKED_TEXT_FIELDS, "is_deleted")


def _build_version_timeline(assets: DataFrame) -> Timeline:
    return Timeline.of(assets, ["asset_id"], VERSION_ORDER)


def number_versions(assets: DataFrame) -> DataFrame:
    """Add ``version_no``, the 1-based version number within each asset."""
    numbered = _build_version_timeline(assets).scan(version_no=row_index()).rows
    return numbered.withColumn("version_no", col("version_no") + 1)


def audit_history(assets: DataFrame) -> DataFrame:
    """Count, per asset, the integrity violations that prevent having exactly one valid version at any time."""
    start = col("valid_from")
    end = col("valid_to")
    next_start = col("next.valid_from")
    violations = {
        "inverted_count": end < start,
        "gap_count": end < next_start,
        "overlap_count": next_start.isNotNull() & (end.isNull() | (end > next_start)),
        "double_tombstone_count": col("is_deleted") & col("next.is_deleted"),
    }
    with_next = (
        _build_version_timeline(assets)
        .scan(next=lead_value(struct("valid_from", "is_deleted")))
        .rows
    )
    counts = with_next.groupBy("asset_id").agg(
        count("*").alias("version_count"),
        count_if(end.isNull()).alias("open_count"),
        count_if(end == start).alias("zero_length_count"),
        *[count_if(condition).alias(name) for name, condition in violations.items()],
    )
    return counts.withColumn(
        "is_sound", (col("open_count") == 1) & (greatest(*violations) == 0)
    )


def repair_intervals(assets: DataFrame) -> DataFrame:
    """Set each ``valid_to`` to the next version's ``valid_from``, leaving the last version open."""
    return (
        _build_version_timeline(assets)
        .scan(valid_to=lead_value(col("valid_from")))
        .rows
    )


def _build_diff_struct(
    field_name: Column, change_type: Column, texts=(None, None), numbers=(None, None)
) -> Column:
    return struct(
        field_name.alias("field_name"),
        change_type.alias("change_type"),
        lit(texts[0]).cast("string").alias("old_text"),
        lit(texts[1]).cast("string").alias("new_text"),
        lit(numbers[0]).cast("double").alias("old_number"),
        lit(numbers[1]).cast("double").alias("new_number"),
    )


def diff_consecutive_versions(assets: DataFrame) -> DataFrame:
    """Return one row per field or attribute that changed from the previous version."""
    old_map = col("before.attributes")
    new_map = col("attributes")

    def diff_text_field(name: str) -> Column:
        old, new = col("before")[name], col(name)
        change = _build_diff_struct(lit(name), lit("modified"), texts=(old, new))
        return when(~old.eqNullSafe(new), change)

    def get_keys(attributes: Column) -> Column:
        return coalesce(map_keys(attributes), array())

    def diff_attribute(key: Column) -> Column:
        old = try_element_at(old_map, key)
        new = try_element_at(new_map, key)
        change_type = (
            when(~array_contains(get_keys(old_map), key), "added")
            .when(~array_contains(get_keys(new_map), key), "removed")
            .when(~old.eqNullSafe(new), "modified")
        )
        return _build_diff_struct(
            concat(lit("attributes."), key), change_type, numbers=(old, new)
        )

    differences = concat(
        array(*[diff_text_field(name) for name in _COMPARED_AS_TEXT]),
        transform(array_union(get_keys(old_map), get_keys(new_map)), diff_attribute),
    )
    with_previous = _build_version_timeline(assets).scan(
        before=lag_value(struct(*_COMPARED_AS_TEXT, "attributes"))
    )
    return (
        with_previous.rows.where(col("before").isNotNull())
        .select("seq", "asset_id", "valid_from", inline(differences))
        .where(col("change_type").isNotNull())
    )


def listing_periods(assets: DataFrame) -> DataFrame:
    """Merge consecutive non-deleted versions into one listing period that ends at the next tombstone."""
    is_live = ~col("is_deleted")
    is_period_start = is_live & coalesce("was_deleted", lit(True))
    numbered = (
        _build_version_timeline(assets)
        .scan(was_deleted=lag_value(col("is_deleted")))
        .scan(earlier_periods=count_before(is_period_start))
        .rows.withColumn(
            "period_no",
            (col("earlier_periods") + is_period_start.cast("int")).cast("int"),
        )
    )
    return (
        numbered.where(col("period_no") > 0)
        .groupBy("asset_id", "period_no")
        .agg(
            F.min("valid_from").alias("listed_from"),
            F.min(when(~is_live, col("valid_from"))).alias("delisted_at"),
            count_if(is_live).alias("version_count"),
            max_by("symbol", when(is_live, version_rank())).alias("last_symbol"),
        )
    )
