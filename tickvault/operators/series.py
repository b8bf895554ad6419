"""Query price series: the non-retracted points of one asset from one provider, ordered by time."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_diff,
    date_sub,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from tickvault.functions.numbers import is_finite
from tickvault.functions.times import (
    Instant,
    timestamp_literal,
    utc_date,
    count_weekdays,
)
from tickvault.scaling.keyed import (
    last_per_key,
    join_lookup,
    prune_to_batch,
    union_by_name,
)
from tickvault.scaling.scratch import materialize_if_expensive
from tickvault.scaling.timeline import (
    Timeline,
    lead_value,
    last_before,
    row_index,
    lag_value,
)
from tickvault.schemas import POINT_ORDER, SERIES_KEY


def filter_visible(points: DataFrame) -> DataFrame:
    """Filter out retracted points."""
    return points.where(~col("is_deleted"))


def filter_priced(points: DataFrame) -> DataFrame:
    """Filter out retracted points and those without a finite close."""
    return filter_visible(points).where(is_finite(col("close")))


def filter_series(
    points: DataFrame, asset_id: str | None = None, data_source_id: str | None = None
) -> DataFrame:
    """Optionally filter by asset, provider or both. The filters are pushed down to the scan."""
    for name, value in zip(SERIES_KEY, (asset_id, data_source_id)):
        if value is not None:
            points = points.where(col(name) == value)
    return points


def between(points: DataFrame, start: Instant | None, end: Instant | None) -> DataFrame:
    """Filter visible points by optional, inclusive time bounds, which are pushed down to the scan."""
    if start:
        points = points.where(col("ts") >= timestamp_literal(start))
    if end:
        points = points.where(col("ts") <= timestamp_literal(end))
    return filter_visible(points)


def build_series_timeline(points: DataFrame) -> Timeline:
    """Build a timeline that sorts each series by timestamp, breaking ties by load order."""
    return Timeline.of(points, SERIES_KEY, POINT_ORDER)


def daily_series_window() -> WindowSpec:
    """Return a per-series window ordered by ``trade_date``; one row per date keeps partitions small."""
    return Window.partitionBy(*SERIES_KEY).orderBy(unix_date("trade_date"))


def load_series(points: DataFrame) -> DataFrame:
    """Return the visible points with ``pos``, their zero-based index within the series."""
    return build_series_timeline(filter_visible(points)).scan(pos=row_index()).rows


def latest_points(points: DataFrame) -> DataFrame:
    """Return the latest price of each series and how many days it lags its provider's latest."""
    latest = last_per_key(
        filter_priced(points).drop("is_deleted"), SERIES_KEY, POINT_ORDER
    )
    latest_per_source = latest.groupBy("data_source_id").agg(F.max("ts").alias("front"))
    days_behind = date_diff(utc_date(col("front")), utc_date(col("ts")))
    joined = join_lookup(latest, latest_per_source, "data_source_id", "inner")
    return joined.select(*latest.columns, days_behind.alias("days_behind"))


def get_prices_as_of(probes: DataFrame, points: DataFrame) -> DataFrame:
    """As-of join each probe to every provider's last price at or before the probe's time ``t``.

    Probes are unioned and sorted with the points, which avoids comparing each to a whole series.
    """
    priced_points = prune_to_batch(filter_priced(points), probes, ["asset_id"])
    series_bounds = priced_points.groupBy(*SERIES_KEY).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last")
    )
    probe_rows = (
        probes.join(materialize_if_expensive(series_bounds), "asset_id")
        .withColumn("ts", coalesce("t", "last"))
        .where(col("ts") >= col("first"))
        .select(
            *SERIES_KEY, "ts", lit(True).alias("is_probe"), col("probe_id").alias("id")
        )
    )
    price_rows = priced_points.select(
        *SERIES_KEY,
        "ts",
        lit(False).alias("is_probe"),
        col("point_id").alias("id"),
        "close",
    )
    combined = union_by_name(price_rows, probe_rows)
    price = when(~col("is_probe"), struct(col("id").alias("point_id"), "ts", "close"))
    forward_filled = Timeline.of(combined, SERIES_KEY, ["ts", "is_probe", "id"]).scan(
        price=last_before(price)
    )
    return forward_filled.rows.where("is_probe").select(
        col("id").alias("probe_id"), "data_source_id", "asset_id", "price.*"
    )


def aggregate_daily_bars(points: DataFrame) -> DataFrame:
    """Aggregate priced points into one bar per series and UTC date.

    Volumes are cumulative within a day, so a bar takes the last value instead of the sum.
    """
    ticks = filter_priced(points).withColumn(
        "tick", struct(*POINT_ORDER, "close", "volume")
    )
    first_tick = F.min("tick")
    last_tick = F.max("tick")
    return ticks.groupBy(*SERIES_KEY, utc_date(col("ts")).alias("trade_date")).agg(
        count("*").alias("point_count"),
        first_tick["ts"].alias("first_ts"),
        first_tick["close"].alias("first_close"),
        F.max("close").alias("max_close"),
        F.min("close").alias("min_close"),
        last_tick["close"].alias("last_close"),
        last_tick["ts"].alias("last_ts"),
        last_tick["volume"].alias("last_volume"),
    )


def merge_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars per series and date. The bars must not share any point timestamps."""
    return bars.groupBy(*SERIES_KEY, "trade_date").agg(
        F.sum("point_count").alias("point_count"),
        F.min("first_ts").alias("first_ts"),
        min_by("first_close", "first_ts").alias("first_close"),
        F.max("max_close").alias("max_close"),
        F.min("min_close").alias("min_close"),
        max_by("last_close", "last_ts").alias("last_close"),
        F.max("last_ts").alias("last_ts"),
        max_by("last_volume", "last_ts").alias("last_volume"),
    )


def get_daily_closes(points: DataFrame) -> DataFrame:
    """Return the last finite ``close`` of each series on each UTC ``trade_date``."""
    by_date = filter_priced(points).groupBy(
        *SERIES_KEY, utc_date(col("ts")).alias("trade_date")
    )
    return by_date.agg(F.max(struct(*POINT_ORDER, "close"))["close"].alias("close"))


def find_gaps(points: DataFrame) -> DataFrame:
    """Find the ranges of missing dates between consecutive priced dates in each series."""
    priced_dates = (
        filter_priced(points)
        .select(*SERIES_KEY, utc_date(col("ts")).alias("trade_date"))
        .distinct()
    )
    candidate_gaps = priced_dates.select(
        *SERIES_KEY,
        date_add(lag("trade_date").over(daily_series_window()), 1).alias("gap_start"),
        date_sub("trade_date", 1).alias("gap_end"),
    )
    start, end = col("gap_start"), col("gap_end")
    return candidate_gaps.where(start <= end).withColumns(
        {
            "missing_days": date_diff(end, start) + 1,
            "missing_weekdays": count_weekdays(start, end),
        }
    )


def detect_spikes(points: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find closes at least ``factor`` times higher or lower than both adjacent closes.

    The adjacent closes must be positive and within ``factor`` of each other. This pattern indicates
    a misplaced decimal point, whereas a real price jump stays at its new level. The rows include
    the point's key, so they can be used as retractions.
    """
    close = col("close")
    low = least("previous_close", "next_close")
    high = greatest("previous_close", "next_close")
    with_neighbours = build_series_timeline(filter_priced(points)).scan(
        previous_close=lag_value(close), next_close=lead_value(close)
    )
    return (
        with_neighbours.rows.dropna(subset=["previous_close", "next_close"])
        .where(
            (low > 0)
            & (high < factor * low)
            & ((close >= factor * high) | (close * factor <= low))
        )
        .select("point_id", *SERIES_KEY, "ts", "close", "previous_close", "next_close")
    )
