"""Warehouse table definitions: keys, plus the partitioning and sort order used for data skipping."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
)

from tickvault import schemas
from tickvault.functions.times import utc_month
from tickvault.schemas import POINT_KEY, SERIES_KEY, VERSION_ORDER


@dataclass(frozen=True)
class Table:
    """A warehouse table definition.

    Rows are partitioned by ``section``, such as a month, and by a hash bucket of ``bucketed_by``. Files
    are sorted by ``key``, so Parquet statistics let a filter skip most of them. A table with neither a
    section nor buckets is an unpartitioned log. If ``schema`` is omitted, it is taken from the first write.
    """

    name: str
    key: tuple[str, ...]
    schema: str | None = None
    section: Callable[[], Column] | None = None
    bucketed_by: str | None = "asset_id"

    @property
    def is_partitioned(self) -> bool:
        """Whether the table can have more than one partition."""
        return bool(self.section or self.bucketed_by)

    def partition(self, buckets: int) -> Column:
        """Return an expression for each row's partition name."""
        section = self.section().cast("string") if self.section else lit("all")
        bucket = (
            [pmod(xxhash64(self.bucketed_by), lit(buckets))] if self.bucketed_by else []
        )
        return concat_ws(".", section, *bucket)


def _partition_by_month(timestamp_col: str) -> Callable[[], Column]:
    return lambda: utc_month(col(timestamp_col))


def _define_history_table(name: str) -> Table:
    # Partition open versions separately so that current-state reads and merges skip closed ones.
    def partition_by_status() -> Column:
        return when(isnull("valid_to"), "open").otherwise("closed")

    return Table(
        name, ("asset_id", *VERSION_ORDER), schemas.ASSETS, partition_by_status
    )


def _define_log_table(name: str, *key: str) -> Table:
    return Table(name, key, bucketed_by=None)


DATASOURCES = Table(
    "datasources", ("data_source_id",), schemas.DATASOURCES, bucketed_by=None
)
ASSETS = _define_history_table("assets")
TIMESERIES = Table(
    "timeseries",
    (*POINT_KEY, "point_id"),
    schemas.TIMESERIES,
    _partition_by_month("ts"),
)
CORE_TABLES = (DATASOURCES, ASSETS, TIMESERIES)

# Points soft-deleted by retractions, so that reports can refresh incrementally without a full scan.
RETRACTED_POINTS = _define_log_table("retracted_points", "point_id")

# Alternative representations of the asset history, stored alongside `assets`.
REBUILT_ASSETS = _define_history_table("assets_rebuilt")
REPAIRED_ASSETS = _define_history_table("assets_repaired")
LIVE_ASSETS = _define_history_table("assets_live")
CHANGE_LOG = Table(
    "asset_change_log", ("asset_id", "effective_at", "seq"), schemas.ASSET_CHANGES
)
LABEL_TRANSITIONS = Table("label_handovers", ("asset_id", "at", "turn"))

# Quarantined input, with the rejection reason.
REJECTED_PAYLOADS = _define_log_table("quarantine/payloads", "seq", "pos")
REJECTED_CHANGES = _define_log_table("quarantine/asset_changes", "seq")
REJECTED_POINTS = _define_log_table("quarantine/new_points", "seq")
REJECTED_REQUESTS = _define_log_table("quarantine/series_requests", "request_id")
REJECTED_DOCUMENTS = _define_log_table("quarantine/documents")

# Processed deliveries, tracked to skip duplicates and keep reruns idempotent.
SEEN_DELIVERIES = _define_log_table("seen/deliveries", "delivery")
SEEN_PAYLOADS = _define_log_table("seen/payloads", "seq")
SEEN_CHANGES = _define_log_table("seen/asset_changes", "seq")
SEEN_QUOTE_PAYLOADS = _define_log_table("seen/quote_payloads", "seq")
SEEN_BAR_POINTS = Table("seen/bar_points", POINT_KEY, section=_partition_by_month("ts"))
FETCH_WATERMARKS = Table(
    "seen/fetch_marks", ("asset_id",), "asset_id string, not_before timestamp"
)

# Reports and query results.
CHART_LOADS = _define_log_table("chart_loads", "ingested_at", "asset_id")
TRENDS = Table("trends", SERIES_KEY)
FORECASTS = Table("forecasts", SERIES_KEY)
SERIES_REPORT = Table("series_report", SERIES_KEY)
DAILY_PRICES = Table("daily_prices", ("asset_id", "trade_date"))
DIRECTION_FORECASTS = Table("direction_forecasts", (*SERIES_KEY, "trade_date"))
DIRECTION_ERRORS = _define_log_table("direction_errors")
LIVE_TRENDS = Table("trends_live", SERIES_KEY)
LIVE_BARS = Table(
    "daily_bars_live",
    ("trade_date", *SERIES_KEY),
    section=lambda: trunc("trade_date", "month"),
)
LIVE_QUOTES = Table("quotes_live", SERIES_KEY)
LABELLED_POINTS = Table("labelled_points", ("seq",))
ASSET_LOOKUP_RESULTS = _define_log_table("answers/assets", "probe_id")
ASSET_LOOKUP_MISSES = _define_log_table("answers/assets_not_found", "probe_id")
RANGE_QUERY_RESULTS = _define_log_table("answers/ranges", "request_id", "pos")
RANGE_QUERY_MISSES = _define_log_table("answers/ranges_not_found", "request_id")

BY_NAME = {
    table.name: table for table in list(globals().values()) if isinstance(table, Table)
}
