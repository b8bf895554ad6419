"""Build responses for batches of assistant tool calls.

The documents differ from those of :mod:`tickvault.operators.responses`: they omit ``_id``,
tombstones are returned, an empty series is an empty array, and a failure is ``{"error": ...}``. Each
per-tool function takes that tool's distinct calls and returns one row per call and page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from tickvault.functions import documents
from tickvault.functions.json_values import to_json_line
from tickvault.functions.times import format_iso_timestamp
from tickvault.operators.lookups import get_current_versions
from tickvault.operators.responses import ASSET_NOT_FOUND, paginate_points
from tickvault.operators.series import load_series
from tickvault.operators.trends import compute_trends
from tickvault.scaling.keyed import semi_join_batch, union_by_name
from tickvault.schemas import SERIES_KEY

GET_ASSET, FETCH_SERIES, SUMMARIZE_TREND = TOOLS = (
    "get_asset",
    "fetch_time_series",
    "summarize_trend",
)
# Error message that assistants expect for a series without a trend.
NOT_ENOUGH_DATA = "Not enough data"


def _build_single_page(
    results: DataFrame, keys: list[str], document: Column, time_col: str
) -> DataFrame:
    page_columns = [
        lit(0).alias("page"),
        lit(1).alias("page_count"),
        lit(1).alias("document_count"),
    ]
    return results.select(
        *keys,
        *page_columns,
        col(time_col).alias("first_time"),
        to_json_line(document).alias("body"),
    )


def _join_call_results(
    calls: DataFrame, results: DataFrame, keys: list[str], error: str | None
) -> DataFrame:
    fallback_body = (
        to_json_line(struct(lit(error).alias("error"))) if error else lit("[]")
    )
    return calls.join(results, keys, "left").select(
        "tool",
        *SERIES_KEY,
        zeroifnull("page").cast("int").alias("page"),
        coalesce("page_count", lit(1)).cast("int").alias("page_count"),
        zeroifnull("document_count").cast("int").alias("document_count"),
        when(isnull("body"), lit(error).cast("string")).alias("error"),
        format_iso_timestamp(col("first_time")).alias("first_time_text"),
        coalesce("body", fallback_body).alias("body"),
    )


def _build_asset_results(calls: DataFrame, assets: DataFrame) -> DataFrame:
    versions = get_current_versions(semi_join_batch(assets, calls, ["asset_id"]))
    document = documents.asset_document(struct(*versions.columns)).dropFields("_id")
    return _join_call_results(
        calls,
        _build_single_page(versions, ["asset_id"], document, "valid_from"),
        ["asset_id"],
        ASSET_NOT_FOUND,
    )


def _build_series_results(
    calls: DataFrame, points: DataFrame, page_size: int
) -> DataFrame:
    document = documents.point_document(
        struct(*points.columns), dict(points.dtypes)
    ).dropFields("_id")
    pages = paginate_points(
        load_series(semi_join_batch(points, calls, SERIES_KEY)),
        SERIES_KEY,
        document,
        page_size,
    )
    # Join only first pages to avoid skew: an outer join would send all pages of a hot key to one task.
    first_pages = _join_call_results(
        calls, pages.where("page = 0"), list(SERIES_KEY), None
    )
    remaining_pages = pages.where("page > 0").withColumns(
        {
            "tool": lit(FETCH_SERIES),
            "error": lit(None),
            "first_time_text": format_iso_timestamp(col("first_time")),
        }
    )
    return first_pages.union(
        remaining_pages.select(
            *[col(name).cast(dtype) for name, dtype in first_pages.dtypes]
        )
    )


def _build_trend_results(calls: DataFrame, points: DataFrame) -> DataFrame:
    trends = compute_trends(semi_join_batch(points, calls, SERIES_KEY))
    document = documents.trend_document(*map(col, SERIES_KEY), struct(*trends.columns))
    return _join_call_results(
        calls,
        _build_single_page(trends, list(SERIES_KEY), document, "period_start"),
        list(SERIES_KEY),
        NOT_ENOUGH_DATA,
    )


def build_tool_responses(
    calls: DataFrame, assets: DataFrame, points: DataFrame, page_size: int = 100
) -> DataFrame:
    """Build responses for calls, deduplicated on ``tool``, ``asset_id`` and ``data_source_id``."""

    def get_distinct_calls(tool: str) -> DataFrame:
        return calls.where(col("tool") == tool).select("tool", *SERIES_KEY).distinct()

    return union_by_name(
        _build_asset_results(get_distinct_calls(GET_ASSET), assets),
        _build_series_results(get_distinct_calls(FETCH_SERIES), points, page_size),
        _build_trend_results(get_distinct_calls(SUMMARIZE_TREND), points),
    )
