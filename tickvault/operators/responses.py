"""Build HTTP-style responses (status code and JSON body) for batches of read requests.

Responses have ``request_kind``, ``request_id``, ``page``, ``page_count``, ``status`` and ``body``.
Each request produces at least one row. Only range requests can produce more: the full result is
split into pages numbered from 0, so row size stays bounded regardless of series length.
"""

from collections.abc import Sequence
from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickvault.functions import documents
from tickvault.functions.json_values import to_json_line
from tickvault.functions.numbers import floor_div
from tickvault.operators.comparisons import SIDES, join_pair_trends
from tickvault.operators.forecasts import forecast_next_close
from tickvault.operators.lookups import lookup_probe_versions
from tickvault.operators.ranges import get_points_in_ranges, with_bounds
from tickvault.operators.trends import compute_trends
from tickvault.scaling.keyed import join_lookup, prune_to_batch, union_by_name
from tickvault.scaling.scratch import materialize
from tickvault.schemas import SERIES_KEY

# Error messages that callers depend on.
ASSET_NOT_FOUND = "Asset not found"
SOURCE_NOT_FOUND = "Data source not found"
NO_POINTS_FOUND = "No timeseries data found for that asset/source"
INSUFFICIENT_TREND_DATA = "Not enough data to compute trend"
INSUFFICIENT_FORECAST_DATA = "Not enough data to forecast"
INVALID_DATE_BOUND = "fromDate and toDate must be ISO 8601 dates or times"


def _build_response_columns(
    kind: str, request_id_col: str, status: Column, body: Column, is_paged: bool = False
) -> list[Column]:
    page, page_count = (
        (zeroifnull("page"), coalesce("page_count", lit(1))) if is_paged else (0, 1)
    )
    return [
        lit(kind).alias("request_kind"),
        col(request_id_col).alias("request_id"),
        lit(page).cast("bigint").alias("page"),
        lit(page_count).cast("bigint").alias("page_count"),
        status.alias("status"),
        body.alias("body"),
    ]


def _build_error_body(detail: str) -> Column:
    return to_json_line(documents.error_document(detail))


def build_asset_responses(probes: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the asset document for each probe, or a 404 if the asset is unknown or deleted."""
    is_live = ~col("version.is_deleted")
    document = documents.asset_document(
        col("version").withField("asset_id", col("asset_id"))
    )
    status = when(is_live, HTTPStatus.OK.value).otherwise(HTTPStatus.NOT_FOUND.value)
    body = when(is_live, to_json_line(document)).otherwise(
        _build_error_body(ASSET_NOT_FOUND)
    )
    return lookup_probe_versions(probes, assets).select(
        _build_response_columns("asset", "probe_id", status, body)
    )


def paginate_points(
    points: DataFrame, keys: Sequence[str], document: Column, page_size: int
) -> DataFrame:
    """Collect points, indexed by ``pos`` within ``keys``, into one JSON array ``body`` per ``page``.

    Each page also has the ``page_count`` for its keys, its ``document_count`` and its ``first_time``.
    """
    if page_size < 1:
        raise ValueError("a page must hold at least one point")
    sorted_documents = sort_array(
        collect_list(struct("pos", to_json_line(document).alias("point")))
    )["point"]
    pages = materialize(
        points.groupBy(*keys, floor_div(col("pos"), page_size).alias("page")).agg(
            count("*").alias("document_count"),
            F.min("ts").alias("first_time"),
            concat(lit("["), array_join(sorted_documents, ","), lit("]")).alias("body"),
        )
    )
    return join_lookup(
        pages, pages.groupBy(*keys).agg(count("*").alias("page_count")), keys
    )


def build_range_responses(
    requests: DataFrame, points: DataFrame, page_size: int = 1000
) -> DataFrame:
    """Return pages of up to ``page_size`` points for each range request, oldest first."""
    document = documents.point_document(struct(*points.columns), dict(points.dtypes))
    pages = paginate_points(
        get_points_in_ranges(requests, points), ["request_id"], document, page_size
    )
    unmatched_requests = with_bounds(requests).join(
        pages.where("page = 0"), "request_id", "left_anti"
    )
    is_rejected = isnotnull("reason")
    is_empty = isnull("body")
    status = (
        when(is_rejected, HTTPStatus.BAD_REQUEST.value)
        .when(is_empty, HTTPStatus.NOT_FOUND.value)
        .otherwise(HTTPStatus.OK.value)
    )
    body = when(is_rejected, _build_error_body(INVALID_DATE_BOUND)).otherwise(
        coalesce("body", _build_error_body(NO_POINTS_FOUND))
    )
    responses = union_by_name(pages, unmatched_requests.select("request_id", "reason"))
    return responses.select(
        _build_response_columns("range", "request_id", status, body, is_paged=True)
    )


def build_comparison_responses(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Return both trends for each pair; a side with insufficient data is null, not an error."""
    trend_documents = [
        documents.trend_document(
            col(f"asset_id_{side}"), col("data_source_id"), col(side)
        ).alias(f"asset{side.upper()}")
        for side in SIDES
    ]
    status = lit(HTTPStatus.OK.value)
    body = to_json_line(struct(*trend_documents))
    return join_pair_trends(pairs, points).select(
        _build_response_columns("comparison", "pair_id", status, body)
    )


def _build_lookup_responses(
    kind: str,
    requests: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    document: Column,
    error: str,
) -> DataFrame:
    """Join requests to ``lookup`` on ``keys`` and return the matching ``document``, or a 404."""
    joined = join_lookup(
        requests, lookup.select(*keys, to_json_line(document).alias("body")), keys
    )
    status = when(isnull("body"), HTTPStatus.NOT_FOUND.value).otherwise(
        HTTPStatus.OK.value
    )
    return joined.select(
        _build_response_columns(
            kind, "request_id", status, coalesce("body", _build_error_body(error))
        )
    )


def build_source_responses(requests: DataFrame, datasources: DataFrame) -> DataFrame:
    """Return the provider's registry entry for each request."""
    document = documents.source_document(struct(*datasources.columns))
    return _build_lookup_responses(
        "source", requests, datasources, ["data_source_id"], document, SOURCE_NOT_FOUND
    )


def build_trend_responses(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return the trend over the full series for each request."""
    trends = compute_trends(prune_to_batch(points, requests, SERIES_KEY))
    document = documents.trend_document(*map(col, SERIES_KEY), struct(*trends.columns))
    return _build_lookup_responses(
        "trend", requests, trends, SERIES_KEY, document, INSUFFICIENT_TREND_DATA
    )


def build_forecast_responses(requests: DataFrame, points: DataFrame) -> DataFrame:
    """Return a forecast based on the full series for each request."""
    forecasts = forecast_next_close(prune_to_batch(points, requests, SERIES_KEY))
    document = documents.forecast_document(
        *map(col, SERIES_KEY), struct(*forecasts.columns)
    )
    return _build_lookup_responses(
        "forecast",
        requests,
        forecasts,
        SERIES_KEY,
        document,
        INSUFFICIENT_FORECAST_DATA,
    )
