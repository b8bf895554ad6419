"""Parse exported JSON responses in Python and compare them with the reference SQL results for the same requests."""

import json
import math
from collections import defaultdict
from itertools import batched, chain

import pytest

from tests.compare import run_sql
from tests.helpers import collect_dicts, values
from tickvault.functions.documents import FORECAST_NOTE
from tickvault.operators import responses
from tickvault.plans import assets_sql, exports, forecasts_sql, points_sql, trends_sql
from tickvault.sources.dataset import read_table, read_tables


def parse_strict_json(text):
    return json.loads(text, parse_constant=pytest.fail)


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


@pytest.fixture(scope="module")
def answered(spark, awkward_dir):
    by_kind = defaultdict(dict)
    queries = (exports.export_responses, exports.export_analytics_responses)
    for row in chain.from_iterable(
        collect_dicts(query(spark, awkward_dir)) for query in queries
    ):
        assert (
            row["page"] == 0 and row["request_id"] not in by_kind[row["request_kind"]]
        )
        by_kind[row["request_kind"]][row["request_id"]] = (
            row["status"],
            parse_strict_json(row["body"]),
        )
    return by_kind


def test_asset_responses(spark, awkward_dir, answered):
    versions_by_probe = {
        row["probe_id"]: row
        for row in run_sql(assets_sql.PROBE_ANSWERS, awkward_dir)[1]
    }
    assert sorted(answered["asset"]) == values(
        read_table(spark, awkward_dir, "probes"), "probe_id"
    )
    for probe_id, (status, body) in answered["asset"].items():
        if version := versions_by_probe.get(probe_id):
            assert (status, len(body), body["_id"]) == (200, 11, str(version["seq"]))
            assert (body["assetId"], body["description"]) == (
                version["asset_id"],
                version["description"],
            )
            assert body["validFrom"] == version["valid_from"].isoformat()
            assert (body["attributes"] or {}).get("currentPrice") == finite_or_none(
                version["current_price"]
            )
        else:
            assert (status, body) == (404, {"detail": responses.ASSET_NOT_FOUND})


def test_range_responses(spark, awkward_dir, answered):
    expected = defaultdict(list)
    for p in sorted(
        run_sql(points_sql.POINTS_IN_RANGES, awkward_dir)[1], key=lambda p: p["pos"]
    ):
        expected[p["request_id"]].append(
            (str(p["point_id"]), p["ts"].isoformat(), finite_or_none(p["close"]))
        )
    invalid_dates = {
        "2024-02-30",
        "2024-06-01T24:00:00Z",
        "yesterday",
        "2024-06-01\n",
        "2024",
    }
    for request in collect_dicts(read_table(spark, awkward_dir, "series_requests")):
        status, body = answered["range"][request["request_id"]]
        if {request["from_date"], request["to_date"]} & invalid_dates:
            assert (status, body) == (400, {"detail": responses.INVALID_DATE_BOUND})
        elif points := expected[request["request_id"]]:
            assert (status, [(p["_id"], p["timestamp"], p["close"]) for p in body]) == (
                200,
                points,
            )
        else:
            assert (status, body) == (404, {"detail": responses.NO_POINTS_FOUND})


def test_paginated_range_matches_unpaginated_response(spark, awkward_dir, answered):
    pages_df = responses.build_range_responses(
        *read_tables(spark, awkward_dir, "series_requests", "timeseries"), 7
    )
    concatenated = defaultdict(list)
    for request_id, page, body in values(
        pages_df.where("status = 200"), "request_id", "page", "body"
    ):
        assert len(concatenated[request_id]) == 7 * page
        concatenated[request_id] += parse_strict_json(body)
    assert concatenated == {
        key: body for key, (status, body) in answered["range"].items() if status == 200
    }
    page_counts = dict(values(pages_df, "request_id", "page_count"))
    assert page_counts == {
        key: max(1, math.ceil(len(concatenated[key]) / 7)) for key in answered["range"]
    }


def test_comparison_responses(awkward_dir, answered):
    for pair in run_sql(trends_sql.PAIRED_TRENDS, awkward_dir)[1]:
        status, body = answered["comparison"][pair["pair_id"]]
        assert status == 200
        for side in "ab":
            trend = body[f"asset{side.upper()}"]
            assert (trend is None) == (pair[f"{side}_direction"] is None)
            if trend:
                assert trend["assetId"] == pair[f"asset_id_{side}"]
                assert trend["periodEnd"] == pair[f"{side}_period_end"].isoformat()
                assert trend["pctChange"] == pytest.approx(pair[f"{side}_pct_change"])


@pytest.mark.parametrize(
    ("kind", "rows", "column", "key", "error"),
    [
        ("source", "FROM datasources", "name", "name", responses.SOURCE_NOT_FOUND),
        (
            "trend",
            trends_sql.TRENDS,
            "avg_close",
            "avg",
            responses.INSUFFICIENT_TREND_DATA,
        ),
        (
            "forecast",
            forecasts_sql.FORECASTS,
            "predicted_next_close",
            "predictedNextClose",
            responses.INSUFFICIENT_FORECAST_DATA,
        ),
    ],
    ids=["source", "trend", "forecast"],
)
def test_series_level_responses(awkward_dir, answered, kind, rows, column, key, error):
    reference_sql = f"FROM series_requests NATURAL LEFT JOIN (SELECT *, true AS found FROM ({rows}))"
    for request in run_sql(reference_sql, awkward_dir)[1]:
        status, body = answered[kind][request["request_id"]]
        if request["found"]:
            assert (status, body["dataSourceId"]) == (200, request["data_source_id"])
            assert body[key] == pytest.approx(request[column])
        else:
            assert (status, body) == (404, {"detail": error})


def test_forecast_responses_include_disclaimer(answered):
    assert {
        body["note"] for status, body in answered["forecast"].values() if status == 200
    } == {FORECAST_NOTE}


@pytest.fixture(scope="module")
def tool_answers(spark, awkward_dir):
    by_tool = defaultdict(lambda: defaultdict(list))
    for row in sorted(
        collect_dicts(exports.export_tool_responses(spark, awkward_dir, 7)),
        key=lambda row: row["page"],
    ):
        by_tool[row["tool"]][row["asset_id"], row["data_source_id"]].append(
            row | {"body": parse_strict_json(row["body"])}
        )
    return by_tool


def test_get_asset_tool_includes_tombstones_and_omits_record_ids(
    awkward_dir, tool_answers
):
    current_versions = {
        row["asset_id"]: row
        for row in run_sql(assets_sql.CURRENT_VERSIONS, awkward_dir)[1]
    }
    requested_keys = {
        (row["asset_id"], None) for row in run_sql("FROM probes", awkward_dir)[1]
    }
    assert set(tool_answers["get_asset"]) == requested_keys
    for (asset_id, _), (response,) in tool_answers["get_asset"].items():
        body = response["body"]
        if version := current_versions.get(asset_id):
            assert (len(body), body["isDeleted"], response["document_count"]) == (
                10,
                version["is_deleted"],
                1,
            )
            assert (
                body["validFrom"]
                == response["first_time_text"]
                == version["valid_from"].isoformat()
            )
        else:
            assert body == {"error": "Asset not found"} == {"error": response["error"]}


def test_series_tools_return_paginated_points_and_trends(awkward_dir, tool_answers):
    def fetch_by_series(sql):
        rows_by_series = defaultdict(list)
        for row in run_sql(sql, awkward_dir)[1]:
            rows_by_series[row["asset_id"], row["data_source_id"]].append(row)
        return rows_by_series

    series = fetch_by_series(f"FROM ({points_sql.NUMBERED_SERIES}) ORDER BY pos")
    trends = fetch_by_series(trends_sql.TRENDS)
    for key in fetch_by_series("FROM series_requests"):
        pages, (trend,) = (
            tool_answers["fetch_time_series"][key],
            tool_answers["summarize_trend"][key],
        )
        expected = [
            [(p["ts"].isoformat(), finite_or_none(p["close"])) for p in batch]
            for batch in batched(series[key], 7)
        ]
        assert [
            [(p["timestamp"], p["close"]) for p in page["body"]] for page in pages
        ] == (expected or [[]])
        for page in pages:
            first_ts = next(
                (point["timestamp"] for point in page["body"] if "_id" not in point),
                None,
            )
            assert (page["page_count"], page["document_count"]) == (
                len(pages),
                len(page["body"]),
            )
            assert (page["first_time_text"], page["error"]) == (first_ts, None)
        if trends[key]:
            assert (trend["body"]["direction"], trend["error"]) == (
                trends[key][0]["direction"],
                None,
            )
        else:
            assert (trend["body"], trend["document_count"]) == (
                {"error": "Not enough data"},
                0,
            )
