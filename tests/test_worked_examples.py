"""Test queries against hand-computed results on a small synthetic dataset.

Expected rows are derived from each query's business rules rather than its reference SQL, so they catch errors
shared by both implementations. Day 1 is Monday, 1 January 2024; day 92 is 1 April and day 153 is 1 June.
"""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import awkward
from tests.helpers import day, values
from tickvault.plans.catalog import QUERIES

NAN = math.nan


def date(day_num):
    return day(day_num).date()


def iso_day(day_num):
    return day(day_num).isoformat()


def make_coin_fields(symbol, **attributes):
    return symbol, "crypto", "Coin", "Global", attributes


def make_version(
    seq, asset, fields, start_day, end_day=None, is_deleted=False, source="p"
):
    return (
        seq,
        asset,
        *fields,
        source,
        day(start_day),
        end_day and day(end_day),
        is_deleted,
    )


def make_point(point_id, series_key, day_num, close, loaded=None, is_deleted=False):
    return (
        point_id,
        *series_key,
        day(day_num),
        day(loaded or day_num),
        is_deleted,
        close,
        None,
    )


def make_change(seq, op, day_num, asset, fields=(None,) * 5):
    return seq, op, day_num and day(day_num), asset, *fields, "q"


STOCK_FIELDS = ("S", "stock", "Share", None, None)
TABLES = {
    "datasources": [
        ("p", "Feed", "API", None, day(1)),
        ("idle", "Feed", None, None, day(2)),
    ],
    "assets": [
        make_version(1, "a", make_coin_fields("A", marketCap=100.0, gone=None), 1, 100),
        make_version(
            2, "a", make_coin_fields("A2", marketCap=300.0, currentPrice=NAN), 100
        ),
        make_version(3, "b", make_coin_fields("B", marketCap=300.0), 2, 4),
        make_version(
            4, "b", make_coin_fields("B", marketCap=300.0), 4, 182, is_deleted=True
        ),
        make_version(5, "b", make_coin_fields("B", marketCap=300.0), 182, source=None),
        make_version(6, "s", STOCK_FIELDS, 92, 93),
        make_version(7, "s", STOCK_FIELDS, 93, is_deleted=True),
    ],
    "timeseries": [
        # Series a/p rises by 2 per point. Its third point arrives late, and its last follows a weekend gap.
        make_point(1, "ap", 1, 10.0),
        make_point(2, "ap", 2, 12.0),
        make_point(20, "ap", 3, 14.0, loaded=150),
        make_point(4, "ap", 4, 99.0, is_deleted=True),
        make_point(5, "ap", 5, 16.0),
        make_point(6, "ap", 8, 18.0),
        # Series a/q has two points with the same timestamp, followed by a NaN close.
        make_point(7, "aq", 2, 7.0),
        make_point(8, "aq", 2, 8.0),
        make_point(9, "aq", 3, NAN),
        make_point(10, "bp", 2, 4.0),
        make_point(11, "bp", 153, 8.0),
        make_point(12, "bp", 154, 2.0),
        make_point(13, "sp", 153, 1.0),
    ],
    "asset_changes": [
        make_change(
            10,
            "upsert",
            190,
            "a",
            make_coin_fields("A2", currentPrice=NAN, marketCap=300.0),
        ),
        make_change(
            11, "upsert", 50, "b", make_coin_fields("B", marketCap=300.0, extra=None)
        ),
        make_change(12, "upsert", 191, "s", STOCK_FIELDS),
        make_change(13, "delete", 190, "s"),
        make_change(14, "delete", None, "n"),
        *[make_change(15, "upsert", 190, "n", STOCK_FIELDS)] * 2,
        make_change(16, "Upsert", 190, "x", STOCK_FIELDS),
    ],
    "new_points": [
        (1, "a", "p", day(1), 10.0, None, 11.0, None),
        (2, "a", "p", day(4), 15.0, None, None, None),
        (3, "a", "q", day(3), None, None, None, None),
        (4, "n", "p", day(9), 1.0, 5.0, None, None),
        (5, "n", "p", day(9), 1.0, NAN, None, None),
        (6, "n", "p", None, 2.0, None, None, None),
    ],
    "payloads": [
        (
            1,
            "p",
            "a",
            day(190),
            json.dumps(
                {
                    "prices": [
                        [day(day_num).timestamp() * 1000, 20] for day_num in (4, 9)
                    ]
                }
            ),
        ),
    ],
    "retractions": [
        (1, "a", "p", day(8)),
        (2, "a", "q", day(2)),
        (3, "a", None, day(1)),
    ],
    "probes": [(1, "a", day(4.5)), (2, "b", None), (3, "b", day(1))],
    "series_requests": [
        (1, "a", "p", "2024-01-02", "2024-01-05T02:00:00+02:00"),
        (2, "a", "p", None, "2024-01-01"),
        (3, "a", "P", "", ""),
        (4, "b", "p", "2024-02-30", None),
        (5, "b", "p", "2024-06-01", ""),
    ],
}
TREND_COLUMN_NAMES = "point_count min_close max_close avg_close pct_change direction"

# Maps each query name to the subset of columns to compare and the full list of expected rows.
EXPECTED = {
    "list_sources": ("data_source_id name", [("idle", "Feed"), ("p", "Feed")]),
    "get_source": (
        "data_source_id source_type base_url registered_at",
        [("p", "API", None, day(1))],
    ),
    "detect_asset_changes": (
        "asset_id change_seq current_seq outcome symbol_differs attributes_differs",
        [
            ("a", 10, 2, "unchanged", False, False),
            ("b", 11, 5, "changed", False, True),
            ("n", 15, None, "new", None, None),
            ("s", 12, 7, "revived", False, False),
        ],
    ),
    "load_series": (
        "point_id pos",
        [
            (1, 0),
            (2, 1),
            (5, 3),
            (6, 4),
            (7, 0),
            (8, 1),
            (9, 2),
            (10, 0),
            (11, 1),
            (12, 2),
            (13, 0),
            (20, 2),
        ],
    ),
    "export_assets_json": (
        "seq valid_to_text is_deleted key_count attribute_count current_price",
        [
            (1, iso_day(100), False, 11, 2, None),
            (2, None, False, 11, 2, None),
            (3, iso_day(4), False, 11, 1, None),
            (4, iso_day(182), True, 11, 1, None),
            (5, None, False, 11, 1, None),
            (6, iso_day(93), False, 11, 0, None),
            (7, None, True, 11, 0, None),
        ],
    ),
    "export_timeseries_json": (
        "point_id ts_text close key_count",
        [
            (point_id, iso_day(day_num), close, 8)
            for point_id, day_num, close in [
                (1, 1, 10),
                (2, 2, 12),
                (5, 5, 16),
                (6, 8, 18),
                (7, 2, 7),
                (8, 2, 8),
            ]
            + [
                (9, 3, None),
                (10, 2, 4),
                (11, 153, 8),
                (12, 154, 2),
                (13, 153, 1),
                (20, 3, 14),
            ]
        ],
    ),
    "asset_change_outcomes": (
        "seq effective_at outcome",
        [
            (10, day(190), "unchanged"),
            (11, day(50), "late"),
            (12, day(191), "revived"),
            (13, day(190), "ignored"),
            (14, day(197), "deleted"),
            (15, day(190), "new"),
            (16, day(190), "invalid"),
        ],
    ),
    "asset_field_changes": (
        "seq field_name change_type old_text new_text old_number new_number",
        [
            (2, "attributes.currentPrice", "added", None, None, None, NAN),
            (2, "attributes.gone", "removed", None, None, None, None),
            (2, "attributes.marketCap", "modified", None, None, 100, 300),
            (2, "symbol", "modified", "A", "A2", None, None),
            (4, "is_deleted", "modified", "false", "true", None, None),
            (5, "is_deleted", "modified", "true", "false", None, None),
            (7, "is_deleted", "modified", "false", "true", None, None),
        ],
    ),
    "listing_periods": (
        "asset_id period_no listed_from delisted_at version_count last_symbol",
        [
            ("a", 1, day(1), None, 2, "A2"),
            ("b", 1, day(2), day(4), 1, "B"),
            ("b", 2, day(182), None, 1, "B"),
            ("s", 1, day(92), day(93), 1, "S"),
        ],
    ),
    "universe_diff": (
        "asset_id status old_seq new_seq",
        [("a", "changed", 1, 2), ("b", "listed", None, 5), ("s", "delisted", 6, None)],
    ),
    "daily_universe": (
        "instrument_class as_of_date asset_count valued_count total_market_cap",
        [
            (
                "crypto",
                date(day_num),
                count,
                count,
                (100 if day_num < 100 else 300) + 300 * (count - 1),
            )
            for day_num in range(1, 184)
            for count in [2 if day_num in (2, 3, 182, 183) else 1]
        ]
        + [("stock", date(92), 1, 0, None)],
    ),
    "attribute_profile": (
        "attribute_key class_assets present_count valued_count avg_value",
        [("currentPrice", 2, 1, 0, None), ("marketCap", 2, 2, 2, 300)],
    ),
    "source_provenance": (
        "data_source_id is_registered version_count point_count retracted_count series_count last_ts",
        [
            ("idle", True, 0, 0, 0, 0, None),
            ("p", True, 6, 10, 1, 3, day(154)),
            ("q", False, 0, 3, 0, 1, day(3)),
        ],
    ),
    "compare_sources": (
        "asset_id source_a source_b common_days mean_gap_pct",
        [("a", "p", "q", 1, 40)],
    ),
    "ignored_corrections": (
        "seq kept_from kept_is_retracted kept_close offered_close kept_volume offered_volume",
        [(2, "stored", True, 99, 15, None, None), (5, "batch", False, 1, 1, 5, None)],
    ),
    "latest_points": (
        "point_id close days_behind",
        [(6, 18, 146), (8, 8, 0), (12, 2, 0), (13, 1, 1)],
    ),
    "price_as_of": (
        "probe_id data_source_id point_id close",
        [(1, "p", 20, 14), (1, "q", 8, 8), (2, "p", 12, 2)],
    ),
    "series_gaps": (
        "asset_id gap_start gap_end missing_days missing_weekdays",
        [
            ("a", date(4), date(4), 1, 1),
            ("a", date(6), date(7), 2, 0),
            ("b", date(3), date(152), 150, 108),
        ],
    ),
    "orphan_series": (
        "asset_id data_source_id asset_state source_registered point_count",
        [("a", "q", "live", False, 3), ("s", "p", "deleted", True, 1)],
    ),
    "range_trend": (
        f"request_id {TREND_COLUMN_NAMES}",
        [(1, 3, 12, 16, 14, 33.3333, "up"), (5, 2, 2, 8, 5, -75, "down")],
    ),
    "monthly_trend": (
        f"month_start data_source_id {TREND_COLUMN_NAMES}",
        [
            (date(1), "p", 5, 10, 18, 14, 80, "up"),
            (date(1), "q", 3, 7, 8, 7.5, None, "flat"),
            (date(153), "p", 2, 2, 8, 5, -75, "down"),
        ],
    ),
    "rolling_trend": (
        "data_source_id trade_date point_count avg_close pct_change",
        [
            ("p", date(2), 2, 11, 20),
            ("p", date(3), 3, 12, 40),
            ("p", date(5), 4, 13, 60),
            ("p", date(8), 5, 14, 80),
            ("p", date(154), 2, 5, -75),
            ("q", date(2), 2, 7.5, 100 / 7),
            ("q", date(3), 3, 7.5, None),
        ],
    ),
    "trend_as_known": (
        "data_source_id point_count late_points period_end avg_close pct_change",
        [("p", 4, 1, day(8), 14, 80), ("q", 3, 0, day(3), 7.5, None)],
    ),
    "retraction_impact": (
        "data_source_id points_before points_after avg_close_after pct_change_before direction_after",
        [("p", 5, 4, 13, 80, "up"), ("q", 3, 1, None, None, None)],
    ),
    "top_movers": (
        "data_source_id direction place asset_id symbol pct_change",
        [("p", "down", 1, "b", "B", -75)],
    ),
    "market_breadth": (
        "group_level instrument_class region series_count up_count down_count flat_count median_pct_change",
        [
            ("class", "crypto", None, 3, 1, 1, 1, 15),
            ("region", "crypto", "Global", 3, 1, 1, 1, 15),
            ("total", None, None, 3, 1, 1, 1, 15),
        ],
    ),
    "forecast_recent": (
        "steps_ahead asset_id points_used last_ts predicted_close",
        [(step, "a", 5, day(8), 18 + 2 * step) for step in range(1, 8)],
    ),
    "asset_overview": (
        "asset_id data_source_id symbol source_name point_count pct_change predicted_next_close",
        [
            ("a", "p", "A2", "Feed", 5, 80, 20),
            ("a", "q", "A2", None, 3, None, None),
            ("b", "p", "B", "Feed", 3, -50, None),
        ],
    ),
    "ingest_and_report": (
        "asset_id data_source_id point_count points_added pct_change predicted_next_close",
        [
            ("a", "p", 6, 1, 100, 22),
            ("a", "q", 3, 0, None, None),
            ("b", "p", 3, 0, -50, None),
        ],
    ),
    "consolidated_prices": (
        "asset_id trade_date price_date close source_count",
        [
            (asset, date(trade_day), date(price_day), close, source_count)
            for asset, trade_days, price_day, close, source_count in [
                ("a", [1], 1, 10, 1),
                ("a", [2], 2, 10, 2),
                ("a", [3, 4], 3, 14, 1),
                ("a", [5, 6, 7], 5, 16, 1),
                ("a", range(8, 183), 8, 18, 1),
                ("b", [2, 3], 2, 4, 1),
                ("b", [182], 154, 2, 1),
            ]
            for trade_day in trade_days
        ]
        + [("s", date(92), None, None, 0)],
    ),
    "market_index": (
        "trade_date member_count index_level",
        [
            (date(2), 1, 100),
            (date(3), 2, 100 * 1.4**0.25),
            (date(4), 2, 100 * 1.4**0.25),
        ]
        + [
            (date(day_num), 1, 100 * 1.4**0.25 * (16 if day_num < 8 else 18) / 14)
            for day_num in range(5, 183)
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    awkward.write_dataset(data_dir, TABLES)

    def run_query(name):
        return values(QUERIES[name](spark, str(data_dir)), *EXPECTED[name][0].split())

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {name: pool.submit(run_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(results, name):
    def approx_if_numeric(value):
        return (
            pytest.approx(value, nan_ok=True) if type(value) in (int, float) else value
        )

    assert results[name].result() == [
        tuple(map(approx_if_numeric, row)) for row in EXPECTED[name][1]
    ]
