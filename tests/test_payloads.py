"""Parsing of provider responses. All bodies are made up for the test, many corrupted on purpose."""

import json
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import regexp_replace

from tests.helpers import day, create_df, collect_dicts, values
from tickvault import schemas
from tickvault.operators import payloads
from tickvault.sources.dataset import read_table


def inspect_bodies(spark, asset_id, *bodies):
    rows = [(seq, "feed", asset_id, day(9), body) for seq, body in enumerate(bodies)]
    return payloads.inspect_payloads(create_df(spark, schemas.PAYLOADS, rows + rows))


def test_snapshot_records_are_parsed_without_type_coercion(spark):
    body = json.dumps(
        [
            {
                "id": "a",
                "symbol": "straße ﬁ",
                "name": " A ",
                "market_cap": 10**30,
                "current_price": 0.1,
            },
            {"id": "bad", "name": "No symbol"},
            {
                "id": "",
                "symbol": "",
                "name": "",
                "market_cap": "12",
                "current_price": True,
            },
            {"id": 5, "symbol": "x", "name": "Numeric id"},
            None,
            {"ID": "a", "symbol": "x", "name": "Key in another case"},
            {
                "id": "a",
                "symbol": "x",
                "name": "Again",
                "market_cap": [1],
                "current_price": 1e-300,
            },
        ]
    )
    parsed_df = inspect_bodies(
        spark, None, body, '[{"id": "x", "id": "y", "symbol": "s", "name": "Twice"}]'
    )
    columns = (
        "seq",
        "pos",
        "asset_id",
        "symbol",
        "description",
        "market_cap",
        "current_price",
    )
    assert values(payloads.snapshot_records(parsed_df), *columns) == [
        (0, 0, "a", "STRASSE FI", " A ", 1e30, 0.1),
        (0, 2, "", "", "", None, None),
        (0, 6, "a", "X", "Again", None, 1e-300),
        (1, 0, "y", "S", "Twice", None, None),
    ]
    rejected_rows = values(
        payloads.select_rejects(parsed_df), "pos", "reason", "raw_text"
    )
    assert [
        (pos, reason, json.loads(raw_text)) for pos, reason, raw_text in rejected_rows
    ] == [(pos, "bad_record", json.loads(body)[pos]) for pos in (1, 3, 4, 5)]


def test_missing_metrics_become_null_attributes(spark):
    records_df = payloads.snapshot_records(
        inspect_bodies(spark, None, '[{"id": "b", "symbol": "b", "name": "B"}]')
    )
    (upsert,) = collect_dicts(payloads.records_as_upserts(records_df))
    assert dict(upsert["attributes"]) == dict.fromkeys(
        ["marketCap", "circulatingSupply", "currentPrice"]
    )
    assert (upsert["instrument_class"], upsert["region"]) == ("crypto", "Global")


def test_volumes_pair_with_prices_by_position(spark):
    parsed_df = inspect_bodies(
        spark,
        "a",
        '{"prices": [[1704067200000, 100.0], [1704153600000, null], [1704240000123, 99]],'
        ' "total_volumes": [[1, 10], [2, 20]]}',
        '{"prices": [null, [0, "n/a"]], "total_volumes": [[1, 1], [2, 2, 2], [3, 3]]}',
        '{"prices": [[1.7040672e12, 1], [253402300799999, 2]], "total_volumes": "none"}',
    )
    assert values(
        payloads.chart_points(parsed_df), "seq", "pos", "ts", "close", "volume"
    ) == [
        (0, 0, day(1), 100, 10),
        (0, 1, day(2), None, 20),
        (0, 2, day(3) + timedelta(milliseconds=123), 99, None),
        (1, 1, datetime(1970, 1, 1, tzinfo=UTC), None, 2),
        (2, 0, day(1), 1, None),
        (2, 1, datetime(9999, 12, 31, 23, 59, 59, 999000, UTC), 2, None),
    ]


def test_chart_entry_must_be_pair_with_valid_epoch_millis(spark):
    entries = [
        None,
        [],
        [1],
        [1, 2, 3],
        [None, 1],
        ["1", 1],
        [True, 1],
        [1.5, 1],
        [-1, 1],
        "[1, 2]",
    ]
    entries += [[253402300800000, 1], [1e300, 1], {"0": 1, "1": 2}]
    parsed_df = inspect_bodies(spark, "a", json.dumps({"prices": entries}))
    assert values(payloads.select_rejects(parsed_df), "reason") == ["bad_entry"] * len(
        entries
    )
    assert payloads.chart_points(parsed_df).isEmpty()


def test_entire_payload_must_be_valid_json(spark):
    with_trailing_text = ["{} x", "{}{}", "{},{}", "{}]", "{}, 1]"]
    bodies_by_reason = {
        "empty_body": [None, ""],
        "invalid_json": [
            *with_trailing_text,
            " ",
            "{",
            "{'a': 1}",
            '{"a": NaN}',
            "[1,]",
        ],
        "wrong_shape": [
            "null",
            "[]",
            "7",
            '"{}"',
            '{"prices": {}}',
            '{"prices": "[]"}',
        ],
        None: [
            "{}",
            ' {"prices": null}\n',
            '{"prices": []}',
            '{"error": {"code": 429}}',
        ],
    }
    cases = [
        (body, reason) for reason, bodies in bodies_by_reason.items() for body in bodies
    ]
    parsed_df = inspect_bodies(spark, "a", *[body for body, _ in cases])
    assert values(parsed_df, "seq", "pos", "reason", "raw_text") == [
        (seq, -1, reason, body if reason else None)
        for seq, (body, reason) in enumerate(cases)
    ]


def test_rejects_fractional_millis_beyond_double_precision(spark):
    timestamps = ["1704067200000.00001", "1704067200000.000", "1704067200001.0", "0.0"]
    prices = '"prices": [' + ",".join(f"[{ms}, 1]" for ms in timestamps) + "]"
    parsed_df = inspect_bodies(
        spark, "a", f"{{{prices}}}", f'{{{prices}, "x": {"9" * 1002}}}'
    )
    assert values(payloads.select_rejects(parsed_df), "seq", "pos", "reason") == [
        (0, 0, "bad_entry"),
        (1, 0, "bad_entry"),
    ]
    assert payloads.chart_points(parsed_df).count() == 6


@pytest.mark.parametrize(
    "member",
    [
        '"x": ' + "[" * 1000 + "]" * 1000,
        '"x": ' + '{"]":[' * 50_000 + "]}" * 50_000,
        '"x": ' + "9" * 5000,
        f'"{"k" * 50_001}": 1',
    ],
    ids=["deep", "very deep", "long number", "long key"],
)
def test_ignored_field_exceeding_parser_limits_does_not_invalidate_payload(
    spark, member
):
    invalid_bodies = [
        f'{{"prices": [[0, 1]], {member},}}',
        f'{{"prices": [[0, NaN]], {member}}}',
        f"{{{member}}}{{}}",
    ]
    invalid_bodies.append(
        "{" + (member.replace("[]", "[1 2]") if "[]" in member else f"{member} 3") + "}"
    )
    parsed_df = inspect_bodies(
        spark, "a", f'{{{member}, "prices": [[0, 2.5]]}}', *invalid_bodies
    )
    assert values(payloads.chart_points(parsed_df), "seq", "close") == [(0, 2.5)]
    assert values(payloads.select_rejects(parsed_df), "reason") == [
        "invalid_json"
    ] * len(invalid_bodies)


def test_fallback_parser_matches_native_parser(spark, awkward_dir):
    def collect_parsed_rows(df):
        parsed_df = payloads.inspect_payloads(df)
        return sorted(
            map(
                str,
                collect_dicts(
                    parsed_df.select("seq", "pos", "reason", "record.*", "point.*")
                ),
            )
        )

    payloads_df = read_table(spark, awkward_dir, "payloads")
    padded_payload = regexp_replace(
        "payload", r'\{"', '{"ignored": ' + "9" * 1002 + ', "'
    )
    assert collect_parsed_rows(
        payloads_df.withColumn("payload", padded_payload)
    ) == collect_parsed_rows(payloads_df)
