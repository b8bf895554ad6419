"""Importing the dump of a document store. All documents are made up for the test, some corrupted on purpose."""

import json

import pytest
from pyspark.sql.functions import raise_error

from tests.helpers import day, create_df, collect_dicts, values
from tickvault import schemas
from tickvault.functions import json_values
from tickvault.jobs.imports import import_dump, build_inventory
from tickvault.jobs.points import append_points
from tickvault.operators import dumps
from tickvault.sources import tables

NOON = "2024-01-01T12:00:00.000001+00:00"
SOURCE = {"dataSourceId": "feed", "name": "Feed", "type": None, "registeredAt": NOON}
VERSION = {
    "assetId": "a",
    "description": 'two\n"lines"',
    "validFrom": NOON,
    "validTo": None,
    "isDeleted": False,
}
POINT = {
    "assetId": "a",
    "dataSourceId": "feed",
    "timestamp": NOON,
    "ingestedAt": NOON,
    "isDeleted": False,
}


def with_object_id(id_prefix, document, **overrides):
    return {"_id": {"$oid": id_prefix.ljust(24, "0")}} | document | overrides


def write_dump(dump_dir, **collections):
    for name in ("datasources", "assets", "timeseries"):
        (dump_dir / name).mkdir(parents=True)
        lines = [
            line if isinstance(line, str) else json.dumps(line)
            for line in collections.get(name, [])
        ]
        (dump_dir / name / "part.jsonl").write_text("\n".join(lines))
    return str(dump_dir)


def test_import_loads_full_dump_in_object_id_order_and_is_idempotent(
    spark, tmp_path, warehouse
):
    dump_dir = write_dump(
        tmp_path / "dump",
        datasources=[SOURCE, "", "[]"],
        assets=[
            with_object_id("1", VERSION, attributes={"currentPrice": 0.1, "x": None}),
            with_object_id("2", VERSION, validTo="soon"),
        ],
        timeseries=[
            with_object_id("FF", POINT, close=3, high=4.5),
            with_object_id("0a", POINT, close=1e-300, isDeleted=True),
            with_object_id("a0", POINT, close=None),
            with_object_id("zz", POINT),
            with_object_id("01", POINT, close="1"),
            '{"cut": ',
        ],
    )
    import_dump(dump_dir, warehouse)
    assert values(
        warehouse.read(tables.TIMESERIES), "point_id", "close", "high", "is_deleted"
    ) == [
        (1, 1e-300, None, True),
        (2, None, None, False),
        (3, 3, 4.5, False),
    ]
    assert values(warehouse.read(tables.ASSETS), "attributes") == [
        [("currentPrice", 0.1), ("x", None)]
    ]
    inventory = values(
        build_inventory(warehouse.snapshot()).where("row_no = 1"),
        "table_name",
        "label",
        "event_time",
    )
    assert [label for _, label, _ in inventory] == ['two\n"lines"', "Feed", None]
    assert {event_time.isoformat() for *_, event_time in inventory} == {NOON}
    assert values(
        warehouse.read(tables.REJECTED_DOCUMENTS), "table_name", "reason"
    ) == [
        ("assets", "bad_validTo"),
        ("datasources", "not_a_document"),
        ("timeseries", "bad__id"),
        ("timeseries", "bad_close"),
        ("timeseries", "not_a_document"),
    ]

    appended_df = append_points(
        warehouse,
        create_df(spark, schemas.NEW_POINTS, [(1, "a", "feed", day(2))]),
        day(3),
    )
    assert values(appended_df, "point_id") == [4]
    commit_number = warehouse.snapshot().number
    import_dump(dump_dir, warehouse)
    assert warehouse.snapshot().number == commit_number
    with pytest.raises(ValueError, match="empty warehouse"):
        import_dump(write_dump(tmp_path / "other", datasources=[SOURCE]), warehouse)


def test_documents_exceeding_parser_limits_load_without_truncation(tmp_path, warehouse):
    def serialize_with_field(document, raw_field):
        return f"{json.dumps(document)[:-1]}, {raw_field}}}"

    description = "é" + "d" * 20_000_000
    long_key = "k" * 50_001
    nested_array = "[" * 5000 + "]" * 5000
    dump_dir = write_dump(
        tmp_path / "dump",
        datasources=[serialize_with_field(SOURCE, f'"notes": {nested_array}')],
        assets=[
            with_object_id(
                "1",
                VERSION,
                description=description,
                attributes={long_key: 0.1, "x": None},
            )
        ],
        timeseries=[
            serialize_with_field(
                with_object_id("1", POINT, high=2), f'"close": 1.5{"0" * 1001}'
            ),
            with_object_id("2", POINT, close=7),
            serialize_with_field(
                with_object_id("3", POINT), f'"close": {nested_array}'
            ),
            serialize_with_field(
                with_object_id("4", POINT), f'"notes": {nested_array[1:]}'
            ),
        ],
    )
    import_dump(dump_dir, warehouse)
    assert values(warehouse.read(tables.DATASOURCES), "name") == ["Feed"]
    ((loaded_description, attributes),) = values(
        warehouse.read(tables.ASSETS), "description", "attributes"
    )
    assert (
        loaded_description == description,
        dict(attributes) == {long_key: 0.1, "x": None},
    ) == (True, True)
    assert values(warehouse.read(tables.TIMESERIES), "point_id", "close", "high") == [
        (1, 1.5, 2),
        (2, 7, None),
    ]
    assert values(warehouse.read(tables.REJECTED_DOCUMENTS), "reason") == [
        "bad_close",
        "not_a_document",
    ]


def parse_dump_lines(spark, lines, fields):
    return dumps.read_documents(
        create_df(spark, "value string", [(line,) for line in lines]), fields
    )[0]


def test_well_typed_documents_skip_fallback_parser(spark, monkeypatch):
    monkeypatch.setattr(
        json_values, "parse_sealed", lambda text: raise_error(text).cast("variant")
    )
    point = with_object_id("Ab", POINT, assetId='é "a"', close=-1.5e-7, volume=None)
    lines = [
        json.dumps(point),
        json.dumps(point, sort_keys=True, separators=("\t,", " :")),
    ]
    points_df = parse_dump_lines(spark, lines, dumps.POINT_FIELDS)
    assert (
        values(points_df, "row.asset_id", "row.close", "reason")
        == [('é "a"', -1.5e-7, None)] * 2
    )

    attribute_maps = [None, {}, {"x": None, "currentPrice": 2}]
    lines = [
        json.dumps(with_object_id(str(i), VERSION, attributes=attrs))
        for i, attrs in enumerate(attribute_maps)
    ]
    versions = values(
        parse_dump_lines(spark, lines, dumps.VERSION_FIELDS),
        "row.object_id",
        "row.attributes",
        "reason",
    )
    assert [row[1:] for row in versions] == [
        (None, None),
        ([], None),
        ([("currentPrice", 2), ("x", None)], None),
    ]


@pytest.mark.parametrize(
    ("fields", "document", "keys"),
    [
        (
            dumps.POINT_FIELDS,
            POINT,
            ["_id", "assetId", "timestamp", "isDeleted", "close"],
        ),
        (dumps.VERSION_FIELDS, VERSION, ["description", "attributes", "validTo"]),
    ],
)
def test_unknown_field_does_not_affect_parsing(spark, fields, document, keys):
    edge_cases = r"""
        null true 1 -0.0 01 1. 1e999 9007199254740993 0.1234567890123456789 NaN "NaN" "1" "" 'a' "\ud800" "\x" [] {}
        {"b":1,"a":2,"b":null} {"a":"1"} {"a":1,} {"$oid":null} {"$oid":1} "2024-01-01T00:00:00-18:01" 1}{"a":1
    """.split()
    bodies = [
        f'{json.dumps(with_object_id("1", document))[1:-1]}, "{key}": {value}'
        for key in keys
        for value in edge_cases
    ]

    def parse_with_prefix(prefix):
        parsed_df = parse_dump_lines(
            spark, [f"{{{prefix}{body}}}" for body in bodies], fields
        )
        return sorted(map(repr, collect_dicts(parsed_df.select("row", "reason"))))

    assert parse_with_prefix("") == parse_with_prefix('"notes": [], ')
