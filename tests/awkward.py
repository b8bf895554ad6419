"""A small synthetic test dataset in which almost every row is an edge case.

Ids and timestamps are sampled from small pools, producing duplicate keys, tied timestamps, nested
intervals and heavy skew towards one asset. Some provider response bodies are deliberately malformed.
"""

import json
import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import day
from tickvault import schemas

ASSET_IDS = ["hot"] * 7 + ["a", "A", " a", "", "é", "😀", "～", "b", "c", "d", "e"]
SOURCE_IDS = ["big"] * 5 + ["Big", "small", ""]
TIMESTAMPS = [
    day(number)
    for number in (1, 70.1, 92, 121.5, 122, 150, 153, 154, 160.25, 181, 182, 183)
]
TIMESTAMPS += [
    day(122) + timedelta(microseconds=1),
    day(183) - timedelta(microseconds=1),
]
LATER_TIMESTAMPS = [day(number) for number in (183, 184, 185, 190.5, 197)]
EDGE_CASE_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.0, 1e-9, 7000.0]
ATTRIBUTES = [
    None,
    {},
    {"currentPrice": None},
    {"currentPrice": 1.0, "marketCap": math.nan},
    {"marketCap": math.nan, "currentPrice": 1.0},
    {"marketCap": 5.0, "circulatingSupply": None, "currentPrice": 2.0},
    {"currentPrice": math.inf, "a.b": 1.0},
]
TIME_BOUNDS = [
    None,
    None,
    None,
    "",
    "2024-04-01",
    "2024-06-02",
    "2024-07-01",
    "2024-05-01T00:00:00.000001Z",
]
TIME_BOUNDS += [
    "2024-05-01T02:00:00+02:00",
    "2024-05-31T19:00:00-05:00",
    "2024-06-08T06:00:00",
]
TIME_BOUNDS += [
    "2024-02-30",
    "2024-06-01T24:00:00Z",
    "yesterday",
    "2024-06-01\n",
    "2024",
]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[]",
    "{}",
    "null",
    "7",
    "[{",
    "[] x",
    "<html>",
    '{"prices": 3}',
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "map": pa.map_(pa.string(), pa.float64()),
}


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows for every table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_asset_id():
        return choice(ASSET_IDS) if rng.random() < 0.85 else f"rare{rng.randrange(25)}"

    def random_time():
        return (
            choice(TIMESTAMPS) if rng.random() < 0.6 else day(rng.randrange(120, 184))
        )

    def random_number():
        return (
            choice(EDGE_CASE_NUMBERS) if rng.random() < 0.15 else rng.uniform(90, 110)
        )

    def make_asset_fields():
        symbol = choice(["X", "X", "X", None, "", f"S{rng.randrange(60)}"])
        asset_class, region = choice(
            [("crypto", "Global")] * 5 + [("crypto", None), (None, None), ("", "EU")]
        )
        text = choice(["Coin"] * 6 + [None, 'two\n"lines" \\ ünï'])
        return (
            symbol,
            asset_class,
            text,
            region,
            choice(ATTRIBUTES),
            choice([*SOURCE_IDS, None]),
        )

    def make_asset_version():
        return (
            random_asset_id(),
            *make_asset_fields(),
            random_time(),
            choice([None, None, random_time(), random_time()]),
            rng.random() < 0.2,
        )

    def make_asset_change():
        op = choice(["upsert"] * 6 + ["delete"] * 3 + ["UPSERT"])
        return (
            op,
            choice(
                [
                    *LATER_TIMESTAMPS,
                    *LATER_TIMESTAMPS,
                    None,
                    random_time(),
                    random_time(),
                ]
            ),
            random_asset_id(),
            *make_asset_fields(),
        )

    def make_market_record():
        record = {
            "id": random_asset_id(),
            "symbol": choice("xxxß"),
            "name": "Coin",
            "market_cap": choice([5, 5, "5"]),
        }
        record["current_price"] = choice([2, 2.0, 2, None, True])
        return choice(
            [record] * 8 + [None, [], {**record, "id": 5}, {"id": random_asset_id()}]
        )

    def make_chart_point():
        ms = int(choice([random_time(), choice(LATER_TIMESTAMPS)]).timestamp() * 1000)
        price = choice([rng.uniform(90, 110)] * 8 + [None, "n/a"])
        return choice(
            [[ms, price]] * 9
            + [None, [ms], [ms, 1, 2], [-1, 1], [ms + 0.5, 1], [str(ms), 1]]
        )

    def make_payload():
        chart = {
            key: [make_chart_point() for _ in range(rng.randrange(8))]
            for key in ("prices", "total_volumes")
        }
        requested_asset_id, body = choice(
            [
                (None, [make_market_record() for _ in range(rng.randrange(9))]),
                (random_asset_id(), chart),
            ]
        )
        text = choice(MALFORMED_BODIES) if rng.random() < 0.2 else json.dumps(body)
        return (
            choice(SOURCE_IDS),
            requested_asset_id,
            choice([*LATER_TIMESTAMPS, *LATER_TIMESTAMPS, random_time()]),
            text,
        )

    def make_rows_with_ids(count, make_row):
        return [(row_id, *make_row()) for row_id in rng.sample(range(-50, 2000), count)]

    def with_duplicates(rows):
        return rows + rng.choices(rows, k=len(rows) // 8)

    def make_point_key(time_fn=random_time):
        return random_asset_id(), choice(SOURCE_IDS), time_fn()

    assets = [
        (2 * seq, *rest) for seq, *rest in make_rows_with_ids(220, make_asset_version)
    ]
    replayed_changes = [
        (row[0], "delete" if row[10] else "upsert", row[8], *row[1:8])
        for row in assets[:10]
    ]
    changes = [
        (2 * seq + 1, *rest)
        for seq, *rest in make_rows_with_ids(260, make_asset_change)
    ]

    def random_feed_time():
        return choice(
            [
                None,
                random_time(),
                random_time(),
                choice(LATER_TIMESTAMPS),
                day(-20000.5),
            ]
        )

    return {
        "datasources": [
            (name, "Feed", None, None, day(1)) for name in ("big", "", "idle")
        ],
        "assets": assets,
        "timeseries": make_rows_with_ids(
            900,
            lambda: (
                *make_point_key(),
                random_time(),
                rng.random() < 0.1,
                random_number(),
                random_number(),
            ),
        ),
        "source_registrations": with_duplicates(
            make_rows_with_ids(
                24,
                lambda: (
                    choice(SOURCE_IDS),
                    choice("NM"),
                    choice([None, "API"]),
                    None,
                    random_time(),
                ),
            )
        ),
        "payloads": with_duplicates(make_rows_with_ids(120, make_payload)),
        "asset_changes": with_duplicates(changes + replayed_changes),
        "new_points": with_duplicates(
            make_rows_with_ids(
                400,
                lambda: (
                    *make_point_key(random_feed_time),
                    *[random_number() for _ in "cvhl"],
                ),
            )
        ),
        "retractions": with_duplicates(
            make_rows_with_ids(
                60,
                lambda: choice([make_point_key()] * 5 + [(None, "big", random_time())]),
            )
        ),
        "probes": make_rows_with_ids(
            300,
            lambda: (
                random_asset_id(),
                choice([None, random_time(), random_time(), day(-5)]),
            ),
        ),
        "pairs": make_rows_with_ids(
            80, lambda: (random_asset_id(), random_asset_id(), choice(SOURCE_IDS))
        ),
        "series_requests": make_rows_with_ids(
            200,
            lambda: (
                random_asset_id(),
                choice(SOURCE_IDS),
                choice(TIME_BOUNDS),
                choice(TIME_BOUNDS),
            ),
        ),
    }


def write_dataset(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write one Parquet file per table. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in schemas.BY_NAME.items():
        columns = [
            column.split()
            for column in schema.replace("<string, double>", "").split(",")
        ]
        arrow_schema = pa.schema(
            [(column, _ARROW_TYPES[dtype]) for column, dtype in columns]
        )
        records = [
            dict(zip(arrow_schema.names, row, strict=True))
            for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, arrow_schema), output_dir / f"{name}.parquet"
        )
