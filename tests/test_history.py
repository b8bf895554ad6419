"""Tests for writing and reading the asset version history."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    FailingWarehouse,
    InjectedFailure,
    day,
    create_df,
    collect_dicts,
    values,
)
from tickvault import schemas
from tickvault.jobs import answers
from tickvault.jobs import assets as jobs
from tickvault.operators import history, lineage, lookups, versioning
from tickvault.scaling.scratch import materialize
from tickvault.sources import tables
from tickvault.sources.warehouse import Warehouse

INTERVAL_COLUMNS = ("seq", "source_id", "valid_from", "valid_to", "is_deleted")


def upsert(seq, asset_id, day_number, attributes, source_id):
    instrument_class = "bond" if asset_id == "d" else "crypto"
    return (
        seq,
        "upsert",
        day(day_number),
        asset_id,
        "S",
        instrument_class,
        "D",
        "R",
        attributes,
        source_id,
    )


def delete(seq, asset_id, day_number):
    return seq, "delete", day(day_number), asset_id


def make_version(seq, asset_id, start_day, end_day, symbol=None):
    return (
        seq,
        asset_id,
        symbol,
        *[None] * 5,
        day(start_day),
        end_day and day(end_day),
        False,
    )


CHANGE_LOG = [
    upsert(1, "a", 1, {"p": 100, "q": 1}, "one"),
    upsert(2, "a", 2, {"q": 1, "p": 100}, "two"),
    upsert(3, "a", 3, {"p": 110}, "one"),
    upsert(4, "a", 4, {"p": 110}, "two"),
    delete(5, "a", 5),
    delete(6, "a", 6),
    upsert(7, "a", 7, {"p": 110}, "two"),
    upsert(8, "b", 1, {"p": 5}, "one"),
    delete(9, "b", 4),
    delete(10, "c", 1),
    upsert(11, "d", 2, {}, "two"),
    upsert(12, "d", 2, {"p": None}, "two"),
]
EXPECTED_HISTORY = [
    (1, "one", day(1), day(3), False),
    (3, "one", day(3), day(5), False),
    (5, "one", day(5), day(7), True),
    (7, "two", day(7), None, False),
    (8, "one", day(1), day(4), False),
    (9, "one", day(4), None, True),
    (11, "two", day(2), day(2), False),
    (12, "two", day(2), None, False),
]


def apply(warehouse, changes):
    return jobs.apply_changes(
        warehouse, create_df(warehouse.spark, schemas.ASSET_CHANGES, changes), day(30)
    )


@pytest.fixture(scope="module")
def assets(spark, tmp_path_factory):
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("history")))
    apply(warehouse, CHANGE_LOG)
    return warehouse.read(tables.ASSETS)


@pytest.fixture
def filled(warehouse, assets):
    with warehouse.transaction() as tx:
        tx.append(tables.ASSETS, assets)
    return warehouse


def test_noop_changes_do_not_create_versions(assets):
    assert values(assets, *INTERVAL_COLUMNS) == EXPECTED_HISTORY
    assert values(assets.where("seq = 5"), "symbol", "attributes") == [
        ("S", [("p", 110)])
    ]


def test_ordered_batches_match_single_batch_and_replay_is_idempotent(
    warehouse, at_both_sizes
):
    for first_day, last_day in [(1, 4), (5, 7)]:
        apply(
            warehouse,
            [
                change
                for change in CHANGE_LOG
                if day(first_day) <= change[2] <= day(last_day)
            ],
        )
    commit_number = warehouse.snapshot().number
    assert apply(warehouse, CHANGE_LOG).isEmpty()
    assert warehouse.snapshot().number == commit_number
    assert values(warehouse.read(tables.ASSETS), *INTERVAL_COLUMNS) == EXPECTED_HISTORY


def test_late_changes_and_unknown_ops_are_quarantined(filled):
    changes = [
        upsert(13, "a", 6, {}, "one"),
        (14, "DELETE", day(9), "a"),
        (15, "delete", None, "d"),
    ]
    new_versions_df = apply(filled, changes)
    assert values(new_versions_df, "seq", "valid_from", "replaced_seq") == [
        (15, day(30), 12)
    ]
    assert values(filled.read(tables.REJECTED_CHANGES), "seq", "reason") == [
        (13, "late"),
        (14, "invalid"),
    ]


def test_failed_merge_rolls_back_and_can_be_retried(filled):
    with pytest.raises(InjectedFailure):
        apply(FailingWarehouse(filled, tables.ASSETS), [delete(13, "a", 8)])
    assert values(filled.read(tables.ASSETS), *INTERVAL_COLUMNS) == EXPECTED_HISTORY
    assert values(apply(filled, [delete(13, "a", 8)]), "seq") == [13]


def test_supports_string_attributes(spark):
    ratings = [
        {"rating": "AA", "agency": "x"},
        {"agency": "x", "rating": "AA"},
        {"rating": "A"},
    ]
    changes = [
        upsert(seq, "d", seq, rating, "one") for seq, rating in enumerate(ratings, 1)
    ]
    schema = schemas.ASSET_CHANGES.replace("string, double", "string, string")
    assert values(
        versioning.chain_versions(create_df(spark, schema, changes)), "seq"
    ) == [1, 3]


change_sequences = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from([None, 1.0, 2.0])), max_size=10
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(change_sequences, min_size=20, max_size=30))
def test_arbitrary_changes_produce_valid_history_unchanged_by_rebuild(spark, logs):
    events = [(f"a{index}", *event) for index, log in enumerate(logs) for event in log]
    changes = [
        (
            delete(seq, asset_id, day_number)
            if price is None
            else upsert(seq, asset_id, day_number, {"p": price}, "one")
        )
        for seq, (asset_id, day_number, price) in enumerate(events)
    ]
    changes_df = create_df(spark, schemas.ASSET_CHANGES, changes)
    history_df = materialize(versioning.chain_versions(changes_df))
    assert all(values(history.audit_history(history_df), "is_sound"))
    assert values(
        versioning.rebuild_history(changes_df, history_df), *INTERVAL_COLUMNS
    ) == values(history_df, *INTERVAL_COLUMNS)


def test_listings_exclude_tombstones_and_version_reads_include_them(assets):
    assert values(lookups.get_available_assets(assets, ""), "asset_id") == ["a", "d"]
    assert values(lookups.get_available_assets(assets, "crypto"), "asset_id") == ["a"]
    assert values(lookups.get_current_versions(assets), "seq") == [7, 9, 12]
    assert values(
        lookups.get_versions_as_of(assets, "2024-01-05T01:00:00+01:00"), "seq"
    ) == [5, 9, 12]
    assert values(lookups.get_live_assets(assets, "2024-01-05"), "seq") == [12]


def test_as_of_lookups_return_matches_and_record_misses(spark, filled):
    probes = [
        (1, "a", day(3)),
        (2, "a", day(5)),
        (3, "d", day(2)),
        (4, "d", day(1)),
        (5, "a", None),
    ]
    matched_df = answers.run_as_of_lookups(
        filled, create_df(spark, schemas.PROBES, probes)
    )
    assert values(matched_df, "probe_id", "seq") == [(1, 3), (3, 12), (5, 7)]
    assert values(matched_df.where("probe_id = 3"), "attributes") == [[("p", None)]]
    assert values(filled.read(tables.ASSET_LOOKUP_MISSES), "probe_id", "reason") == [
        (2, "deleted"),
        (4, "unknown"),
    ]


def make_invalid_history():
    rng = random.Random(3)
    nested_versions = [make_version(i, "nested", 1 + i, 90 - i) for i in range(40)]
    starts = [
        (100 + i, f"x{rng.randrange(6)}", rng.randrange(5, 80)) for i in range(120)
    ]
    durations = (-2, 0, 1, 1, 2, 3, 9, 30) * 4
    ends = [
        rng.choice([None, *[start + duration for duration in durations]])
        for *_, start in starts
    ]
    return nested_versions + [
        make_version(*start, end) for start, end in zip(starts, ends)
    ]


def test_asof_join_on_invalid_history_matches_brute_force_lookup(spark, at_both_sizes):
    versions = make_invalid_history()
    timestamps = [None, *[day(half_days / 2) for half_days in range(190)]]
    lookup_keys = [
        (asset_id, ts)
        for asset_id in {row[1] for row in versions} | {"unknown"}
        for ts in timestamps
    ]

    def find_expected_seq(asset_id, ts):
        def contains_timestamp(valid_from, valid_to):
            return (
                valid_to is None
                if ts is None
                else valid_from <= ts and (valid_to is None or ts < valid_to)
            )

        candidates = [
            (row[8], row[0])
            for row in versions
            if row[1] == asset_id and contains_timestamp(row[8], row[9])
        ]
        return max(candidates)[1] if candidates else None

    probes_df = create_df(
        spark, schemas.PROBES, [(i, *key) for i, key in enumerate(lookup_keys)]
    )
    result_df = lookups.lookup_probe_versions(
        probes_df, create_df(spark, schemas.ASSETS, versions)
    )
    assert values(result_df, "probe_id", "version.seq") == [
        (i, find_expected_seq(*key)) for i, key in enumerate(lookup_keys)
    ]


def test_repair_produces_valid_history_and_preserves_original(spark, warehouse):
    with warehouse.transaction() as tx:
        original_rows = values(
            tx.append(
                tables.ASSETS, create_df(spark, schemas.ASSETS, make_invalid_history())
            ),
            *INTERVAL_COLUMNS,
        )
    repaired_df = jobs.repair_history(warehouse)
    assert set(values(history.audit_history(repaired_df), "is_sound")) == {True}
    assert values(history.repair_intervals(repaired_df), *INTERVAL_COLUMNS) == values(
        repaired_df, *INTERVAL_COLUMNS
    )
    assert values(warehouse.read(tables.ASSETS), *INTERVAL_COLUMNS) == original_rows


def test_long_chain_of_shared_symbols_forms_one_connected_component(spark):
    chain = [f"c{number:03d}" for number in random.Random(5).sample(range(150), 150)]
    asset_symbols = [
        (asset_id, f"S{i + offset}")
        for i, asset_id in enumerate(chain)
        for offset in (0, 1)
    ]
    asset_symbols += [(f"p{i}", "POPULAR") for i in range(40)] + [
        ("x", ""),
        ("y", ""),
        ("y", None),
        ("z", "popular"),
    ]
    versions = [
        make_version(seq, asset_id, 1, None, symbol)
        for seq, (asset_id, symbol) in enumerate(asset_symbols)
    ]
    groups = collect_dicts(
        lineage.group_assets_by_symbol(create_df(spark, schemas.ASSETS, versions))
    )
    expected = {"c": ("c000", 150, 151), "p": ("p0", 40, 1)}
    expected |= {"x": ("x", 1, 0), "y": ("y", 1, 0), "z": ("z", 1, 1)}
    assert len(groups) == 193
    assert all(
        tuple(row.values())[1:] == expected[row["asset_id"][0]] for row in groups
    )
