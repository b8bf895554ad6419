"""Tests that warehouse commits are atomic and updates rewrite only the affected partitions."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from tests.helpers import FailingWarehouse, InjectedFailure, create_df, settings, values
from tickvault.scaling import scratch
from tickvault.session import BUCKETS
from tickvault.sources.tables import ASSETS, Table
from tickvault.sources.warehouse import ConcurrentWriteError, Warehouse

LEFT = Table("left", ("k",), "k int, v string", bucketed_by="k")
RIGHT = Table("right", ("k",), "k int, v string", bucketed_by=None)
PARTITIONED_TABLE = Table(
    "tens",
    ("k",),
    "k int, v string",
    section=lambda: expr("k div 10"),
    bucketed_by=None,
)


def append(warehouse, table, *rows):
    with warehouse.transaction() as tx:
        tx.append(table, create_df(warehouse.spark, table.schema, list(rows)))


def test_set_up_is_idempotent(warehouse):
    assert warehouse.set_up().snapshot().table_names == [
        "assets",
        "datasources",
        "timeseries",
    ]
    assert warehouse.set_up().snapshot().number == 1
    assert warehouse.read(ASSETS).isEmpty()


def test_multi_table_transaction_is_atomic(spark, warehouse):
    with pytest.raises(InjectedFailure), warehouse.transaction() as tx:
        tx.append(LEFT, create_df(spark, LEFT.schema, [(1, "a")]))
        tx.append(RIGHT, tx.read(LEFT))
        assert values(tx.read(RIGHT), "k") == [1]
        assert warehouse.read(LEFT).isEmpty()
        raise InjectedFailure
    assert warehouse.snapshot().table_names == []


def test_failed_background_write_aborts_commit(spark, warehouse):
    df = create_df(spark, LEFT.schema, [(1, "a")])
    with pytest.raises(InjectedFailure), FailingWarehouse(
        warehouse, RIGHT
    ).transaction() as tx:
        tx.meanwhile(tx.append, RIGHT, df)
        tx.append(LEFT, df)
    assert warehouse.snapshot().table_names == []


def test_earlier_snapshots_remain_readable(spark, warehouse):
    for k in range(5):
        append(warehouse, LEFT, (k, "old"))
    with warehouse.transaction() as tx:
        tx.overwrite(LEFT, create_df(spark, LEFT.schema, [(9, "new")]))
    assert [warehouse.snapshot(n).read(LEFT).count() for n in (0, 2, 5, 6, None)] == [
        0,
        2,
        5,
        1,
        1,
    ]
    assert values(
        warehouse.snapshot(5).appended_since(warehouse.snapshot(3), LEFT), "k"
    ) == [3, 4]
    assert warehouse.snapshot(6).appended_since(warehouse.snapshot(3), LEFT) is None


def test_concurrent_writes_conflict_only_on_same_table(warehouse):
    append(warehouse, RIGHT, (1, "a"))
    with warehouse.transaction() as tx:
        append(warehouse, RIGHT, (2, "b"))
        tx.append(LEFT, tx.read(RIGHT))
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as tx:
        tx.append(LEFT, tx.read(RIGHT))
        append(warehouse, LEFT, (3, "c"))
    assert (values(warehouse.read(LEFT), "k"), values(warehouse.read(RIGHT), "k")) == (
        [1, 3],
        [1, 2],
    )


def test_swap_rewrites_only_partitions_with_deleted_rows(
    spark, warehouse, at_both_sizes
):
    append(warehouse, PARTITIONED_TABLE, (30, "kept"))
    unaffected_files = set(warehouse.read(PARTITIONED_TABLE).inputFiles())
    append(warehouse, PARTITIONED_TABLE, (1, "old"), (2, "dropped"), (4, "beside"))
    with warehouse.transaction() as tx:
        tx.swap(
            PARTITIONED_TABLE,
            create_df(spark, "k int", [(1,), (2,)]),
            create_df(spark, PARTITIONED_TABLE.schema, [(1, "new"), (35, "added")]),
        )
    assert values(warehouse.read(PARTITIONED_TABLE), "k", "v") == [
        (1, "new"),
        (4, "beside"),
        (30, "kept"),
        (35, "added"),
    ]
    assert unaffected_files < set(warehouse.read(PARTITIONED_TABLE).inputFiles())


def test_upsert_rewrites_only_affected_bucket(spark, warehouse):
    with settings(spark, {BUCKETS: "5"}):
        append(warehouse, LEFT, *[(k, "old") for k in range(40)])
    files_before = set(warehouse.read(LEFT).inputFiles())
    with warehouse.transaction() as tx:
        tx.upsert(LEFT, create_df(spark, LEFT.schema, [(7, "new")]))
    assert (
        len(files_before) == 5
        and len(files_before - set(warehouse.read(LEFT).inputFiles())) == 1
    )
    assert values(warehouse.read(LEFT), "k", "v") == [
        (k, "new" if k == 7 else "old") for k in range(40)
    ]


def test_commit_metadata_size_is_independent_of_file_count(spark, tmp_path):
    def measure_metadata_bytes(rows_per_file):
        warehouse = Warehouse(spark, str(tmp_path / rows_per_file))
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}):
            append(warehouse, PARTITIONED_TABLE, *[(k, "old") for k in range(20)])
            with warehouse.transaction() as tx:
                tx.upsert(
                    PARTITIONED_TABLE,
                    create_df(spark, PARTITIONED_TABLE.schema, [(7, "new")]),
                )
        assert len(warehouse.read(PARTITIONED_TABLE).inputFiles()) == 20 // int(
            rows_per_file
        )
        return sum(
            file.stat().st_size
            for file in (tmp_path / rows_per_file / "_commits").glob("*.json")
        )

    assert measure_metadata_bytes("1") == measure_metadata_bytes("10")


def test_consolidate_compacts_only_fragmented_partitions(warehouse):
    append(warehouse, PARTITIONED_TABLE, (30, "alone"))
    (unaffected_file,) = warehouse.read(PARTITIONED_TABLE).inputFiles()
    for k in range(3):
        append(warehouse, PARTITIONED_TABLE, (k, "scattered"))
    with warehouse.transaction() as tx:
        tx.consolidate(PARTITIONED_TABLE, max_folders=2)
    compacted_df = warehouse.read(PARTITIONED_TABLE)
    assert (
        len(compacted_df.inputFiles()) == 2
        and unaffected_file in compacted_df.inputFiles()
    )
    assert values(compacted_df, "k") == [0, 1, 2, 30]


def test_retained_snapshots_are_readable_after_deleting_expired_folders(
    spark, warehouse
):
    append(warehouse, PARTITIONED_TABLE, (1, "first"), (30, "kept"))
    for value in ("second", "third"):
        with warehouse.transaction() as tx:
            tx.upsert(
                PARTITIONED_TABLE,
                create_df(spark, PARTITIONED_TABLE.schema, [(1, value)]),
            )
    (expired_dir,) = warehouse.expired_folders(keep_commits=2)
    shutil.rmtree(expired_dir.removeprefix("file:"))
    assert [
        values(warehouse.snapshot(n).read(PARTITIONED_TABLE), "v") for n in (2, 3)
    ] == [["kept", "second"], ["kept", "third"]]
    (next_expired_dir,) = warehouse.expired_folders(keep_commits=1, after_commit=1)
    assert next_expired_dir != expired_dir


def test_schema_evolution_allows_new_columns_and_rejects_type_changes(spark, warehouse):
    append(warehouse, LEFT, (1, "a"))
    with warehouse.transaction() as tx:
        tx.append(LEFT, create_df(spark, "k int, extra double", [(2, 0.5)]))
    assert values(warehouse.read(LEFT), "k", "v", "extra") == [
        (1, "a", None),
        (2, None, 0.5),
    ]
    with warehouse.transaction() as tx:
        tx.append(LEFT, create_df(spark, "k int, announced double", []))
    assert warehouse.read(LEFT).columns == ["k", "v", "extra", "announced"]
    with pytest.raises(ValueError, match="extra"), warehouse.transaction() as tx:
        tx.append(LEFT, create_df(spark, "k int, extra string", [(3, "x")]))


def get_input_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = scratch.materialize(spark.range(3))
    assert all(
        file.is_relative_to(tmp_path) for file in get_input_files(materialized_df)
    )
    assert values(materialized_df, "id") == [0, 1, 2]


def test_scratch_path_does_not_fall_back_to_local_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")


def test_scratch_scope_deletes_only_its_own_files(spark):
    before_scope_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        in_scope_df = scratch.materialize(before_scope_df)
    after_scope_df = scratch.materialize(before_scope_df)
    assert not any(file.exists() for file in get_input_files(in_scope_df))
    assert values(before_scope_df, "id") == values(after_scope_df, "id") == [0, 1, 2]
