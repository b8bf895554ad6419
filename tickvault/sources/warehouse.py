"""Partitioned Parquet tables with atomic multi-table commits.

Spark writes every change to a new folder, with a subfolder per partition. A table's manifest lists
its partition folders, and a small numbered commit references one manifest per table. Readers use
the latest commit. Changes are invisible until committed, so a job can safely stop at any moment.
An update rewrites each affected partition in full; individual files are not tracked.
"""

import json
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickvault.files import Folder
from tickvault.scaling.keyed import prune_to_batch, union_by_name
from tickvault.session import BUCKETS, configure_session, input_bytes, get_setting
from tickvault.sources.tables import CORE_TABLES, Table

_PARTITION_COLUMN = "_part"
# Serialize commits from streams in one application, regardless of the file system's rename guarantees.
_COMMIT_LOCK = threading.Lock()


class ConcurrentWriteError(RuntimeError):
    """Raised when a commit is rejected because another writer changed the same table. Retry the job."""


@dataclass(frozen=True)
class _TableManifest:
    """Metadata for one version of a table.

    ``folders`` are relative to the table directory. ``origin`` is the external path the table was
    created from, if any; partitions that have not been ``rewritten`` are still read from it.
    ``edition`` is incremented whenever rows are removed.
    """

    schema: dict
    buckets: int
    folders: list[str] = field(default_factory=list)
    notes: dict[str, int | str | None] = field(default_factory=dict)
    origin: str | None = None
    rewritten: list[str] = field(default_factory=list)
    edition: int = 0


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _merge_schemas(stored_schema: dict, incoming_schema: StructType) -> dict:
    """Add new columns to a stored schema. Existing columns must keep their types."""
    fields = {
        column.name.lower(): column for column in StructType.fromJson(stored_schema)
    }
    for column in incoming_schema:
        stored_type = fields.setdefault(
            column.name.lower(), column
        ).dataType.simpleString()
        if stored_type != column.dataType.simpleString():
            raise ValueError(
                f"column {column.name} is stored as {stored_type} and cannot change its type"
            )
    return StructType(list(fields.values())).jsonValue()


class Snapshot:
    """A read-only view of all tables as of one commit."""

    def __init__(self, warehouse: "Warehouse", number: int, states: dict[str, str]):
        self.spark = warehouse.spark
        self.number = number
        self.states = states
        self._warehouse = warehouse

    @property
    def table_names(self) -> list[str]:
        """The sorted names of all existing tables."""
        return sorted(self.states)

    def _pointer(self, table: Table) -> _TableManifest | None:
        return self._warehouse._pointer(self.states.get(table.name))

    def _scan(self, table: Table, manifest: _TableManifest) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        scans = []
        if manifest.folders:
            paths = [
                f"{self._warehouse.folder}/{table.name}/{folder}"
                for folder in manifest.folders
            ]
            scans.append(
                self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
            )
        if manifest.origin:
            external_df = (
                self.spark.read.schema(schema)
                .parquet(manifest.origin)
                .select(*schema.names)
            )
            is_current = ~table.partition(manifest.buckets).isin(manifest.rewritten)
            scans.append(
                external_df.where(is_current) if manifest.rewritten else external_df
            )
        if not scans:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(*null_columns).limit(0)
        return union_by_name(*scans)

    def has(self, table: Table) -> bool:
        """Return whether a table exists."""
        return self._pointer(table) is not None

    def read(self, table: Table) -> DataFrame:
        """Read a table. An unwritten table with a declared schema returns an empty DataFrame."""
        if not self.has(table) and table.schema is None:
            raise KeyError(f"table {table.name} has not been written")
        return self._scan(
            table,
            self._pointer(table)
            or _TableManifest(StructType.fromDDL(table.schema).jsonValue(), 1),
        )

    def missing_from(self, table: Table, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the table."""
        if not self.has(table):
            return df
        existing_df = self.read(table)
        if input_bytes(existing_df) > input_bytes(df):
            existing_df = prune_to_batch(existing_df, df, table.key)
        return df.join(existing_df, list(table.key), "left_anti")

    def note(self, table: Table, name: str) -> int | str | None:
        """Return a table property set by a job, or None if it is not set."""
        return self._pointer(table).notes.get(name) if self.has(table) else None

    def has_lost_rows_since(self, base_snapshot: "Snapshot", table: Table) -> bool:
        """Return whether a table was overwritten, or had rows deleted or replaced, after ``base_snapshot``."""
        return (
            base_snapshot.has(table)
            and self._pointer(table).edition != base_snapshot._pointer(table).edition
        )

    def appended_since(
        self, base_snapshot: "Snapshot", table: Table
    ) -> DataFrame | None:
        """Read only the rows appended after ``base_snapshot``; return None if existing rows also changed."""
        current = self._pointer(table)
        previous = base_snapshot._pointer(table)
        if current is None or previous is None:
            return current and self._scan(table, current)
        old_folders = set(previous.folders)
        if not old_folders.issubset(current.folders) or (
            current.origin,
            current.rewritten,
        ) != (previous.origin, previous.rewritten):
            return None
        return self._scan(
            table,
            replace(
                current, origin=None, folders=sorted(set(current.folders) - old_folders)
            ),
        )


class Transaction(Snapshot):
    """A set of changes committed atomically. Reads see the base snapshot plus the transaction's own writes."""

    def __init__(
        self,
        warehouse: "Warehouse",
        base_snapshot: Snapshot,
        executor: ThreadPoolExecutor,
    ):
        super().__init__(warehouse, base_snapshot.number, dict(base_snapshot.states))
        self._drafts: dict[str, _TableManifest] = {}
        self._background = executor
        self._pending: list[Future] = []

    def _pointer(self, table: Table) -> _TableManifest | None:
        return self._drafts.get(table.name) or super()._pointer(table)

    def _change(self, table: Table, **fields) -> None:
        self._drafts[table.name] = replace(self._pointer(table), **fields)
        if self._drafts[table.name] == super()._pointer(table):
            del self._drafts[table.name]

    def _new_edition(self, table: Table, unless_still: _TableManifest) -> None:
        if self._pointer(table) != unless_still:
            self._change(table, edition=unless_still.edition + 1)

    def _partition(self, table: Table) -> Column:
        return table.partition(self._pointer(table).buckets)

    def meanwhile(
        self,
        write_fn: Callable[[Table, DataFrame], DataFrame],
        table: Table,
        df: DataFrame,
    ) -> None:
        """Run a write in a background thread. The caller must not access that table until the next commit."""
        thread_target = inheritable_thread_target(self.spark)(write_fn)
        self._pending.append(
            self._background.submit(copy_context().run, thread_target, table, df)
        )

    def commit(self) -> None:
        """Wait for background writes and commit any pending changes. The transaction stays open."""
        while self._pending:
            self._pending.pop(0).result()
        if self._drafts:
            self.states |= self._warehouse._publish(self._drafts, expected=self.states)
            self._drafts = {}

    def create(
        self, table: Table, schema: StructType | None = None, origin: str | None = None
    ) -> None:
        """Create a table if it does not exist, either empty or referencing the Parquet at ``origin`` in place."""
        if not self.has(table):
            schema_json = (schema or StructType.fromDDL(table.schema)).jsonValue()
            self._drafts[table.name] = _TableManifest(
                schema_json, get_setting(self.spark, BUCKETS), origin=origin
            )

    def record(self, table: Table, name: str, value: int | str | None) -> None:
        """Set a table property, such as the last assigned ID."""
        self._change(table, notes={**self._pointer(table).notes, name: value})

    def append(
        self, table: Table, df: DataFrame, is_grouped: bool = False
    ) -> DataFrame:
        """Append rows and return them as written. New columns are null for existing rows.

        Unless ``is_grouped`` is set, rows are shuffled by partition, with skewed partitions split across tasks.
        """
        self.create(table, schema=None if table.schema else df.schema)
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self._partition(table))
        if table.is_partitioned:
            partitioned_df = (
                partitioned_df
                if is_grouped
                else partitioned_df.hint("rebalance", _PARTITION_COLUMN)
            )
            partitioned_df = partitioned_df.sortWithinPartitions(
                _PARTITION_COLUMN, *table.key
            )
        new_folders = self._warehouse.write_files(table, partitioned_df)
        manifest = self._pointer(table)
        self._change(
            table,
            schema=_merge_schemas(manifest.schema, df.schema),
            folders=manifest.folders + new_folders,
        )
        return self._scan(
            table, _TableManifest(df.schema.jsonValue(), manifest.buckets, new_folders)
        )

    def append_missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Append the rows whose key is not in the table, and return them as written."""
        return self.append(table, self.missing_from(table, df))

    def overwrite(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the rows as written.

        Also increases the table's bucket count if the session setting is higher.
        """
        if previous_manifest := self._pointer(table):
            buckets = max(previous_manifest.buckets, get_setting(self.spark, BUCKETS))
            self._change(table, buckets=buckets, folders=[], origin=None, rewritten=[])
            self._new_edition(table, unless_still=previous_manifest)
        self.append(table, df)
        return self.read(table)

    def _detach(self, table: Table, partitions: Collection[str]) -> DataFrame:
        manifest = self._pointer(table)
        detached = {
            folder
            for folder in manifest.folders
            if _parse_partition_value(folder) in partitions
        }
        rewritten = (
            sorted({*manifest.rewritten, *partitions}) if manifest.origin else []
        )
        self._change(
            table,
            folders=[name for name in manifest.folders if name not in detached],
            rewritten=rewritten,
        )
        managed_df = self._scan(
            table, replace(manifest, folders=sorted(detached), origin=None)
        )
        if rewritten == manifest.rewritten:
            return managed_df
        return union_by_name(
            managed_df,
            self._scan(table, replace(manifest, folders=[])).where(
                self._partition(table).isin(rewritten)
            ),
        )

    def take_partitions(self, table: Table, affected_df: DataFrame) -> DataFrame:
        """Detach the partitions that ``affected_df`` maps to, and return their rows for rewriting."""
        self.create(table, schema=None if table.schema else affected_df.schema)
        return self._detach(
            table,
            {
                value
                for (value,) in affected_df.select(self._partition(table))
                .distinct()
                .collect()
            },
        )

    def swap(self, table: Table, deletes_df: DataFrame, inserts_df: DataFrame) -> None:
        """Delete ``deletes_df`` by key and insert ``inserts_df``. Only partitions with deletes are rewritten.

        ``deletes_df`` is read twice, so it should be materialized.
        """
        if previous_manifest := self._pointer(table):
            retained_df = self.take_partitions(table, deletes_df).join(
                deletes_df, list(table.key), "left_anti"
            )
            self._new_edition(table, unless_still=previous_manifest)
            inserts_df = union_by_name(inserts_df, retained_df)
        self.append(table, inserts_df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert a materialized ``df`` by key. The table's partitioning must be derived from its key."""
        self.swap(table, df, df)

    def consolidate(self, table: Table, max_folders: int = 1) -> None:
        """Compact the partitions that appends have fragmented across more than ``max_folders`` folders."""
        partitions = (
            sorted(map(_parse_partition_value, self._pointer(table).folders))
            if self.has(table)
            else []
        )
        fragmented = {
            value
            for value, lead_value in zip(partitions, partitions[max_folders:])
            if value == lead_value
        }
        if fragmented:
            df = self._detach(table, fragmented)
            self.append(table, df if table.is_partitioned else df.hint("rebalance"))


class Warehouse:
    """A folder of tables on storage shared by all executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self.folder = Folder(spark, folder).path
        self._commits = Folder(spark, f"{self.folder}/_commits")
        self._pointers: dict[str, _TableManifest] = {}

    def set_up(self) -> "Warehouse":
        """Create the registry, history and points tables if they do not exist."""
        with self.transaction() as tx:
            for table in CORE_TABLES:
                tx.create(table)
        return self

    def snapshot(self, number: int | None = None) -> Snapshot:
        """Return the snapshot as of a commit, by default the latest. Commit 0 has no tables."""
        number = self._last_commit() if number is None else number
        return Snapshot(
            self,
            number,
            json.loads(self._commits.read_text(f"{number}.json")) if number else {},
        )

    def read(self, table: Table) -> DataFrame:
        """Read the latest version of a table. Later commits don't affect the returned DataFrame."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or discards uncommitted changes if the block raises."""
        with ThreadPoolExecutor(max_workers=1) as executor:
            tx = Transaction(self, self.snapshot(), executor)
            yield tx
            tx.commit()

    def write_files(self, table: Table, df: DataFrame) -> list[str]:
        """Write rows to new partition folders not yet listed in any manifest, and return their relative paths."""
        write_id = uuid.uuid4().hex
        df.write.partitionBy(_PARTITION_COLUMN).parquet(
            path := f"{self.folder}/{table.name}/{write_id}"
        )
        return [
            f"{write_id}/{child}"
            for child in Folder(self.spark, path).names()
            if child.startswith(_PARTITION_COLUMN)
        ]

    def expired_folders(
        self, keep_commits: int = 1, after_commit: int = 0
    ) -> list[str]:
        """List the partition folders referenced only by commits older than the last ``keep_commits``.

        Deleting them expires those snapshots and is safe for concurrent writers. Pass the last
        expired commit as ``after_commit`` to exclude previously listed folders.
        """

        def get_referenced_folders(commit_numbers: range) -> set[str]:
            entries = {
                entry
                for number in commit_numbers
                for entry in self.snapshot(number).states.items()
            }
            return {
                f"{name}/{folder}"
                for name, manifest_file in entries
                for folder in self._pointer(manifest_file).folders
            }

        if keep_commits < 1:
            raise ValueError("the latest commit must be kept")
        commits = range(1, self._last_commit() + 1)
        expired = get_referenced_folders(
            commits[after_commit:-keep_commits]
        ) - get_referenced_folders(commits[-keep_commits:])
        return [f"{self.folder}/{folder}" for folder in sorted(expired)]

    def _pointer(self, manifest_file: str | None) -> _TableManifest | None:
        cache = self._pointers
        if manifest_file is not None and manifest_file not in cache:
            cache[manifest_file] = _TableManifest(
                **json.loads(self._commits.read_text(manifest_file))
            )
        return cache.get(manifest_file)

    def _last_commit(self) -> int:
        """Find the latest commit by exponential search over the consecutive numbers, avoiding a full listing."""

        def is_unused(number: int) -> bool:
            return not self._commits.has(f"{number}.json")

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_unused)

    def _publish(
        self, changed_manifests: dict[str, _TableManifest], expected: dict[str, str]
    ) -> dict[str, str]:
        """Commit on top of any concurrent changes to other tables, and return the new manifest file names."""
        manifest_files = {
            name: f"pointer-{uuid.uuid4().hex}.json" for name in changed_manifests
        }
        for name, manifest in changed_manifests.items():
            self._commits.write(
                manifest_files[name], json.dumps(asdict(manifest)).encode()
            )
        with _COMMIT_LOCK:
            published = False
            while not published:
                latest = self.snapshot()
                for name in changed_manifests:
                    if latest.states.get(name) != expected.get(name):
                        raise ConcurrentWriteError(
                            f"table {name} was changed by another writer"
                        )
                commit = json.dumps(latest.states | manifest_files).encode()
                published = self._commits.publish(f"{latest.number + 1}.json", commit)
        self._pointers = {
            manifest_files[name]: manifest
            for name, manifest in changed_manifests.items()
        }
        return manifest_files
