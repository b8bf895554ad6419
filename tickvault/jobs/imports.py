"""Move a document store into an empty warehouse from its JSON dump."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit

from tickvault.functions.versions import current_price
from tickvault.jobs.assets import assign_internal_seqs
from tickvault.jobs.points import append_with_ids
from tickvault.operators import dumps
from tickvault.operators.points import validate_measure_names
from tickvault.scaling.keyed import union_by_name
from tickvault.scaling.timeline import Timeline, row_index
from tickvault.schemas import POINT_KEY
from tickvault.sources.tables import (
    ASSETS,
    CORE_TABLES,
    DATASOURCES,
    REJECTED_DOCUMENTS,
    TIMESERIES,
    Table,
)
from tickvault.sources.warehouse import Snapshot, Warehouse

_FIELDS_BY_TABLE = {
    DATASOURCES: dumps.SOURCE_FIELDS,
    ASSETS: dumps.VERSION_FIELDS,
    TIMESERIES: dumps.POINT_FIELDS,
}
_IMPORTED_DUMP_KEY = "imported_dump"
_WRITE_ORDER = ("object_id", "digest")


def import_dump(dump_folder: str, warehouse: Warehouse) -> None:
    """Load a dump's ``datasources``, ``assets`` and ``timeseries`` JSON Lines files in a single commit.

    Versions and points are assigned new ids in the order of their original ids, regardless of line order.
    Extra numeric fields in a point become measures. Invalid documents go to ``quarantine/documents``.
    Re-importing the same dump is a no-op; a different dump is rejected if the warehouse is not empty.
    """
    documents, checksums = {}, []
    for table, fields in _FIELDS_BY_TABLE.items():
        lines = warehouse.spark.read.text(f"{dump_folder}/{table.name}")
        documents[table], checksum = dumps.read_documents(lines, fields)
        checksums.append(checksum)

    def get_valid_rows(table: Table) -> DataFrame:
        return documents[table].where(isnull("reason"))

    with warehouse.transaction() as tx:
        if tx.note(REJECTED_DOCUMENTS, _IMPORTED_DUMP_KEY) == " ".join(checksums):
            return
        if not all(tx.read(table).isEmpty() for table in CORE_TABLES if tx.has(table)):
            raise ValueError("a dump can only be imported into an empty warehouse")
        measures = [
            F.col("other")[name].alias(name)
            for name in dumps.find_extra_measures(get_valid_rows(TIMESERIES))
        ]
        base_columns = [
            f"row.{name}" for name in (*POINT_KEY, "close", "volume", "object_id")
        ]
        validate_measure_names(
            get_valid_rows(TIMESERIES).select(*base_columns, "digest", *measures)
        )

        tx.append(DATASOURCES, get_valid_rows(DATASOURCES).select("row.*"))
        versions = assign_internal_seqs(
            tx, get_valid_rows(ASSETS).select("row.*", "digest"), _WRITE_ORDER, "seq"
        )
        tx.append(ASSETS, versions.drop(*_WRITE_ORDER))
        points = get_valid_rows(TIMESERIES).select("row.*", "digest", *measures)
        append_with_ids(tx, points, _WRITE_ORDER, dropping=_WRITE_ORDER)
        rejects = [
            df.where(isnotnull("reason")).select(
                lit(table.name).alias("table_name"), "reason", "raw_text"
            )
            for table, df in documents.items()
        ]
        tx.append(REJECTED_DOCUMENTS, union_by_name(*rejects))
        tx.record(REJECTED_DOCUMENTS, _IMPORTED_DUMP_KEY, " ".join(checksums))


def build_inventory(snapshot: Snapshot) -> DataFrame:
    """Union the core tables into a common schema for import validation, numbering rows by id per owner."""

    def project_table(
        table: Table, *extra_columns: Column | str, **columns: Column | str
    ) -> DataFrame:
        renamed = [
            (F.col(col) if isinstance(col, str) else col).alias(name)
            for name, col in columns.items()
        ]
        return snapshot.read(table).select(
            lit(table.name).alias("table_name"), *renamed, *extra_columns
        )

    provider = "data_source_id"
    combined = union_by_name(
        project_table(
            DATASOURCES,
            owner_id=provider,
            provider=provider,
            label="name",
            event_time="registered_at",
        ),
        project_table(
            ASSETS,
            "valid_to",
            "is_deleted",
            owner_id="asset_id",
            id="seq",
            provider="source_id",
            label="description",
            event_time="valid_from",
            price=current_price(),
        ),
        project_table(
            TIMESERIES,
            "ingested_at",
            "is_deleted",
            owner_id="asset_id",
            id="point_id",
            provider=provider,
            event_time="ts",
            price="close",
        ),
    )
    numbered = (
        Timeline.of(combined, ["table_name", "owner_id"], ["id"])
        .scan(earlier=row_index())
        .rows
    )
    detail_columns = (
        "provider",
        "label",
        "event_time",
        "price",
        "valid_to",
        "ingested_at",
        "is_deleted",
    )
    return numbered.select(
        "table_name",
        "owner_id",
        (F.col("earlier") + 1).alias("row_no"),
        *detail_columns,
    )
