"""Helpers for creating and collecting test DataFrames."""

from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickvault.session import MIN_SLICE_ROWS, SMALL_INPUT_BYTES
from tickvault.sources.tables import Table
from tickvault.sources.warehouse import Warehouse

LARGE_INPUT_CONF = {SMALL_INPUT_BYTES: "0", MIN_SLICE_ROWS: "24"}


def day(number: float) -> datetime:
    """Return midnight UTC of the given day, counted from 2024-01-01 as day 1."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=number - 1)


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame via Arrow, which needs no Python workers. Short rows are padded with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples (scalars for a single column), sorted ascending with nulls first."""
    rows = [tuple(row.values()) for row in collect_dicts(df.select(*columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [row[0] for row in rows]


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]):
    """Temporarily override session config, restoring the previous values on exit."""
    previous_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class InjectedFailure(Exception):
    """A failure deliberately injected by a test."""


class FailingWarehouse(Warehouse):
    """A view of a warehouse that fails immediately after writing files for the given table."""

    def __init__(self, warehouse: Warehouse, failing_table: Table):
        super().__init__(warehouse.spark, warehouse.folder)
        self._doomed = failing_table

    def write_files(self, table: Table, df: DataFrame) -> list[str]:
        folders = super().write_files(table, df)
        if table == self._doomed:
            raise InjectedFailure(table.name)
        return folders
