"""Compare a query with the DuckDB statement of its result."""

import math
from datetime import datetime

import duckdb
from pyspark.sql import DataFrame

from tests.helpers import collect_dicts
from tickvault import schemas

# Numbers must be equal, except in these computed columns. The engines add in different orders, and
# may round a half in different directions, which moves the last kept decimal by the given unit.
_ROUNDING_UNITS = {
    "pct_change": 1e-4,
    "min_close": 1e-6,
    "max_close": 1e-6,
    "avg_close": 1e-6,
    "last_close": 1e-6,
    "predicted_": 1e-6,
    "correlation": 1e-6,
    "mae": 1e-9,
    "rmse": 1e-9,
    "gap_pct": 0,
    "avg_value": 0,
    "total_market_cap": 0,
    "growth": 0,
    "index_level": 0,
}


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[dict]]:
    """Return the column names and rows of a statement over the tables of a dataset."""
    with duckdb.connect() as db:
        for name in schemas.BY_NAME:
            db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        table = db.sql(sql).to_arrow_table()
    return table.column_names, table.to_pylist()


def _non_float_sort_key(row: dict) -> list:
    values = [
        value.timestamp() if isinstance(value, datetime) else value
        for value in row.values()
    ]
    return [
        repr(value)
        for value, raw in zip(values, row.values())
        if not isinstance(raw, float)
    ]


def _values_match(column: str, actual, expected) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float)):
        return actual == expected
    if math.isnan(actual) or math.isnan(expected):
        return math.isnan(actual) and math.isnan(expected)
    unit = next(
        (unit for part, unit in _ROUNDING_UNITS.items() if part in column), None
    )
    if unit is None:
        return actual == expected
    is_near = math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return is_near or math.isclose(abs(actual - expected), unit, rel_tol=1e-3)


def assert_matches_sql(frame: DataFrame, sql: str, data_dir: str) -> None:
    """Check that a frame has the columns and, in any order, the rows of a statement."""
    columns, expected = run_sql(sql, data_dir)
    actual = collect_dicts(frame)
    assert frame.columns == columns
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for got, wanted in zip(
        sorted(actual, key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert all(_values_match(name, got[name], wanted[name]) for name in columns), (
            got,
            wanted,
        )
