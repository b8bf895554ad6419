"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a read-only dataset directory with one Parquet file per table. A query that writes
runs its job on a temporary warehouse seeded from the dataset's stored tables, so it previews the
job's effect on them. Each module has a companion ``*_sql.py`` with equivalent DuckDB SQL, whose
results the tests compare with those of the queries.
"""

# Default batch timestamp for loading a dataset's pending input.
BATCH_TIME = "2024-07-15T00:00:00Z"
