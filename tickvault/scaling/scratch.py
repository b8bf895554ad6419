"""Intermediate results in the cluster's shared checkpoint folder, safe from executor loss."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tickvault.files import Folder
from tickvault.session import is_small_input

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


@functools.cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="tickvault-")


def _get_shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_root()


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's own folder below ``spark.checkpoint.dir``, removed when it ends."""
    root = _get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(spark, root).make_temporary(
            "tickvault"
        )
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path below ``spark.checkpoint.dir``, removed when the application ends."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a ``with`` block's scratch files when it exits. Intended for long-running applications."""
    with Folder(spark, get_application_folder(spark)).borrow("scope") as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it as Parquet and return a DataFrame that reads the files.

    This truncates the lineage like a checkpoint, but preserves column pruning, filter pushdown
    and size statistics. ``reader`` is the session to read with, and defaults to that of ``df``.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return (reader or df.sparkSession).read.schema(df.schema).parquet(path)


def materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple[DataFrame, list]:
    """Materialize ``df`` and return it with metrics observed during the write, avoiding an extra job."""
    observation = Observation()
    names = [f"metric_{index}" for index in range(len(metrics))]
    materialized_df = materialize(
        df.observe(
            observation, *[metric.alias(name) for metric, name in zip(metrics, names)]
        )
    )
    return materialized_df, list(map(observation.get.get, names))


def materialize_if_expensive(df: DataFrame) -> DataFrame:
    """Materialize a result that will be read several times, unless it is cheap to recompute."""
    return df if is_small_input(df) else materialize(df)
