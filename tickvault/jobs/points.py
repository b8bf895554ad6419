"""Jobs that write to the point table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, lit

from tickvault.functions.times import Instant
from tickvault.operators import points
from tickvault.operators.series import filter_visible
from tickvault.scaling.keyed import get_column_max, semi_join_batch, can_broadcast
from tickvault.scaling.numbering import assign_row_numbers
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.schemas import FEED_SEQ, POINT_KEY
from tickvault.sources.tables import REJECTED_POINTS, RETRACTED_POINTS, TIMESERIES
from tickvault.sources.warehouse import Snapshot, Transaction, Warehouse

_LAST_ID_KEY = "last_point_id"
# The highest id already in the table before its first load.
_LAST_ADOPTED_ID_KEY = "last_adopted_point_id"


def append_with_ids(
    tx: Transaction, df: DataFrame, order_by: Sequence[str], dropping: Sequence[str]
) -> DataFrame:
    """Append points with the next sequential ids, assigned in ``order_by`` order, and return the written rows."""
    last_id = tx.note(TIMESERIES, _LAST_ID_KEY)
    if last_id is None:
        last_id = max(0, get_column_max(tx.read(TIMESERIES), "point_id") or 0)
        tx.create(TIMESERIES)
        tx.record(TIMESERIES, _LAST_ADOPTED_ID_KEY, last_id)
    df, last_id = assign_row_numbers(df, order_by, "point_id", last_id)
    written = tx.append(TIMESERIES, df.drop(*dropping))
    tx.record(TIMESERIES, _LAST_ID_KEY, last_id)
    return written


def store_points(
    tx: Transaction,
    batch: DataFrame,
    batch_time: Instant,
    arrival_order: Sequence[str],
    keeps_seq: bool = False,
) -> DataFrame:
    """Append and return the first record to arrive for each new key. Ids are assigned in key order."""
    new_points = points.prepare_points_to_append(
        batch, tx.read(TIMESERIES), batch_time, arrival_order
    )
    if keeps_seq:
        new_points = new_points.withColumn(FEED_SEQ, col("seq"))
    return append_with_ids(tx, new_points, POINT_KEY, dropping=arrival_order)


def ingest_point_batch(
    tx: Transaction, batch: DataFrame, batch_time: Instant, keeps_seq: bool = False
) -> DataFrame:
    """Store a batch from a point feed and quarantine rows that have no timestamp."""
    points.validate_measure_names(batch)
    rejects = batch.where(~points.has_timestamp()).dropDuplicates(["seq"])
    tx.meanwhile(
        tx.append_missing, REJECTED_POINTS, rejects.withColumn("reason", lit("no_time"))
    )
    return store_points(tx, batch, batch_time, ["seq"], keeps_seq)


def append_points(
    warehouse: Warehouse, batch: DataFrame, batch_time: Instant
) -> DataFrame:
    """Append a batch of points, including any extra measures, and return the newly appended points."""
    with warehouse.transaction() as tx:
        return ingest_point_batch(tx, batch, batch_time)


def store_retractions(tx: Transaction, retractions: DataFrame) -> DataFrame:
    """Soft-delete the visible points matching ``retractions``, log them, and return their ids and keys.

    Points never move between partitions, so rewriting the affected partitions needs only a local sort,
    unless there are too many ids to broadcast.
    """
    matched = semi_join_batch(
        filter_visible(tx.read(TIMESERIES)), retractions, POINT_KEY
    )
    retracted, (count,) = materialize_with_metrics(
        matched.select("point_id", *POINT_KEY), F.count("*")
    )
    if count:
        tx.meanwhile(tx.append, RETRACTED_POINTS, retracted)
    flags = retracted.select("point_id", lit(True).alias("_hidden"))
    is_small = can_broadcast(tx.spark, count)
    df = tx.take_partitions(TIMESERIES, retracted).join(
        broadcast(flags) if is_small else flags, "point_id", "left"
    )
    updated = df.withColumn(
        "is_deleted", col("is_deleted") | isnotnull("_hidden")
    ).drop("_hidden")
    tx.append(TIMESERIES, updated, is_grouped=is_small)
    return retracted


def retract_points(warehouse: Warehouse, retractions: DataFrame) -> DataFrame:
    """Soft-delete the points matching ``retractions``, and return the ids and keys of those newly deleted."""
    with warehouse.transaction() as tx:
        return store_retractions(tx, retractions)


def changes_between(
    before: Snapshot, after: Snapshot
) -> tuple[DataFrame, DataFrame] | None:
    """Return the points loaded and keys retracted since ``before``, or None if the changes may be incomplete.

    If partitions have been rewritten, new points are identified by their monotonically increasing ids.
    """
    if not after.has(TIMESERIES) or after.has_lost_rows_since(before, TIMESERIES):
        return None
    stored = after.read(TIMESERIES)
    loaded = after.appended_since(before, TIMESERIES)
    if loaded is None:
        last_id = before.note(TIMESERIES, _LAST_ID_KEY) or after.note(
            TIMESERIES, _LAST_ADOPTED_ID_KEY
        )
        if last_id is None and after.note(TIMESERIES, _LAST_ID_KEY):
            return None
        loaded = stored.where(col("point_id") > lit(last_id))
    retracted = (
        after.appended_since(before, RETRACTED_POINTS)
        if after.has(RETRACTED_POINTS)
        else stored.limit(0)
    )
    return None if retracted is None else (loaded, retracted.select(*POINT_KEY))


def compact_points(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the point table and rewrite it as a single sorted set of files.

    Returns the deduplicated points with their ``copies_dropped`` count.
    """
    with warehouse.transaction() as tx:
        deduplicated = materialize(points.deduplicate_points(tx.read(TIMESERIES)))
        tx.overwrite(TIMESERIES, deduplicated.drop("copies_dropped"))
    return deduplicated
