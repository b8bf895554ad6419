"""Jobs that write the asset version history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from tickvault.functions.times import Instant
from tickvault.operators import history, versioning
from tickvault.scaling.keyed import get_column_max, prune_to_batch
from tickvault.scaling.numbering import assign_row_numbers
from tickvault.scaling.scratch import materialize
from tickvault.schemas import INTERNAL_SEQ_RANGE, VERSION_COLUMNS
from tickvault.sources.tables import (
    ASSETS,
    REBUILT_ASSETS,
    REJECTED_CHANGES,
    REPAIRED_ASSETS,
    SEEN_CHANGES,
)
from tickvault.sources.warehouse import Transaction, Warehouse

_LAST_SEQ_KEY = "last_own_seq"


def assign_internal_seqs(
    tx: Transaction, df: DataFrame, order_by: Sequence[str], seq_col: str
) -> DataFrame:
    """Materialize ``df`` with the next internal sequence numbers, assigned in ``order_by`` order.

    Internal sequence numbers identify versions that do not come from the change feed.
    """
    tx.create(ASSETS)
    last_seq = tx.note(ASSETS, _LAST_SEQ_KEY)
    if last_seq is None:
        internal_versions = tx.read(ASSETS).where(
            col("seq").between(INTERNAL_SEQ_RANGE[0], INTERNAL_SEQ_RANGE[-1])
        )
        last_seq = get_column_max(internal_versions, "seq") or INTERNAL_SEQ_RANGE[0]
    numbered, last_seq = assign_row_numbers(df, order_by, seq_col, last_seq)
    tx.record(ASSETS, _LAST_SEQ_KEY, last_seq)
    return numbered


def accept_changes(
    tx: Transaction, changes: DataFrame, assets: DataFrame, batch_time: Instant
) -> DataFrame:
    """Mark new changes as processed, quarantine late changes and unknown ops, and return the valid ones."""
    new_changes = versioning.deduplicate_changes(
        tx.missing_from(SEEN_CHANGES, changes), batch_time
    )
    validated = materialize(versioning.validate_changes(new_changes, assets))
    is_rejected = isnotnull("reason")
    tx.meanwhile(tx.append, SEEN_CHANGES, validated.select("seq"))
    tx.meanwhile(tx.append_missing, REJECTED_CHANGES, validated.where(is_rejected))
    return validated.where(~is_rejected)


def merge_changes(tx: Transaction, accepted: DataFrame, assets: DataFrame) -> DataFrame:
    """Merge accepted changes into the history, given the stored versions of their assets.

    Only open partitions with a version to close are rewritten. Returns the closed and newly opened versions.
    """
    delta = materialize(versioning.compute_history_delta(accepted, assets))
    stored_versions = delta.where("is_seed").withColumn("valid_to", lit(None))
    tx.swap(ASSETS, stored_versions, delta.select(*VERSION_COLUMNS))
    return delta


def apply_changes(
    warehouse: Warehouse, changes: DataFrame, batch_time: Instant
) -> DataFrame:
    """Merge upserts and deletes into the history, and quarantine late changes and unknown ops.

    Returns the new versions, each with the ``replaced_seq`` of the version it superseded.
    """
    with warehouse.transaction() as tx:
        assets = prune_to_batch(tx.read(ASSETS), changes, ["asset_id"])
        delta = merge_changes(
            tx, accept_changes(tx, changes, assets, batch_time), assets
        )
    return delta.where(~col("is_seed")).drop("is_seed")


def rebuild_history(
    warehouse: Warehouse,
    changes: DataFrame,
    batch_time: Instant,
    in_place: bool = False,
) -> DataFrame:
    """Rebuild the history with ``changes`` applied chronologically, including late-arriving ones.

    Writes to ``assets_rebuilt`` for inspection, or overwrites ``assets`` if ``in_place`` is set.
    """
    with warehouse.transaction() as tx:
        deduplicated = versioning.deduplicate_changes(changes, batch_time)
        rebuilt = versioning.rebuild_history(deduplicated, tx.read(ASSETS))
        return tx.overwrite(ASSETS if in_place else REBUILT_ASSETS, rebuilt)


def repair_history(warehouse: Warehouse, in_place: bool = False) -> DataFrame:
    """Repair validity intervals so that each version ends where the next begins.

    Writes to ``assets_repaired`` for inspection, with an ``old_valid_to`` column, or overwrites
    ``assets`` if ``in_place`` is set.
    """
    with warehouse.transaction() as tx:
        repaired = history.repair_intervals(
            tx.read(ASSETS).withColumn("old_valid_to", col("valid_to"))
        )
        if in_place:
            return tx.overwrite(ASSETS, repaired.drop("old_valid_to"))
        return tx.overwrite(REPAIRED_ASSETS, repaired)
