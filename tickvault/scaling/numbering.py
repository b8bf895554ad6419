"""Deterministic consecutive ids, independent of input size and partitioning."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    split,
    zeroifnull,
)

from tickvault.scaling.scratch import materialize_with_metrics
from tickvault.session import is_small_input

# monotonically_increasing_id stores the row offset in these low bits and the partition id in the upper bits.
_ROW_OFFSET_BITS = 33


def assign_row_numbers(
    df: DataFrame, order_by: Sequence[str], id_column: str, last_id: int
) -> tuple[DataFrame, int]:
    """Number rows by ``order_by`` from ``last_id + 1``; return the materialized rows and the new last id.

    Rows are range-partitioned, which spreads out hot keys, then sorted and numbered within each partition.
    The row counts of preceding partitions are added as an offset on read. Small inputs use one partition.
    """
    partitioned = (
        df.repartition(1) if is_small_input(df) else df.repartitionByRange(*order_by)
    )
    numbered = partitioned.sortWithinPartitions(*order_by).withColumn(
        id_column, monotonically_increasing_id()
    )
    partition = shiftright(id_column, _ROW_OFFSET_BITS).cast("int")
    offset = col(id_column) % (1 << _ROW_OFFSET_BITS)
    numbered, (count, max_partition) = materialize_with_metrics(
        numbered, F.count("*"), zeroifnull(F.max(partition))
    )

    partition_sizes = (
        dict(numbered.groupBy(partition).count().collect()) if max_partition else {}
    )
    start_ids = accumulate(
        (partition_sizes.get(i, 0) for i in range(max_partition)), initial=last_id + 1
    )
    start_id = split(lit(",".join(map(str, start_ids))), ",").cast("array<bigint>")[
        partition
    ]
    return numbered.withColumn(id_column, start_id + offset), last_id + count
