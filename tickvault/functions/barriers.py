"""Prevent the optimizer from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct


def with_optimizer_barrier(**columns: Column) -> Column:
    """Add columns in a ``select`` so that downstream filters and joins reuse their computed values.

    The optimizer otherwise inlines a column's expression into every predicate that references it,
    regardless of cost. It does not inline through a generator, even one that yields a single row.
    """
    return inline(
        array(struct(*[value.alias(name) for name, value in columns.items()]))
    )
