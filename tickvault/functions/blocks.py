"""Aligned power-of-two blocks (dyadic intervals) of positive integers, to turn range joins into equi-joins.

Block ``(level, index)`` contains the numbers ``n`` with ``n >> level == index``. Any range is the
disjoint union of at most two blocks per level, and a number lies in one block per level. So a
number is in a range if and only if they share a block, and each side can be aggregated per block
before the join. This replaces a cross join of ranges and numbers with work proportional to
``(ranges + numbers) * levels``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    flatten,
    lit,
    sequence,
    struct,
    transform,
    when,
)


def _shift_right(value: Column, level: Column) -> Column:
    return call_function("shiftright", value.cast("bigint"), level)


def _block_struct(level: Column, index: Column) -> Column:
    return struct(level.alias("level"), index.alias("index"))


def _max_block_level(length: Column) -> Column:
    """Return the level of the largest block whose size is at most ``length``."""
    return F.length(F.bin(length)) - 1


def blocks_containing(number: Column) -> Column:
    """Return the blocks of positive integers that contain ``number``, one per level."""
    levels = sequence(lit(0), _max_block_level(number))
    return transform(
        levels, lambda level: _block_struct(level, _shift_right(number, level))
    )


def split_range_into_blocks(start: Column, stop: Column) -> Column:
    """Return the fewest disjoint blocks that exactly cover ``[start, stop)``, where ``0 < start < stop``."""

    def get_boundary_blocks(level: Column) -> Column:
        first = -_shift_right(-start, level)
        end = _shift_right(stop, level)
        return array(
            when(
                (first < end) & (first.bitwiseAND(1) == 1), _block_struct(level, first)
            ),
            when(
                (first < end) & (end.bitwiseAND(1) == 1), _block_struct(level, end - 1)
            ),
        )

    levels = sequence(lit(0), _max_block_level(stop - start))
    return array_compact(flatten(transform(levels, get_boundary_blocks)))
