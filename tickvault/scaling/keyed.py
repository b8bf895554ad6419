"""Skew-tolerant joins and per-key row selection."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    octet_length,
    pmod,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
    zeroifnull,
)

from tickvault.functions.times import epoch_day
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.session import MAX_BROADCAST_BYTES, is_small_input, get_setting

# Size of a broadcast hash table entry: per key (excluding string data) and per 64-bit hash.
_BYTES_PER_KEY = 64
_BYTES_PER_HASH = 48
# Each Bloom filter block is a row of this many 64-bit words. The false positive rate is about 0.1%
# at the maximum bits per key and about one third at the minimum.
_WORDS_PER_BLOCK = 8
_FEWEST_BITS_PER_KEY, _MOST_BITS_PER_KEY = 4, 16


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a ``lookup`` with few rows per key.

    Adaptive query execution broadcasts the lookup if it is small and otherwise splits the skewed
    partitions of ``df``. Splitting requires both sides to come directly from the join's own shuffle,
    which a lookup just aggregated by the same keys would skip, so the lookup is repartitioned first.
    Hash partitioning is used because round-robin over recomputed sums may be nondeterministic.
    """
    join_keys = [keys] if isinstance(keys, str) else list(keys)
    if not is_small_input(df, lookup):
        lookup = lookup.repartition(xxhash64(*join_keys))
    return df.join(lookup, join_keys, how)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Aggregating the union can replace a full outer join without sending all rows of a hot key to one task.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    select_row: Callable[[Column], Column],
    *extra_aggs: Column,
) -> DataFrame:
    value_struct = struct(*[f"`{name}`" for name in df.columns if name not in keys])
    aggregated = df.groupBy(*keys).agg(
        select_row(value_struct).alias("_row"), *extra_aggs
    )
    return aggregated.select(*keys, "_row.*", *aggregated.columns[len(keys) + 1 :])


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with any ``extra_aggs`` appended as columns.

    Unlike ``dropDuplicates``, the ordering determines which row is kept. Unlike a window, partial
    aggregation runs before the shuffle, so each input partition emits at most one row per key.
    """
    return _select_row_per_key(
        df, keys, lambda row: min_by(row, struct(*order_by)), *extra_aggs
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``; see :func:`first_per_key`."""
    return _select_row_per_key(
        df, keys, lambda row: max_by(row, struct(*order_by)), *extra_aggs
    )


def can_broadcast(spark: SparkSession, entry_count: int, string_bytes: int = 0) -> bool:
    """Check if a hash table of ``entry_count`` 64-bit values plus ``string_bytes`` fits the broadcast limit."""
    return entry_count * _BYTES_PER_HASH + string_bytes <= get_setting(
        spark, MAX_BROADCAST_BYTES
    )


def _apply_bloom_filter(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str], key_count: int
) -> DataFrame:
    """Filter ``stored`` by a Bloom filter of the batch keys, if a selective one fits the broadcast limit.

    A key's hash selects one block of the filter and sets one bit in each of its words. ``key_count``
    only sizes the filter: there are no false negatives, even if it is inaccurate.
    """
    block_bits = 64 * _WORDS_PER_BLOCK
    max_blocks = get_setting(stored.sparkSession, MAX_BROADCAST_BYTES) // (
        _BYTES_PER_HASH + block_bits // 8
    )
    block_count = min(max_blocks, key_count * _MOST_BITS_PER_KEY // block_bits + 1)
    if block_count * block_bits <= key_count * _FEWEST_BITS_PER_KEY:
        return stored
    key_hash = xxhash64(*keys)
    one = lit(1).cast("bigint")
    block_id = pmod(xxhash64(key_hash), lit(block_count))
    masks = {
        f"_word_{word}": call_function(
            "shiftleft", one, shiftright(key_hash, 6 * word).bitwiseAND(63).cast("int")
        )
        for word in range(_WORDS_PER_BLOCK)
    }
    bloom = batch.groupBy(block_id.alias("_block")).agg(
        *[bit_or(mask).alias(word) for word, mask in masks.items()]
    )
    bit_checks = [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
    return stored.join(
        broadcast(materialize(bloom)),
        [block_id == col("_block"), *bit_checks],
        "left_semi",
    )


def _filter_by_key_hashes(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` by hashes of the batch keys, with timestamps truncated to days.

    Falls back to a Bloom filter if there are too many hashes to broadcast.
    """
    spark = stored.sparkSession
    dtypes = dict(batch.dtypes)
    key_hash = xxhash64(
        *[epoch_day(col(key)) if dtypes[key] == "timestamp" else key for key in keys]
    )
    approx_hash_count, key_count = batch.agg(
        *map(approx_count_distinct, (key_hash, xxhash64(*keys)))
    ).first()
    if can_broadcast(spark, approx_hash_count):
        hashes, (hash_count,) = materialize_with_metrics(
            batch.select(key_hash.alias("_mark")).distinct(), count("*")
        )
        if can_broadcast(spark, hash_count):
            return stored.join(broadcast(hashes), key_hash == col("_mark"), "left_semi")
    return _apply_bloom_filter(stored, batch, keys, key_count)


def _prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Prefilter ``stored`` by the batch keys without shuffling it; also return whether the filter is exact."""
    if is_small_input(stored):
        return stored, False
    dtypes = dict(batch.dtypes)
    key_exprs = [
        unix_micros(key) if dtypes[key] == "timestamp" else col(key) for key in keys
    ]
    string_lengths = [
        zeroifnull(octet_length(key)) for key in keys if dtypes[key] == "string"
    ]
    estimated_bytes, *key_ranges = batch.agg(
        zeroifnull(F.sum(sum(string_lengths, lit(_BYTES_PER_KEY)))),
        *[array(F.min(expr), F.max(expr)) for expr in key_exprs],
    ).first()
    for key, key_range in zip(keys, key_ranges):
        bounds = [lit(bound) for bound in key_range]
        if dtypes[key] == "timestamp":
            bounds = [timestamp_micros(bound.cast("bigint")) for bound in bounds]
        stored = stored.where(col(key).between(*bounds))
    if estimated_bytes > get_setting(stored.sparkSession, MAX_BROADCAST_BYTES):
        return _filter_by_key_hashes(stored, batch, keys), False
    return stored.join(broadcast(batch.select(*keys)), list(keys), "left_semi"), True


def prune_to_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prune rows whose key is not in ``batch`` from a large ``stored`` table without shuffling it.

    One job collects batch statistics. Each key column's min/max range is pushed down to the scan to
    skip row groups. The remaining rows are filtered by the first of these that fits the broadcast limit:
    the keys, their coarser hashes, or a Bloom filter. Unmatched rows can remain, so this reduces a join's
    input but does not replace the join. Key columns must have the same types on both sides.
    """
    return _prefilter_by_keys(stored, batch, keys)[0]


def semi_join_batch(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the ``stored`` rows whose key is in ``batch``; see :func:`prune_to_batch`."""
    stored, is_exact = _prefilter_by_keys(stored, batch, keys)
    if is_exact:
        return stored
    return join_lookup(stored, batch.select(*keys).distinct(), keys, "left_semi")


def get_column_max(df: DataFrame, column: str) -> int | None:
    """Return the maximum value of a column, in one job without a shuffle."""
    max_row = df.select(column).orderBy(desc(column)).first()
    return max_row[0] if max_row else None
