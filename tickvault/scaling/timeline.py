"""Skew-aware window computations that split hot keys across tasks.

``Window.partitionBy(key)`` sorts all rows of a key in a single task, and one popular asset can
account for a third of a table. A :class:`Timeline` first takes a small sample. If no key exceeds
the target slice size, it uses a plain window. Otherwise it range-partitions the hot keys into slices
of roughly equal size, materializes their rows, runs the window within each slice, and merges the
results with a carry-over aggregate from the other slices. Both paths give the same results.
Apart from sampling, the source is read twice, regardless of how many scans follow.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    first,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tickvault.functions.barriers import with_optimizer_barrier
from tickvault.scaling.scratch import materialize, materialize_with_metrics
from tickvault.session import (
    MIN_SLICE_ROWS,
    is_small_input,
    get_setting,
    get_shuffle_partitions,
)

# Approximate cap on the number of slice boundaries at any input size, which bounds the broadcast.
MAX_SLICES = 1 << 17
_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 24

_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowFold:
    """A window computation that can be evaluated per slice and then merged.

    ``over`` evaluates it over a window. ``total`` reduces a slice, given its sort order, to a partial
    aggregate, so applying ``over`` to these aggregates gives each slice's carry-over value.
    ``merge`` combines the slice-local result with the carry-over value, which may be null.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    total: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_value(value: Column) -> WindowFold:
    """Return a fold for the previous row's value, or null. Wrap nullable values in a struct."""
    return WindowFold(value, lambda v, w: lag(v).over(w), max_by, coalesce)


def lead_value(value: Column) -> WindowFold:
    """Return a fold for the next row's value, or null. Wrap nullable values in a struct."""
    return WindowFold(value, lambda v, w: lead(v).over(w), min_by, coalesce)


def first_before(value: Column) -> WindowFold:
    """Return a fold for the first non-null value in the preceding rows."""
    return WindowFold(
        value,
        lambda v, w: first(v, ignorenulls=True).over(_preceding_rows_window(w)),
        lambda v, sort_key: min_by(v, when(v.isNotNull(), sort_key)),
        lambda local, carryover: coalesce(carryover, local),
    )


def last_before(value: Column) -> WindowFold:
    """Return a fold for the last non-null value in the preceding rows."""
    return WindowFold(
        value,
        lambda v, w: last(v, ignorenulls=True).over(_preceding_rows_window(w)),
        lambda v, sort_key: max_by(v, when(v.isNotNull(), sort_key)),
        coalesce,
    )


def max_before(value: Column) -> WindowFold:
    """Return a fold for the maximum value in the preceding rows."""
    return WindowFold(
        value,
        lambda v, w: F.max(v).over(_preceding_rows_window(w)),
        lambda v, _: F.max(v),
        greatest,
    )


def sum_before(value: Column) -> WindowFold:
    """Return a fold for the sum over the preceding rows, or zero if there are none."""
    return WindowFold(
        value,
        lambda v, w: coalesce(F.sum(v).over(_preceding_rows_window(w)), lit(0)),
        lambda v, _: F.sum(v),
        lambda local, carryover: local + zeroifnull(carryover),
    )


def count_before(condition: Column) -> WindowFold:
    """Return a fold for the number of preceding rows that match ``condition``."""
    return sum_before(when(condition, 1))


def row_index() -> WindowFold:
    """Return a fold for the zero-based index of each row within its key."""
    return sum_before(lit(1))


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], min_rows: int
) -> tuple[DataFrame, int] | None:
    """Return each hot key's sorted boundaries (``_cuts``) and the maximum count per key; None if no key is hot.

    The sample only affects how balanced the slices are. Any boundaries give correct results as long
    as all tasks see the same ones, which is why they are materialized.
    """
    spark = df.sparkSession
    stride = min(_SAMPLES_PER_SLICE, min_rows)
    sampled_keys_df = df.select(*keys, *order_by).sample(stride / min_rows, seed=0)
    sample_df, (sample_count,) = materialize_with_metrics(
        sampled_keys_df.select(*keys, struct(*order_by).alias("place")), count("*")
    )

    num_slices = min(_SLICES_PER_PARTITION * get_shuffle_partitions(spark), MAX_SLICES)
    samples_per_slice = max(stride, sample_count / num_slices)
    if sample_count <= samples_per_slice:
        return None

    # Downsample to `stride` rows per slice so the sample is bounded in size and can be ranked per key.
    rank = row_number().over(Window.partitionBy(*keys).orderBy("place"))
    ranked_df = sample_df.sample(stride / samples_per_slice, seed=1).withColumn(
        "rank", rank
    )
    split_points_df = ranked_df.where(pmod("rank", lit(stride)) == 0)
    boundaries_df = split_points_df.groupBy(*keys).agg(
        sort_array(collect_list("place")).alias("_cuts")
    )
    boundaries_df, (max_boundaries,) = materialize_with_metrics(
        boundaries_df, F.max(size("_cuts"))
    )
    return (boundaries_df, max_boundaries) if max_boundaries else None


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Filter to the hot keys and assign each row a slice index by binary search over its key's boundaries."""
    slice_index = col("_found")
    search_df = df.join(broadcast(boundaries_df), list(keys)).withColumns(
        {"_sought": struct(*order_by), "_found": lit(0)}
    )
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_index = slice_index + (1 << bit)
        reaches_boundary = get("_cuts", candidate_index - 1) <= col("_sought")
        search_df = search_df.withColumn(
            "_found", when(reaches_boundary, candidate_index).otherwise(slice_index)
        )
    # Without a barrier, predicate pushdown would inline the steps, tripling the expression size with each one.
    return search_df.select(
        *df.columns, with_optimizer_barrier(**{_SLICE_COLUMN: slice_index})
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by ``keys`` and sorted by ``order_by``.

    Chained scans share one shuffle of the non-skewed keys. The materialized hot keys are shuffled once per scan.
    """

    _cool: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        gauge: DataFrame | None = None,
        min_slice_rows: int | None = None,
    ) -> "Timeline":
        """Detect hot keys and split them into slices. Detection runs a job unless the input is small.

        ``order_by`` must be unique within each key. If given, ``gauge`` is sampled instead of ``df``;
        it should be cheaper to compute and similarly distributed over the same key and order columns.
        For rows that are expensive to process, set ``min_slice_rows`` to enable slicing at any input size.
        """
        gauge = df if gauge is None else gauge
        if min_slice_rows is None and is_small_input(gauge):
            return cls(df, keys, order_by)
        boundary_info = _compute_slice_boundaries(
            gauge,
            keys,
            order_by,
            min_slice_rows or get_setting(df.sparkSession, MIN_SLICE_ROWS),
        )
        if boundary_info is None:
            return cls(df, keys, order_by)
        boundaries_df, max_boundaries = boundary_info
        non_skewed_df = df.join(
            broadcast(boundaries_df.select(*keys)), list(keys), "left_anti"
        ).select(*df.columns)
        return cls(
            non_skewed_df,
            keys,
            order_by,
            materialize(
                _assign_slices(df, keys, order_by, boundaries_df, max_boundaries)
            ),
        )

    @property
    def rows(self) -> DataFrame:
        """All rows, including the columns added by scans."""
        non_skewed_df, skewed_df = self.cool_and_hot()
        return (
            non_skewed_df if skewed_df is None else non_skewed_df.unionByName(skewed_df)
        )

    def cool_and_hot(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of keys that fit in one task and the rows of hot keys (None if there are none).

        Each hot key has at least one slice boundary, so there are at most about ``MAX_SLICES`` hot keys.
        """
        return self._cool, None if self._hot is None else self._hot.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "Timeline":
        """Filter the timeline so that later scans only see rows matching ``condition``."""
        skewed_df = None if self._hot is None else self._hot.where(condition)
        return replace(self, _cool=self._cool.where(condition), _hot=skewed_df)

    def scan(self, **folds: WindowFold) -> "Timeline":
        """Add one column for each named fold."""

        def apply_folds(df: DataFrame, *partition_cols: str) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(*self._order)
            return df.withColumns(
                {name: fold.over(fold.value, window) for name, fold in folds.items()}
            )

        skewed_df = self._hot
        slice_keys = [*self._keys, _SLICE_COLUMN]
        if skewed_df is not None:
            merged_cols = {
                name: fold.merge(col(name), col("_inherited")[name])
                for name, fold in folds.items()
            }
            skewed_df = apply_folds(skewed_df, *slice_keys).join(
                materialize(self._inheritance(folds)), slice_keys, "left"
            )
            skewed_df = skewed_df.withColumns(merged_cols).drop("_inherited")
        return replace(self, _cool=apply_folds(self._cool, *self._keys), _hot=skewed_df)

    def _inheritance(self, folds: dict[str, WindowFold]) -> DataFrame:
        """Return one row per slice of a hot key, with its carry-over values from the other slices."""
        slice_totals_df = self._hot.groupBy(*self._keys, _SLICE_COLUMN).agg(
            *[
                fold.total(fold.value, struct(*self._order)).alias(name)
                for name, fold in folds.items()
            ]
        )
        cross_slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        carryover_cols = [
            fold.over(col(name), cross_slice_window).alias(name)
            for name, fold in folds.items()
        ]
        return slice_totals_df.select(
            *self._keys, _SLICE_COLUMN, struct(*carryover_cols).alias("_inherited")
        )
