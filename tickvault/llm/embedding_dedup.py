"""Exact near-duplicate detection for embeddings, using tiled comparison with PCA-based pruning.

Unit vectors are projected onto their principal axes, so the leading dimensions carry the most variance.
Dot products between two tiles are accumulated a few dimensions at a time. The remaining dimensions add
at most the product of their norms, so a vector is pruned once no candidate pair can reach the threshold.
Tiles are ordered by the first principal component, and those too far apart along it are never compared.
"""

import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tickvault.llm.columns import content_hash
from tickvault.llm.components import merge_roots, with_roots
from tickvault.scaling.keyed import join_lookup
from tickvault.scaling.scratch import materialize
from tickvault.scaling.shipping import ship_library

# Maximum vector width for PCA, since the square matrix of axes is collected and broadcast.
MAX_AXES = 4096

_STEP_DIMENSIONS = 16
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 2048
# Vectors are shuffled once per candidate tile, so tile size scales with label size, capped at this many values.
_TILES_PER_LABEL, _MAX_TILE_NUMBERS = 16, 1 << 21
# The first principal component, in [-1, 1], is bucketed into this many strips per unit.
_STRIPS_PER_UNIT = 128
# Slack on the pruning bounds, so that rounding errors in the projection never drop a matching pair.
_TOLERANCE = 1e-9
_LINKS_SCHEMA = "key decimal(38), anchor decimal(38), links bigint"


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-width vectors into a matrix, scaling each by a power of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Normalize and project onto ``axes``. On a width mismatch, only normalize: the search is slower but still exact."""
    return (
        _l2_normalize(matrix) @ axes
        if matrix.shape[1] == len(axes)
        else _l2_normalize(matrix)
    )


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        augmented = np.c_[
            np.ones(len(batch)), _l2_normalize(_to_scaled_matrix(batch["vector"]))
        ]
        total = augmented.T @ augmented + (0 if total is None else total)
    if total is not None:
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes, as matrix columns, of the normalized ``vector`` values of the most common ``width``."""
    width = vectors.agg(mode("width", deterministic=True)).first()[0]
    if width is None or width > MAX_AXES:
        return np.eye(1)
    partial_sums = (
        vectors.where(col("width") == width)
        .select("vector")
        .mapInArrow(_compute_moments, "cell bigint, value double")
    )
    sums = (
        partial_sums.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    moments = sums.reshape(width + 1, width + 1) / sums[0]
    return np.linalg.eigh(moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:]))[
        1
    ][:, ::-1].copy()


def _assign_strip(axes: Broadcast, vector_col: str) -> Column:
    def compute_strip_ids(vectors: pa.Array) -> pa.Array:
        widths = vectors.value_lengths().to_numpy()
        first_component = np.zeros(len(vectors))
        for width in np.unique(widths):
            first_component[widths == width] = _project_onto_axes(
                _to_scaled_matrix(vectors.filter(widths == width)), axes.value[:, :1]
            )[:, 0]
        return pa.array(np.floor(first_component * _STRIPS_PER_UNIT).astype(np.int32))

    return arrow_udf(compute_strip_ids, "int")(vector_col)


def _replicate_to_tile_pairs(
    vectors: DataFrame, threshold: float, min_tile_size: int
) -> DataFrame:
    """Replicate each vector to every tile pair (``low``, ``high``) that may contain a match.

    Each strip covers a contiguous range of positions, and its vectors are hashed across that range.
    This keeps tile sizes bounded even when the data is skewed towards one label or strip.
    """
    strip_radius = (
        math.ceil(math.sqrt(2 - 2 * threshold + _TOLERANCE) * _STRIPS_PER_UNIT) + 1
    )
    strip_window = Window.partitionBy("label", "width").orderBy("strip")

    def cumulative_count(strip_offset: int) -> Column:
        return zeroifnull(
            F.sum("count").over(
                strip_window.rangeBetween(Window.unboundedPreceding, strip_offset)
            )
        )

    def to_tile_id(position: Column) -> Column:
        return floor(position / col("tile_size"))

    join_keys = ["label", "width", "strip"]
    target_tile_size = least(
        cumulative_count(Window.unboundedFollowing) / _TILES_PER_LABEL,
        _MAX_TILE_NUMBERS / col("width"),
    )
    strips = (
        vectors.groupBy(*join_keys)
        .count()
        .withColumn("tile_size", greatest(target_tile_size, lit(min_tile_size)))
    )
    strips = strips.withColumns(
        {
            "before": cumulative_count(-1),
            "first": to_tile_id(cumulative_count(-strip_radius - 1)),
            "last": to_tile_id(cumulative_count(strip_radius) - 1),
        }
    )
    tile_id = to_tile_id(col("before") + pmod(xxhash64("key"), "count")).alias("tile")
    replicated = join_lookup(vectors, strips, join_keys).select(
        "*", tile_id, explode(sequence("first", "last")).alias("other")
    )
    low = least("tile", "other").alias("low")
    high = greatest("tile", "other").alias("high")
    return replicated.select(
        "label", "width", low, high, "tile", "key", "copies", "vector"
    )


def _split_into_blocks(indices: np.ndarray, block_size: int) -> list[np.ndarray]:
    return [
        indices[start : start + block_size]
        for start in range(0, len(indices), block_size)
    ]


def _prune_candidates(
    projected: np.ndarray,
    suffix_norms: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
):
    """Return the rows and columns of a block whose cosine upper bound reaches the threshold for some pair."""
    columns = columns[columns > rows[0]]
    partial_dots = np.where(rows[:, None] < columns, 0.0, -np.inf)
    for start in range(0, projected.shape[1], _STEP_DIMENSIONS):
        stop = min(start + _STEP_DIMENSIONS, projected.shape[1])
        partial_dots += projected[rows, start:stop] @ projected[columns, start:stop].T
        is_candidate = (
            partial_dots
            + np.outer(suffix_norms[rows, stop], suffix_norms[columns, stop])
            >= threshold - _TOLERANCE
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[np.ix_(row_mask, column_mask)]
        if not len(rows):
            break
    return rows, columns


def _compare_tiles(tile_pair: pa.Table, axes: np.ndarray, threshold: float) -> pa.Table:
    """Return each matched vector in a tile pair with its match count (``links``) and local component root (``anchor``)."""
    tile_pair = tile_pair.sort_by([("tile", "ascending"), ("key", "ascending")])
    tile_ids = tile_pair["tile"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(tile_ids == tile_pair[side][0].as_py())
        for side in ("low", "high")
    )
    matrix = _to_scaled_matrix(tile_pair["vector"].combine_chunks())
    projected = _project_onto_axes(matrix, axes)
    squared_norms = (matrix * matrix).sum(axis=1)
    suffix_norms = np.c_[
        np.sqrt(np.cumsum(projected[:, ::-1] ** 2, axis=1)[:, ::-1]),
        np.zeros(len(matrix)),
    ]

    link_counts = np.zeros(len(matrix), np.int64)
    roots = np.arange(len(matrix))
    for block in product(
        _split_into_blocks(low_indices, _BLOCK_ROWS),
        _split_into_blocks(high_indices, _BLOCK_COLUMNS),
    ):
        rows, columns = _prune_candidates(projected, suffix_norms, *block, threshold)
        cosines = (
            matrix[rows]
            @ matrix[columns].T
            / np.sqrt(np.outer(squared_norms[rows], squared_norms[columns]))
        )
        is_link = (cosines >= threshold) & (rows[:, None] < columns)
        link_counts[rows] += is_link @ copies[columns]
        link_counts[columns] += copies[rows] @ is_link
        left, right = is_link.nonzero()
        roots = merge_roots(roots, rows[left], columns[right])
    return pa.table(
        {
            "key": tile_pair["key"],
            "anchor": tile_pair["key"].take(roots),
            "links": link_counts,
        }
    ).filter(link_counts > 0)


def link_embeddings(
    embeddings: DataFrame, threshold: float = 0.98, min_tile_size: int = 2048
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows with equal labels and cosine similarity >= ``threshold``.

    For each row, returns ``n_links`` (its number of matches), ``component_id`` (the smallest id in its
    connected component) and ``kept`` (whether that id is its own). Vectors of different widths never
    match, nor do rows with a null label or a vector that is null, empty, zero, or has a null or
    non-finite element. Identical vectors, including duplicate rows, are compared once and match each
    other. A row with a null id can connect other rows but is never kept. Extra columns are ignored,
    and empty input produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold lies from -1 to 1")
    ship_library(embeddings.sparkSession)
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = isnotnull("label") & is_finite & exists(vector, lambda x: x != 0)
    key = when(is_valid, content_hash("label", vector)).alias("key")
    keyed_vectors = embeddings.select(
        "vec_id", "label", vector.alias("vector"), size(vector).alias("width"), key
    )

    distinct_vectors = materialize(
        keyed_vectors.where(isnotnull("key"))
        .groupBy("key", "label", "width", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    )
    axes = embeddings.sparkSession.sparkContext.broadcast(
        principal_axes(distinct_vectors)
    )
    matches = materialize(
        _replicate_to_tile_pairs(
            distinct_vectors.withColumn("strip", _assign_strip(axes, "vector")),
            threshold,
            min_tile_size,
        )
        .groupBy("label", "width", "low", "high")
        .applyInArrow(
            lambda tile_pair: _compare_tiles(tile_pair, axes.value, threshold),
            _LINKS_SCHEMA,
        )
    )

    link_counts = join_lookup(
        distinct_vectors.select("key", "copies", "first_id"),
        matches.groupBy("key").sum("links"),
        "key",
    )
    link_counts = link_counts.select(
        "key",
        "first_id",
        (zeroifnull("sum(links)") + col("copies") - 1).alias("n_links"),
    )
    vector_roots = materialize(
        with_roots(
            link_counts.where("n_links > 0"), "key", matches.select("key", "anchor")
        )
    )
    components = join_lookup(
        vector_roots,
        vector_roots.groupBy("root").agg(F.min("first_id").alias("leader")),
        "root",
    )
    component_id = coalesce("leader", "vec_id")
    return join_lookup(keyed_vectors.select("vec_id", "key"), components, "key").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )
