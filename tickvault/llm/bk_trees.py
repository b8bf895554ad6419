"""BK-trees over 64-bit fingerprints, stored as two flat arrays so that they fit in a Spark row.

Each child is keyed by its Hamming distance to its parent. By the triangle inequality, a query at
distance ``d`` from a node only needs to follow the edges from ``d - radius`` to ``d + radius``. A shard
has one tree per bucket (the fingerprints that are equal under ``mask``), and all of its trees are
built and searched together, one level at a time.
"""

from collections.abc import Iterator

import numpy as np

# Each edge is stored at the child's index, encoded as parent * _EDGES_PER_NODE + distance.
_EDGES_PER_NODE = 65
_ROOT = -1
# Maximum number of (query, node) pairs that a search holds in memory at once.
_MAX_VISITS = 1 << 20


def build(values: np.ndarray, mask: np.uint64) -> np.ndarray:
    """Build the trees over distinct ``values`` and return the incoming edge of each value."""
    _, roots, bucket_ids = np.unique(
        values & mask, return_index=True, return_inverse=True
    )
    edges = np.full(len(values), _ROOT, np.int32)
    pending = np.delete(np.arange(len(values)), roots)
    parents = np.delete(roots[bucket_ids], roots)
    while len(pending):
        candidate_edges = parents * _EDGES_PER_NODE + np.bitwise_count(
            values[pending] ^ values[parents]
        )
        unique_edges, first_idx, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        edges[pending[first_idx]] = unique_edges
        pending, parents = np.delete(pending, first_idx), np.delete(
            pending[first_idx][inverse], first_idx
        )
    return edges


def _expand_key_ranges(
    query_idx: np.ndarray, keys: np.ndarray, low: np.ndarray, high: np.ndarray
):
    """Pair each query index with the indexes of the sorted ``keys`` in its inclusive ``[low, high]`` range."""
    starts = np.searchsorted(keys, low, "left")
    counts = np.searchsorted(keys, high, "right") - starts
    return np.repeat(query_idx, counts), np.repeat(
        starts + counts - counts.cumsum(), counts
    ) + np.arange(counts.sum())


def search(
    values: np.ndarray,
    edges: np.ndarray,
    mask: np.uint64,
    queries: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of indexes into ``queries`` and ``values`` for same-bucket pairs within ``radius``."""
    children = np.argsort(edges)
    sorted_edges = edges[children].astype(np.int64)
    roots = np.flatnonzero(edges == _ROOT)
    roots = roots[np.argsort(values[roots] & mask)]
    buckets, bucket_sizes = np.unique(values & mask, return_counts=True)
    batch_size = max(1, _MAX_VISITS // bucket_sizes.max())
    for start in range(0, len(queries), batch_size):
        query_idx = np.arange(start, min(start + batch_size, len(queries)))
        query_idx, key_idx = _expand_key_ranges(
            query_idx, buckets, queries[query_idx] & mask, queries[query_idx] & mask
        )
        nodes = roots[key_idx]
        while len(nodes):
            distance = np.bitwise_count(queries[query_idx] ^ values[nodes]).astype(
                np.int64
            )
            yield query_idx[distance <= radius], nodes[distance <= radius]
            low, high = (
                nodes * _EDGES_PER_NODE + np.clip(distance + offset, 0, 64)
                for offset in (-radius, radius)
            )
            query_idx, key_idx = _expand_key_ranges(query_idx, sorted_edges, low, high)
            nodes = children[key_idx]
