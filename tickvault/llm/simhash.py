"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Only distinct fingerprints are searched, so exact duplicates add no search cost. A single tree over
all fingerprints would be slow, because unrelated ones all have a Hamming distance of about 32.
Instead, the bits are split into blocks: two fingerprints within the radius differ in at most
``radius`` blocks. For each combination of matching blocks, one tree is built per value of those
blocks, so no pair within the radius is missed.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tickvault.llm import bk_trees
from tickvault.llm.columns import content_hash
from tickvault.llm.components import merge_roots, with_roots
from tickvault.llm.tasks import map_texts
from tickvault.scaling.keyed import first_per_key, join_lookup
from tickvault.scaling.scratch import materialize
from tickvault.scaling.shipping import ship_library

# Broadcast the trees up to this total size. Above it, each is shuffled to the tasks that probe it.
MAX_BROADCAST_TREE_BYTES = 8 << 20

_SEED = 42
_NODE_BYTES = 12
_HASH_BATCH_SIZE = 1 << 15


def hash_shingles(text: str, size: int) -> np.ndarray:
    """Return the XXH64 of each ASCII-lowercased ``size``-word shingle. A shorter text is one shingle."""
    words = text.encode().lower().split()
    shingles = zip(*[words[offset:] for offset in range(min(size, len(words)))])
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    hashes = hash_shingles(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Return a text's 64-bit SimHash as a signed long: the bits set in over half of its shingle hashes."""
    return map_texts(
        partial(_compute_fingerprint, shingle_words=shingle_words), pa.int64(), text
    )


def build_block_masks(
    num_fingerprints: int, radius: int, bucket_size: int
) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``radius`` match under at least one.

    Larger inputs use more and wider masks to keep buckets close to ``bucket_size``.
    """
    num_matching = 1
    while (
        num_matching < 4
        and num_fingerprints / 2 ** (64 * num_matching / (radius + num_matching))
        > bucket_size
    ):
        num_matching += 1
    bounds = [
        64 * block // (radius + num_matching)
        for block in range(radius + num_matching + 1)
    ]
    blocks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    masks = [
        sum(selected_blocks) for selected_blocks in combinations(blocks, num_matching)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _to_uint64(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy().view(np.uint64)


def _build_tree_edges(members: pa.Array, masks: pa.Array) -> pa.Array:
    edges = map(
        bk_trees.build, map(_to_uint64, members), masks.to_numpy().view(np.uint64)
    )
    return pa.array(edges, pa.list_(pa.int32()))


def _build_shard_trees(
    distinct_df: DataFrame, count: int, masks: list[int], shard_size: int
) -> DataFrame:
    """Hash-partition each mask's buckets into shards, split oversized shards, and build each part's trees."""
    num_shards = max(1, math.ceil(2 * count / shard_size))
    sharded_df = distinct_df.select(
        "fingerprint", explode(lit(masks).cast("array<bigint>")).alias("mask")
    )
    bucket = col("fingerprint").bitwiseAND(col("mask"))
    sharded_df = sharded_df.withColumn("shard", pmod(xxhash64(bucket), lit(num_shards)))
    part_counts_df = materialize(
        sharded_df.groupBy("mask", "shard").agg(
            ceil(F.count("*") / shard_size).alias("parts")
        )
    )
    return materialize(
        join_lookup(sharded_df, part_counts_df, ["mask", "shard"])
        .groupBy(
            "mask",
            "shard",
            pmod(xxhash64("mask", "fingerprint"), "parts").alias("part"),
        )
        .agg(collect_list("fingerprint").alias("members"))
        .withColumn(
            "edges", arrow_udf(_build_tree_edges, "array<int>")("members", "mask")
        )
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        masks = batch["mask"].to_numpy().view(np.uint64)
        for mask, probes, members, edges in zip(
            masks, batch["probes"], batch["members"], batch["edges"]
        ):
            probes = _to_uint64(probes)
            members = _to_uint64(members)
            nodes, node_indices = np.unique(
                np.concatenate([probes, members]).view(np.int64), return_inverse=True
            )
            roots = np.arange(len(nodes))
            for probe_indices, match_indices in bk_trees.search(
                members, edges.values.to_numpy(), mask, probes, radius
            ):
                roots = merge_roots(
                    roots,
                    node_indices[probe_indices],
                    node_indices[len(probes) + match_indices],
                )
            is_non_root = nodes[roots] != nodes
            yield pa.record_batch(
                {"one": nodes[is_non_root], "other": nodes[roots][is_non_root]}
            )


def find_near_duplicate_edges(
    distinct_df: DataFrame, radius: int = 4, shard_size: int = 4096
) -> DataFrame:
    """Return edges connecting distinct ``fingerprint`` values within Hamming distance ``radius``.

    The (``one``, ``other``) edges form the same connected components as all matching pairs would,
    without enumerating them. Regardless of skew, a task holds about ``shard_size`` tree fingerprints
    and the same number of probes.
    """
    if not 0 <= radius <= 16:
        raise ValueError("the radius must be from 0 to 16 bits")
    ship_library(distinct_df.sparkSession)
    count = distinct_df.count()
    masks = build_block_masks(count, radius, bucket_size=max(1, shard_size // 16))
    trees_df = _build_shard_trees(distinct_df, count, masks, shard_size)
    parts_to_probe = explode(sequence(lit(0), "part")).alias("part")
    probes_df = trees_df.select(
        "mask", "shard", parts_to_probe, col("members").alias("probes")
    )
    if count * len(masks) * _NODE_BYTES <= MAX_BROADCAST_TREE_BYTES:
        trees_df = broadcast(trees_df)
    joined_df = probes_df.join(trees_df, ["mask", "shard", "part"])
    return joined_df.mapInArrow(
        partial(_find_spanning_edges, radius=radius), "one bigint, other bigint"
    )


def _assign_component_roots(
    fingerprints_df: DataFrame, first: Column, radius: int
) -> DataFrame:
    """Return each distinct fingerprint with its component ``root`` and the minimum ``first`` of its rows."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(first).alias("first"))
    )
    return with_roots(
        distinct_df, "fingerprint", find_near_duplicate_edges(distinct_df, radius)
    )


def group_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null texts and texts without words have fingerprint 0 and are matched like any other. Rows with a
    null id can still connect other rows; a component with only null ids has a null ``component_id``.
    Duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    roots_df = materialize(
        _assign_component_roots(fingerprints_df, col("doc_id"), radius)
    )
    component_ids_df = roots_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    components_df = join_lookup(roots_df, component_ids_df, "root").select(
        "fingerprint", "component_id"
    )
    return join_lookup(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`group_near_duplicates`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a row hash.
    """
    key = content_hash("doc_id", "text", isnull("doc_id")).alias("key")
    fingerprints_df = documents.select(
        "doc_id", key, fingerprint("text", shingle_words).alias("fingerprint")
    )
    roots_df = _assign_component_roots(
        fingerprints_df,
        struct(isnull("doc_id").alias("unnamed"), "doc_id", "key"),
        radius,
    )
    canonical_keys_df = roots_df.groupBy("root").agg(F.min("first")["key"].alias("key"))
    non_text_fields = struct("*").dropFields("text")
    keyed_df = documents.select(
        key, xxhash64(to_json(non_text_fields)).alias("tie"), struct("*").alias("row")
    )
    return (
        first_per_key(keyed_df, ["key"], ["tie"])
        .join(canonical_keys_df, "key", "left_semi")
        .select("row.*")
    )
