"""Test SimHash fingerprints, BK-tree search and near-duplicate grouping against brute force."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.helpers import create_df, values
from tests.llm.support import (
    reference_components,
    create_documents_df,
    edge_case_rows,
    sort_rows,
    generate_text,
)
from tickvault.llm import bk_trees, simhash


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, radius=4):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def generate_clustered_fingerprints(seed, count):
    """Generate distinct fingerprints where about a third cluster around one value and others form chains."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        base = rng.choice([fingerprints[0], fingerprints[-1], rng.getrandbits(64)])
        if (
            candidate := base
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        ) not in fingerprints:
            fingerprints.append(candidate)
    return fingerprints


@pytest.mark.parametrize("mask", [0, 0xFF00])
def test_bk_tree_search_matches_brute_force_within_bucket(mask):
    fingerprints = generate_clustered_fingerprints(1, 400)
    members = np.array(fingerprints[:300], np.uint64)
    probes = np.array(fingerprints, np.uint64)
    bucket_mask = np.uint64(mask)
    batches = bk_trees.search(
        members, bk_trees.build(members, bucket_mask), bucket_mask, probes, radius=4
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a in range(400)
        for b in range(300)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
        and not (fingerprints[a] ^ fingerprints[b]) & mask
    ]


@given(
    st.sets(st.integers(0, 63), max_size=4), st.sampled_from([1, 10**7, 10**9, 10**12])
)
def test_at_least_one_block_mask_excludes_all_differing_bits(bits, count):
    assert any(
        mask & sum(1 << bit for bit in bits) == 0
        for mask in simhash.build_block_masks(count, 4, 256)
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1 << 20])
def test_splitting_skewed_shards_preserves_connected_components(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_TREE_BYTES", broadcast_limit)
    fingerprints = generate_clustered_fingerprints(2, 500)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    edges_df = simhash.find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", [(value,) for value in signed]),
        shard_size=32,
    )
    edges = [(signed.index(src), signed.index(dst)) for src, dst in edges_df.collect()]
    assert all((fingerprints[a] ^ fingerprints[b]).bit_count() for a, b in edges)
    assert reference_components(500, edges) == reference_components(
        500, brute_force_near_pairs(fingerprints)
    )


@pytest.fixture(scope="module")
def grouped():
    long_text = generate_text(1, 1500)
    texts = [
        long_text,
        long_text.upper(),
        long_text + " more",
        long_text.replace(" ", "\t ", 9),
        "One two",
        "ONE  two\n",
        "É",
        "é",
    ]
    rows = (
        edge_case_rows(40_000)
        + list(enumerate(texts))
        + [(None, long_text), (None, generate_text(2))]
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_components(len(rows), brute_force_near_pairs(fingerprints))
    id_root_pairs = [
        (doc_id, root) for (doc_id, _), root in zip(rows, roots) if doc_id is not None
    ]
    canonical_ids = [
        min(
            (doc_id for doc_id, doc_root in id_root_pairs if doc_root == root),
            default=None,
        )
        for root in roots
    ]
    return rows, fingerprints, roots, canonical_ids


def test_groups_match_reference_on_edge_case_rows(spark, grouped):
    rows, fingerprints, _, canonical_ids = grouped
    actual = simhash.group_near_duplicates(create_documents_df(spark, rows)).collect()
    expected = [
        (doc_id, fingerprint, canonical_id)
        for (doc_id, _), fingerprint, canonical_id in zip(
            rows, fingerprints, canonical_ids
        )
    ]
    assert sort_rows(
        (doc_id, fingerprint % 2**64, canonical_id)
        for doc_id, fingerprint, canonical_id in actual
    ) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, grouped):
    rows, _, roots, canonical_ids = grouped
    input_df = create_documents_df(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "key") == sort_rows(
        (canonical_ids[root], "mine") for root in set(roots)
    )


def test_handles_empty_input(spark):
    assert simhash.group_near_duplicates(create_documents_df(spark, [])).count() == 0
