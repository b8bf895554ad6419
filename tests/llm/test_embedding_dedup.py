"""Test that tiled comparison finds exactly the same edges as a brute-force all-pairs comparison."""

import math
from itertools import combinations

import numpy as np
import pytest

from tests.helpers import create_df, values
from tests.llm.support import reference_components, sort_rows, with_conflicting_columns
from tickvault.llm.embedding_dedup import link_embeddings, principal_axes

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def reference_link_embeddings(rows, threshold):
    def normalize(vector, label):
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            scaled = np.array(vector) / max(map(abs, vector))
            return scaled / np.linalg.norm(scaled)

    unit_vectors = [normalize(*row[1:]) for row in rows]
    valid_indices = [
        index for index, vector in enumerate(unit_vectors) if vector is not None
    ]
    edges = [
        (a, b)
        for a, b in combinations(valid_indices, 2)
        if rows[a][2] == rows[b][2]
        and len(unit_vectors[a]) == len(unit_vectors[b])
        and unit_vectors[a] @ unit_vectors[b] >= threshold
    ]
    roots = reference_components(len(rows), edges)
    degrees = np.bincount(np.ravel(edges), minlength=len(rows))
    for (vec_id, *_), root, degree in zip(rows, roots, degrees):
        component_id = min(
            (
                row[0]
                for row, other_root in zip(rows, roots)
                if other_root == root and row[0] is not None
            ),
            default=None,
        )
        yield vec_id, degree, component_id, vec_id is not None and vec_id == component_id


@pytest.mark.parametrize(("threshold", "tile_size"), [(0.98, 24), (0.7, 2048)])
def test_matches_reference_on_clusters_chains_duplicates_and_edge_cases(
    spark, threshold, tile_size
):
    rng = np.random.default_rng(0)
    scales = np.geomspace(3, 0.2, 40)
    cluster = rng.normal(size=40) * scales + rng.normal(size=(150, 40)) * 0.17
    chain = [
        np.r_[math.cos(0.15 * step), math.sin(0.15 * step), np.zeros(38)]
        for step in range(20)
    ]
    vectors = [
        *cluster,
        *chain,
        *rng.normal(size=(200, 40)) * scales,
        *[cluster[0]] * 20,
    ]
    vectors += [cluster[1] * 1e200, cluster[2] * 1e-200]
    rows = [
        (int(vec_id), vector.tolist(), 1)
        for vec_id, vector in zip(rng.permutation(len(vectors)), vectors)
    ]
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0],
        [1.0, 0.01],
        [3.0],
    ] * 2
    rows += [(1000 + index, vector, 1) for index, vector in enumerate(edge_cases)]
    rows += [
        (-1, rows[0][1], None),
        (-2, rows[0][1], None),
        (-3, rows[0][1], 2),
        (None, rows[0][1], 1),
        rows[5],
    ]
    rows += [(None, [5.0], 3), (rows[0][0], [5.0, 1.0, 1.0], 1)]
    result_df = link_embeddings(
        with_conflicting_columns(create_df(spark, SCHEMA, rows).coalesce(2)),
        threshold,
        tile_size,
    )
    assert values(result_df, "vec_id", "n_links", "component_id", "kept") == sort_rows(
        reference_link_embeddings(rows, threshold)
    )


def test_cosine_similarity_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [3.0, 4.0], 1), (3, [3.0, -4.000001], 1)]
    result_df = link_embeddings(create_df(spark, SCHEMA, rows), 0.6)
    assert values(result_df, "vec_id", "component_id") == [(1, 1), (2, 1), (3, 3)]


def test_first_principal_axis_has_largest_variance(spark):
    vectors_df = create_df(
        spark,
        "vector array<float>, width int",
        [([9.0, x, x / 100], 3) for x in (-2.0, -1.0, 1.0, 2.0)],
    )
    assert abs(principal_axes(vectors_df)[1, 0]) == pytest.approx(1, abs=1e-3)


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(create_df(spark, SCHEMA, [])).collect() == []
