"""Test connected components against a reference implementation on chain, star and random graphs."""

import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import create_df, values
from tests.llm.support import reference_components
from tickvault.llm.components import connected_components, merge_roots


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_merge_roots_in_batches_matches_reference(edges):
    roots = np.arange(30)
    for batch in np.array_split(np.array(edges, int).reshape(-1, 2), 3):
        roots = merge_roots(roots, *batch.T)
    assert roots.tolist() == reference_components(30, edges)


def test_components_match_reference_on_chain_star_and_self_loops(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *[(99, leaf) for leaf in range(60, 99)],
        (100, 100),
    ]
    edges += [(rng.randrange(101, 160), rng.randrange(101, 160)) for _ in range(40)]
    result_df = connected_components(
        create_df(spark, "a int, b int", edges + edges[:5])
    )
    assert values(result_df, "node", "root") == [
        pair
        for pair in enumerate(reference_components(160, edges))
        if pair[0] != pair[1]
    ]
