"""Helpers for building small test corpora. All texts, addresses and keys are synthetic."""

import random

from tests.helpers import create_df

# Extra columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row key tie host counts kept fingerprint root first mentions spans terms score label target family "
    "pieces piece ids length start offset value path judged digest lines shared vector width chosen"
).split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ñe çà".split()


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate a few lines of sentences from synthetic words. Different seeds share almost no phrases."""
    rng = random.Random(seed)
    separators = [" "] * 20 + [", ", ". ", ". ", ".\n"]
    text = "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return text.rstrip(" ,.\n").capitalize() + "."


def with_conflicting_columns(df):
    """Add each column in ``CONFLICTING_COLUMNS`` that the DataFrame does not already have."""
    return df.selectExpr(
        "*",
        *[
            f"'mine' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def create_documents_df(spark, rows):
    """Create a DataFrame with conflicting columns from (doc_id, text, source) tuples or texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows).repartition(
            2
        )
    )


def edge_case_rows(long_text_words: int = 100_000) -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a null id, a duplicate row and a duplicate id."""
    texts = [
        None,
        "",
        " \n\t\v\f\r ",
        generate_text(9003, long_text_words),
        "😀 日本語 é\x00",
    ]
    return [
        *enumerate(texts, 9000),
        (None, generate_text(9005)),
        *[(9006, generate_text(9006))] * 2,
        (9006, generate_text(9007)),
    ]


def sort_rows(rows):
    """Sort tuples ascending with nulls first, matching ``values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def reference_components(num_nodes: int, edges) -> list[int]:
    """Return the smallest node in each node's connected component, propagating labels until convergence."""
    roots, edges = list(range(num_nodes)), list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def get_physical_plan(df) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
