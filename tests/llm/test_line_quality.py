"""The conditional random field against enumeration, and on texts that are corrupted on purpose."""

from itertools import product

import numpy as np
import pytest

from tests.helpers import create_df, collect_dicts, values
from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from tickvault.llm import line_quality
from tickvault.llm.crf import LinearChainCRF

LENGTHS = np.array([3, 0, 1, 5, 0])


@pytest.fixture
def chains():
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=6),
        rng.normal(size=(LENGTHS.sum(), 2)),
        rng.integers(0, 2, LENGTHS.sum()),
    )


def model_from_params(params):
    return LinearChainCRF(params[:2], params[2:].reshape(2, 2))


def test_marginals_and_likelihood_match_brute_force(chains):
    params, features, states = chains
    model = model_from_params(params)
    marginals = []
    loss = 0
    for chain_features, true_states in zip(
        np.split(features, LENGTHS.cumsum()), np.split(states, LENGTHS.cumsum())
    ):
        if len(chain_features):
            paths = np.array(list(product((0, 1), repeat=len(chain_features))))
            weights = np.exp(
                paths @ (chain_features @ model.weights)
                + model.moves[paths[:, :-1], paths[:, 1:]].sum(axis=1)
            )
            marginals += list(weights @ paths / weights.sum())
            loss -= np.log(
                weights[(paths == true_states).all(axis=1)].item() / weights.sum()
            )
    assert model.marginals(features, LENGTHS) == pytest.approx(marginals)
    assert model.loss(features, LENGTHS, states)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences(chains):
    params, features, states = chains
    loss, gradient = model_from_params(params).loss(features, LENGTHS, states)
    perturbed_losses = [
        model_from_params(params + step).loss(features, LENGTHS, states)[0]
        for step in np.eye(6) * 1e-6
    ]
    assert (np.array(perturbed_losses) - loss) / 1e-6 == pytest.approx(
        gradient, abs=1e-4
    )


def test_long_chain_with_strong_evidence_matches_sequential_forward_backward():
    rng = np.random.default_rng(1)
    model = model_from_params(rng.normal(size=6) * 3)
    evidence = rng.normal(size=3000) * rng.choice([1, 30], 3000)
    transitions = np.exp(model.moves)
    emissions = np.c_[np.ones(3000), np.exp(evidence)]

    def pass_messages(transitions, emissions):
        message = np.ones(2)
        for emission in emissions:
            yield (message := message / message.sum())
            message = (message * emission) @ transitions

    beliefs = (
        emissions
        * list(pass_messages(transitions, emissions))
        * list(pass_messages(transitions.T, emissions[::-1]))[::-1]
    )
    assert model.smoothed(evidence, np.array([3000])) == pytest.approx(
        beliefs[:, 1] / beliefs.sum(axis=1)
    )


def test_long_document_line_scores_are_consistent_across_blocks(spark):
    untrained_model = line_quality.fit_line_model(
        create_documents_df(spark, []), create_df(spark, "doc_id bigint, label int", [])
    )
    model = LinearChainCRF(
        np.random.default_rng(2).normal(size=len(untrained_model.weights)) / 4,
        np.eye(2),
    )
    snippet = "One line.\nTWO!! 22\n| three | 3 |\n"
    scored_df = line_quality.score_documents(
        create_documents_df(spark, [snippet * 40, snippet * 40_000]), model
    )
    (_, short_scores), (_, long_scores) = values(scored_df, "doc_id", "line_scores")
    assert (
        np.allclose(
            long_scores,
            short_scores[:60] + short_scores[60:63] * 39_960 + short_scores[60:],
            atol=1e-6,
        )
        and np.ptp(short_scores) > 0.01
    )


def generate_low_quality_text(seed):
    text = generate_text(seed)
    return [
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        "buy " * 60 + "\nnow " * 3,
    ][seed % 3]


def test_lines_are_scored_individually_and_weighted_by_length(spark):
    rows = [
        (
            seed,
            generate_low_quality_text(seed) if seed % 4 == 0 else generate_text(seed),
        )
        for seed in range(300)
    ] + edge_case_rows()
    lines = [
        generate_text(1).replace("\n", " "),
        generate_low_quality_text(3).replace("\n", " "),
        generate_text(2, 200).replace("\n", " "),
    ]
    docs = create_documents_df(spark, [*rows, (500, "\n\n".join(lines))])
    labels = [(seed, int(seed % 4 > 0)) for seed in range(200)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9000, 0),
    ]
    model = line_quality.fit_line_model(
        docs, create_df(spark, "doc_id bigint, label int", labels)
    )
    scored = collect_dicts(line_quality.score_documents(docs, model))
    assert len(scored) == len(rows) + 1 and all(
        0 <= row["score"] <= 1 for row in scored
    )

    by_id = {row["doc_id"]: row for row in scored}
    assert all(
        (by_id[seed]["score"] >= 0.5) == (seed % 4 > 0) for seed in range(200, 300)
    )
    assert [by_id[blank_id]["score"] for blank_id in (9000, 9001, 9002)] == [
        0,
        0,
        0,
    ] and by_id[9003]["score"] > 0.9
    assert [score > 0.5 for score in by_id[500]["line_scores"]] == [True, False, True]
    assert by_id[500]["score"] == pytest.approx(
        np.average(by_id[500]["line_scores"], weights=list(map(len, lines)))
    )


def test_handles_empty_labels_and_documents(spark):
    model = line_quality.fit_line_model(
        create_documents_df(spark, []), create_df(spark, "doc_id bigint, label int", [])
    )
    assert values(
        line_quality.score_documents(
            create_documents_df(spark, ["Any text.", None]), model
        ),
        "score",
    ) == [0, 0.5]
    assert (
        line_quality.score_documents(create_documents_df(spark, []), model).collect()
        == []
    )
