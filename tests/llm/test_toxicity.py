"""Tests for weakly supervised toxicity classification. The abusive texts and slurs are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, values
from tests.llm.support import create_documents_df, edge_case_rows, generate_text
from tickvault.llm import toxicity
from tickvault.llm.label_model import fit_label_model
from tickvault.llm.toxic_voters import Voters, TokenizedBatch

INSULTS = ["idiot", "moron", "stupid", "pathetic", "scum", "trash"]


def generate_text_with_words(seed, words):
    rng = random.Random(seed)
    tokens = generate_text(seed).split(" ")
    for word in words:
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def test_label_model_recovers_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    rates = np.array([[0.02, 0.8], [0.05, 0.6], [0.01, 0.5], [0.1, 0.9], [0.1, 0.5]])
    true_labels = (rng.random(200_000) < 0.2).astype(int)
    votes = rng.random((len(true_labels), 5)) < rates.T[true_labels]
    correlated_votes = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    patterns, counts = np.unique(
        np.c_[votes, correlated_votes].astype(int), axis=0, return_counts=True
    )
    model = fit_label_model(patterns, counts, np.full(len(counts), np.nan))
    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.fire_rates[:5] == pytest.approx(rates, abs=0.04)
    assert model.parents[5] == 4 or model.parents[4] == 5
    single_posterior, correlated_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 0], [0, 0, 0, 0, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(single_posterior, abs=0.02)


def test_voters_match_whole_words_and_stems_case_insensitively():
    texts = pa.array(
        ["“IDIOTS”, stupid$$$", "trashed scummy", "", "You are such a loser"]
    )
    voters = Voters()
    fired = [
        [name for name, vote in zip(voters.names, row) if vote]
        for row in voters.vote(texts, TokenizedBatch(texts))
    ]
    assert fired == [
        ["name_calling", "contempt", "several_hits", "dense_hits"],
        [],
        [],
        ["name_calling", "dense_hits", "direct_insult"],
    ]


def test_classifier_learns_out_of_lexicon_term_without_labels(spark):
    rng = random.Random(0)
    texts = [
        generate_text_with_words(
            seed, [*rng.sample(INSULTS, 3), "zorkhead"] * (seed % 8 == 0)
        )
        for seed in range(400)
    ]
    model = toxicity.fit_toxicity_model(create_documents_df(spark, texts))
    holdout_df = create_documents_df(
        spark, [generate_text_with_words(500, ["zorkhead"] * 3), generate_text(501)]
    )
    (_, toxic_score), (_, benign_score) = values(
        toxicity.score_documents(holdout_df, model), "doc_id", "score"
    )
    assert "zorkhead" in model.terms and toxic_score > 0.5 > benign_score


def test_learns_new_language_from_labels_and_scores_edge_cases_without_truncation(
    spark,
):
    def generate_slurs(seed):
        return [
            f"grox{suffix}" for suffix in random.Random(seed).sample("abcdefghij", 3)
        ] * (seed % 8 == 0)

    rows = [
        (seed, generate_text_with_words(seed, generate_slurs(seed)))
        for seed in range(400)
    ] + edge_case_rows(20_000)
    rows.append(
        (400, f"{generate_text(400, 20_000)} {' '.join(generate_slurs(0) * 4)}")
    )
    labels = [(seed, int(seed % 8 == 0)) for seed in range(250)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (9000, 0),
        (-5, 1),
    ]
    input_df = create_documents_df(spark, rows)
    model = toxicity.fit_toxicity_model(
        input_df, create_df(spark, "doc_id bigint, label int", labels)
    )
    scores = values(toxicity.score_documents(input_df, model), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == list(
        range(0, 401, 8)
    )
    filtered_df = toxicity.drop_toxic(input_df, model)
    assert (
        filtered_df.columns == input_df.columns
        and filtered_df.count() == len(rows) - 51
    )


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = toxicity.fit_toxicity_model(
        empty_df, create_df(spark, "doc_id bigint, label int", [])
    )
    assert toxicity.score_documents(empty_df, model).collect() == []
