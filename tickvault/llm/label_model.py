"""A generative model of noisy, correlated labeling functions (LFs) voting on a latent binary label.

Given the label, each LF depends on at most one other. The dependency tree (Chow and Liu, 1968) is
learned jointly with the accuracies by expectation maximization, so correlated LFs are not double
counted. The model is fitted to vote pattern counts, so its input does not grow with the corpus.
"""

from dataclasses import dataclass

import numpy as np

from tickvault.llm.optimize import sigmoid

_ITERATIONS = 100
# Smoothing pseudo-counts indexed by [label, vote]: LFs are assumed to fire on positives.
_PSEUDO_COUNTS = np.array([[1.0, 0.02], [0.5, 0.5]])


def _pair_counts(votes: np.ndarray, label_weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts indexed by [LF, other LF, label, other LF's vote, LF's vote]."""
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * votes.shape[1])
        .astype(float)
    )
    counts_by_label = np.stack(
        [(one_hot * label_weights[:, [label]]).T @ one_hot for label in (0, 1)]
    )
    return counts_by_label.reshape(2, votes.shape[1], 2, votes.shape[1], 2).transpose(
        1, 3, 0, 4, 2
    )


def _dependency_gains(counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from conditioning each LF on each other LF, given the label."""
    lf_marginal = counts.sum(axis=3, keepdims=True)
    other_marginal = counts.sum(axis=4, keepdims=True)
    expected_counts = (
        lf_marginal * other_marginal / (counts.sum(axis=(3, 4), keepdims=True) + 1e-12)
    )
    return (counts * np.log((counts + 1e-12) / (expected_counts + 1e-12))).sum(
        axis=(2, 3, 4)
    )


def _maximum_spanning_forest(gains: np.ndarray, edge_penalty: float) -> np.ndarray:
    """Return each LF's parent, or -1, in a maximum spanning tree pruned of edges with gain <= ``edge_penalty``."""
    parents = np.full(len(gains), -1)
    in_tree = np.arange(len(gains)) == 0
    while not in_tree.all():
        candidate_gains = np.where(np.outer(~in_tree, in_tree), gains, -np.inf)
        child, parent = np.unravel_index(
            candidate_gains.argmax(), candidate_gains.shape
        )
        parents[child], in_tree[child] = (
            parent if gains[child, parent] > edge_penalty else -1
        ), True
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Fitted label model, with conditional probabilities in ``tables[LF, label, parent's vote, vote]``.

    ``parents`` is -1 for LFs with no parent. ``fire_rates[LF, label]`` holds the false and true positive rates.
    """

    prior: float
    parents: np.ndarray
    tables: np.ndarray
    fire_rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of binary votes."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        total_log_ratio = log_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ].sum(axis=1)
        return sigmoid(total_log_ratio + np.log(self.prior / (1 - self.prior)))


def _estimate_parameters(votes: np.ndarray, label_weights: np.ndarray) -> LabelModel:
    counts = _pair_counts(votes, label_weights)
    lf_indices = np.arange(votes.shape[1])
    parents = _maximum_spanning_forest(
        _dependency_gains(counts), np.log(label_weights.sum() + 1)
    )
    marginals = counts[lf_indices, lf_indices].sum(axis=2) + _PSEUDO_COUNTS
    marginals = marginals / marginals.sum(axis=2, keepdims=True)
    conditional_counts = (
        np.where(parents[:, None, None, None] < 0, 0, counts[lf_indices, parents])
        + marginals[:, :, None]
    )
    prior = (label_weights[:, 1].sum() + 0.1) / (label_weights.sum() + 1)
    return LabelModel(
        prior,
        parents,
        conditional_counts / conditional_counts.sum(axis=3, keepdims=True),
        marginals[:, :, 1],
    )


def fit_label_model(
    votes: np.ndarray, doc_counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to the patterns in ``votes``, weighted by ``doc_counts``; ``labels`` is NaN where unknown.

    Labeled rows, if any, are upweighted to at least the total weight of the unlabeled rows. This keeps
    the latent label from drifting to another attribute that the LFs share, such as language.
    """
    is_labeled = ~np.isnan(labels)
    labeled_weight = max(
        1.0, doc_counts[~is_labeled].sum() / max(1, doc_counts[is_labeled].sum())
    )
    weights = doc_counts * np.where(is_labeled, labeled_weight, 1.0)
    posterior = 1 - 0.4 ** votes.sum(axis=1)
    for _ in range(_ITERATIONS):
        posterior = np.where(is_labeled, labels, posterior)
        model = _estimate_parameters(
            votes, weights[:, None] * np.c_[1 - posterior, posterior]
        )
        posterior = model.posterior(votes)
    return model
