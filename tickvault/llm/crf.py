"""A two-state linear-chain conditional random field, vectorized over many sequences.

With two states, each message is a single log-odds value. Sequences are concatenated into flat arrays,
and ``lengths`` holds the length of each sequence.
"""

from dataclasses import dataclass

import numpy as np

from tickvault.llm.optimize import minimize, sigmoid


def _forward_messages(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Run the forward pass, returning the log odds of state 1 at each position given all earlier ones.

    ``scores[i, a, b]`` is the log weight of all paths from state a, ``stride`` positions back, to state b
    at i. The stride doubles each iteration, so a sequence of a million positions takes twenty iterations.
    """
    positions = np.arange(len(emissions)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    scores = np.zeros((len(emissions), 2, 2))
    active = np.flatnonzero(positions)
    stride = 1
    scores[active] = transitions
    scores[active, 1] += emissions[active - 1, None]
    while len(active := active[positions[active] > stride]):
        left = scores[active - stride]
        right = scores[active]
        combined = np.logaddexp(
            left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:]
        )
        scores[active], stride = combined - combined[:, :1, :1], 2 * stride
    incoming = np.logaddexp(scores[:, 0], scores[:, 1])
    return incoming[:, 1] - incoming[:, 0]


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
):
    return (
        _forward_messages(emissions, lengths, transitions),
        _forward_messages(emissions[::-1], lengths[::-1], transitions.T)[::-1],
    )


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission ``weights`` for state 1 and transition scores ``moves[a, b]`` from state a to b."""

    weights: np.ndarray
    moves: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of state 1 at each position, given the full sequence."""
        return self.smoothed(features @ self.weights, lengths)

    def smoothed(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the marginals from precomputed emission scores."""
        return sigmoid(
            emissions + sum(_forward_backward(emissions, lengths, self.moves))
        )

    def loss(
        self, features: np.ndarray, lengths: np.ndarray, states: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the negative log-likelihood of ``states`` and its gradient w.r.t. weights and transitions."""
        emissions = features @ self.weights
        transitions = self.moves
        forward, backward = _forward_backward(emissions, lengths, transitions)
        alpha = emissions + forward
        ends = np.cumsum(lengths)[lengths > 0] - 1
        nonfinal = np.delete(np.arange(len(states)), ends)
        log_z = (
            np.logaddexp(transitions[0, 0], alpha[nonfinal] + transitions[1, 0]).sum()
            + np.logaddexp(0, alpha[ends]).sum()
        )
        observed_counts = np.bincount(
            2 * states[nonfinal] + states[nonfinal + 1], minlength=4
        )

        next_scores = (emissions + backward)[nonfinal + 1]
        pairwise = (
            transitions.reshape(4, 1)
            + np.outer([0, 0, 1, 1], alpha[nonfinal])
            + np.outer([0, 1, 0, 1], next_scores)
        )
        pairwise = np.exp(pairwise - pairwise.max(axis=0))
        expected_counts = (pairwise / pairwise.sum(axis=0)).sum(axis=1)
        gradient = np.r_[
            (sigmoid(alpha + backward) - states) @ features,
            expected_counts - observed_counts,
        ]
        return (
            log_z - emissions @ states - transitions.ravel() @ observed_counts,
            gradient,
        )


def fit_crf(
    features: np.ndarray, lengths: np.ndarray, states: np.ndarray, penalty: float = 0.1
) -> LinearChainCRF:
    """Fit a CRF by maximizing the conditional log-likelihood of ``states`` with an L2 ``penalty``."""

    def unpack(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = unpack(params).loss(features, lengths, states)
        return loss + penalty * params @ params / 2, gradient + penalty * params

    return unpack(minimize(objective, features.shape[1] + 4, steps=80))
