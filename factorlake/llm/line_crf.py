"""A linear-chain conditional random field that labels lines as boilerplate (0) or content (1)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np


@dataclass(frozen=True)
class LineModel:
    """CRF parameters. Each content line scores ``features @ weights`` and each transition ``transitions[a, b]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Viterbi labels for each document's lines, True for content. Ties resolve to content."""
        emissions = (features @ self.weights).tolist()
        labels = []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        for start, end in pairwise(offsets.tolist()):
            if start == end:
                continue
            score_0 = 0.0
            score_1 = emissions[start]
            backpointers = []
            for emission in emissions[start + 1 : end]:
                to_0 = (score_0 + trans_00, score_1 + trans_10)
                to_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append((to_0[1] >= to_0[0], to_1[1] >= to_1[0]))
                score_0, score_1 = max(to_0), max(to_1) + emission
            path = [score_1 >= score_0]
            for prev_labels in reversed(backpointers):
                path.append(prev_labels[path[-1]])
            labels += reversed(path)
        return np.array(labels, bool)

    def expectations(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return per-line content probabilities and expected transition counts, using forward-backward.

        All sequences must have the same length.
        """
        emissions = (features @ self.weights)[..., None] * np.arange(2)
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for t in range(edge_scores.shape[1]):
            forward[:, t + 1] = np.logaddexp.reduce(
                forward[:, t, :, None] + edge_scores[:, t], axis=1
            )
            backward[:, -t - 2] = np.logaddexp.reduce(
                edge_scores[:, -t - 1] + backward[:, -t - 1, None, :], axis=2
            )
        forward -= np.logaddexp.reduce(forward[:, -1], axis=1)[:, None, None]
        edge_marginals = np.exp(
            forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        )
        return np.exp(forward + backward)[..., 1], edge_marginals.sum(axis=(0, 1))


def fit_line_model(
    features: np.ndarray, labels: np.ndarray, prior: LineModel, n_iter: int = 120
) -> LineModel:
    """Fit a MAP estimate to ``labels`` of shape (sequences, lines), with a unit Gaussian centred on ``prior``."""
    observed = np.bincount((2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4)
    prior_mean = np.append(prior.weights, prior.transitions)
    model = prior
    parameters = prior_mean
    grad_sq_sum = 1.0
    for _ in range(n_iter):
        content_probs, expected = model.expectations(features)
        likelihood_grad = np.append(
            np.tensordot(labels - content_probs, features), observed - expected.ravel()
        )
        gradient = likelihood_grad + prior_mean - parameters
        grad_sq_sum = grad_sq_sum + gradient**2
        parameters = parameters + 0.5 * gradient / np.sqrt(grad_sq_sum)
        model = LineModel(parameters[:-4], parameters[-4:].reshape(2, 2))
    return model
