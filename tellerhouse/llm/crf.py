"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tellerhouse.llm.training import Adam, softmax


@dataclass(frozen=True)
class ChainCrf:
    """Binary linear-chain CRF.

    The emission score for label 1 is ``features @ weights``. ``transitions[a, b]`` scores label a followed by label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the highest-scoring labels for each sequence of feature rows, as booleans.

        With two labels, each step only needs to track the score difference between the best path ending
        in 1 and the best path ending in 0.
        """
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        score_diffs = (features @ self.weights).tolist()
        labels = [False] * len(score_diffs)
        for start, stop in pairwise(offsets.tolist()):
            for step in range(start + 1, stop):
                prev_diff = score_diffs[step - 1]
                score_diffs[step] += max(trans_01, prev_diff + trans_11) - max(
                    trans_00, prev_diff + trans_10
                )
            threshold = 0.0
            for step in range(stop - 1, start - 1, -1):
                labels[step] = score_diffs[step] > threshold
                threshold = trans_01 - trans_11 if labels[step] else trans_00 - trans_10
        return np.array(labels, bool)

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute unary and adjacent-pair label marginals for equal-length sequences using forward-backward."""
        emissions = (features @ self.weights)[..., None] * [0, 1]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for step in range(1, features.shape[1]):
            forward[:, step] += np.logaddexp.reduce(
                forward[:, step - 1, :, None] + self.transitions, axis=1
            )
            next_scores = emissions[:, -step] + backward[:, -step]
            backward[:, -step - 1] = np.logaddexp.reduce(
                self.transitions + next_scores[:, None], axis=2
            )
        pair_scores = (
            forward[:, :-1, :, None]
            + self.transitions
            + (emissions + backward)[:, 1:, None]
        )
        log_partition = np.logaddexp.reduce(forward[:, -1], axis=1)
        return softmax(forward + backward), np.exp(
            pair_scores - log_partition[:, None, None, None]
        )

    def refined(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        prior_precision: float,
        steps: int = 150,
    ) -> ChainCrf:
        """Fit a copy to equal-length labelled sequences by MAP estimation, with a Gaussian prior centred on this model."""
        model = ChainCrf(self.weights.copy(), self.transitions.copy())
        optimiser = Adam([model.weights, model.transitions], rate=0.2, steps=steps)
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        ).reshape(2, 2)
        for _ in range(steps):
            unary_probs, pair_probs = model.marginals(features)
            weight_grad = np.einsum("st,stf->f", unary_probs[..., 1] - labels, features)
            transition_grad = pair_probs.sum(axis=(0, 1)) - transition_counts
            weight_grad += prior_precision * (model.weights - self.weights)
            transition_grad += prior_precision * (model.transitions - self.transitions)
            optimiser.descend([weight_grad, transition_grad])
        return model
