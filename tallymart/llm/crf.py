"""A linear-chain conditional random field that labels lines as content or boilerplate.

Lafferty, McCallum and Pereira, "Conditional Random Fields", ICML 2001.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

CONTENT, BOILERPLATE = 0, 1

_MAX_STEPS = 200
_MIN_IMPROVEMENT = 1e-4


@dataclass(frozen=True)
class LineCrf:
    """``weights`` score a line's features for boilerplate, and ``transitions[a, b]`` scores label b after a."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, penalty: float = 0.1
    ) -> "LineCrf":
        """Fit on equal-length sequences by maximising the L2-regularised conditional log-likelihood.

        ``labels`` has one row per sequence, and ``features`` adds a feature axis. Empty input gives zero weights.
        """
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.append(
            features[labels == BOILERPLATE].sum(axis=0), transition_counts
        )

        def build_model(parameters: np.ndarray) -> "LineCrf":
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            log_partition, expected = build_model(parameters).expectations(features)
            value = (
                log_partition
                - observed @ parameters
                + penalty / 2 * parameters @ parameters
            )
            return value, expected - observed + penalty * parameters

        return build_model(_minimise(loss, np.zeros(len(observed))))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the summed log partition function and its gradient with the forward-backward algorithm."""
        scores = (features @ self.weights).T
        emissions = np.stack([np.zeros_like(scores), scores], axis=1)
        # Axes: position, previous label, current label, sequence.
        potentials = self.transitions[:, :, None] + emissions[1:, None]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for position, potential in enumerate(potentials):
            forward[position + 1] = np.logaddexp(
                *(forward[position][:, None] + potential)
            )
        for position in reversed(range(len(potentials))):
            backward[position] = np.logaddexp(
                *(potentials[position] + backward[position + 1]).swapaxes(0, 1)
            )
        log_partition = np.logaddexp(*forward[-1])
        boilerplate_probs = np.exp(forward + backward - log_partition)[:, BOILERPLATE]
        pair_counts = np.exp(
            forward[:-1, :, None] + potentials + backward[1:, None] - log_partition
        ).sum(axis=(0, 3))
        return log_partition.sum(), np.append(
            np.tensordot(boilerplate_probs.T, features, 2), pair_counts
        )

    def decode(self, scores: Sequence[float]) -> list[int]:
        """Viterbi-decode the most likely labels from per-line scores (``features @ weights``). Ties go to content."""
        (stay_content, to_boilerplate), (to_content, stay_boilerplate) = (
            self.transitions.tolist()
        )
        if not scores:
            return []
        content_score = 0.0
        boilerplate_score = scores[0]
        backpointers = []
        for score in scores[1:]:
            into_content = (
                content_score + stay_content,
                boilerplate_score + to_content,
            )
            into_boilerplate = (
                content_score + to_boilerplate,
                boilerplate_score + stay_boilerplate,
            )
            backpointers.append(
                (
                    into_content[1] > into_content[0],
                    into_boilerplate[1] > into_boilerplate[0],
                )
            )
            content_score = max(into_content)
            boilerplate_score = max(into_boilerplate) + score
        labels = [int(boilerplate_score > content_score)]
        for prev_labels in reversed(backpointers):
            labels.append(int(prev_labels[labels[-1]]))
        return labels[::-1]


def _minimise(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex ``loss`` returning (value, gradient), using BFGS with a backtracking line search."""
    (value, grad), inv_hessian = loss(x), np.eye(len(x))
    for _ in range(_MAX_STEPS):
        step = -inv_hessian @ grad
        if -grad @ step < _MIN_IMPROVEMENT:
            break
        while (trial := loss(x + step))[0] > value + 1e-4 * grad @ step:
            step /= 4
        grad_delta = trial[1] - grad
        x, (value, grad) = x + step, trial
        if step @ grad_delta <= 0:
            break
        projection = np.eye(len(x)) - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = projection @ inv_hessian @ projection.T + np.outer(step, step) / (
            step @ grad_delta
        )
    return x
