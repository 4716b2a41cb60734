"""Compute model weight updates from statistics aggregated over the training examples."""

from collections import deque
from typing import NamedTuple

import numpy as np

from topicsieve.learning.partition_sums import Weights, compute_losses_and_gradients
from topicsieve.learning.settings import LINEAR_SVM, Hyperparams

_HISTORY_SIZE = 5


class Moments(NamedTuple):
    """Summary statistics of a model's training examples, computed in a single pass.

    Each array holds one sum per hash bucket. `brevity` sums 1 / token count over the examples containing the bucket.
    """

    n: float
    n_positives: float
    holders: np.ndarray
    counts: np.ndarray
    squares: np.ndarray
    positive_counts: np.ndarray
    brevity: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray | float, num_features: int) -> "Moments":
        """Unpack the summed output of `partition_sums.moments`, which is a scalar 0 if there were no examples."""
        sums = np.broadcast_to(sums, 2 + 5 * num_features)
        return cls(sums[0], sums[1], *sums[2:].reshape(5, num_features))

    @property
    def idf(self) -> np.ndarray:
        return np.log((self.n + 1) / (self.holders + 1))

    @property
    def prior(self) -> float:
        """The prior log-odds of the positive class, kept finite when a class is absent."""
        return float(
            np.log(max(self.n_positives, 0.5) / max(self.n - self.n_positives, 0.5))
        )

    def sums_at_prior(self, hinge: bool) -> np.ndarray:
        """Compute the `partition_sums.loss_and_gradient` totals for a prior-only model without scanning the data."""
        class_sizes = np.array([self.n - self.n_positives, self.n_positives])
        losses, margin_grads = compute_losses_and_gradients(
            np.array([0, 1]), self.prior, hinge
        )
        weight_grads = (
            margin_grads[0] * (self.counts - self.positive_counts)
            + margin_grads[1] * self.positive_counts
        )
        return np.concatenate(
            [[class_sizes @ losses, class_sizes @ margin_grads], weight_grads]
        )


def naive_bayes_weights(moments: Moments) -> Weights:
    """Compute the log-likelihood ratio of each observed bucket, with add-one smoothing."""
    seen = np.flatnonzero(moments.counts)
    pos_counts = moments.positive_counts[seen] + 1
    neg_counts = (moments.counts - moments.positive_counts)[seen] + 1
    return Weights(
        moments.prior,
        seen,
        np.log(pos_counts / pos_counts.sum()) - np.log(neg_counts / neg_counts.sum()),
    )


class OWLQNOptimizer:
    """Orthant-wise limited-memory quasi-Newton optimizer (Andrew and Gao, 2007) for one model, stepped once per pass.

    Until `done`, get candidate weights from `trial`, sum their loss and gradient over the examples, and pass the sums
    to `observe`. The parameter vector holds the weights of the non-constant buckets, followed by the intercept for
    centered features. Centering is absorbed into the returned intercept, so the examples stay sparse.
    """

    def __init__(self, hyperparams: Hyperparams, moments: Moments):
        self.idf = moments.idf
        self._setting = hyperparams
        self._n = max(moments.n, 1)
        mean = moments.counts / self._n
        variance = (moments.squares - moments.counts * mean) / max(self._n - 1, 1)
        self._buckets = trainable = np.flatnonzero((variance > 0) & (self.idf > 0))
        self._mean = mean[trainable]

        # Scale factor from the per-token weight to the regularized coefficient.
        scale = np.append(
            (
                np.sqrt(variance[trainable])
                if hyperparams.standardize
                else 1 / self.idf[trainable]
            ),
            0,
        )
        self._l1 = hyperparams.penalty * hyperparams.l1_ratio * scale
        self._l2 = hyperparams.penalty * (1 - hyperparams.l1_ratio) * scale**2
        # A document's rare words get correlated updates. Damp their steps, or one long document stalls convergence.
        self._pace = np.append(
            1 / (variance[trainable] * (1 + 1 / moments.brevity[trainable])), 1
        )

        self._best = self._trial = np.append(np.zeros(len(trainable)), moments.prior)
        self._objective, self._gradient = np.inf, None
        self._history: deque[tuple[np.ndarray, np.ndarray, np.ndarray, float]] = deque(
            maxlen=_HISTORY_SIZE
        )
        self._step = 0.25 if hyperparams.classifier == LINEAR_SVM else 2.0
        self._n_observed = 0
        self.done = self.converged = not 0 < moments.n_positives < moments.n
        if not self.done:
            self.observe(
                moments.sums_at_prior(hinge=hyperparams.classifier == LINEAR_SVM)
            )

    def trial(self) -> Weights:
        """Return the candidate weights to evaluate next."""
        return self._as_weights(self._trial)

    def best(self) -> Weights:
        """Return the weights with the lowest objective so far."""
        return self._as_weights(self._best)

    def observe(self, sums: np.ndarray) -> None:
        """Process the trial's summed loss and gradient. Accept the step if it is the best so far, else backtrack."""
        params = self._trial
        penalty = (self._l1 * np.abs(params) + self._l2 * params**2 / 2).sum()
        objective = sums[0] / self._n + penalty
        if objective <= self._objective:
            loss_gradient = (
                np.append(sums[2:][self._buckets] - self._mean * sums[1], sums[1])
                / self._n
            )
            self.done = self.converged = (
                self._gap(params, penalty, loss_gradient) <= self._setting.tolerance
            )
            self._move_to(params, objective, loss_gradient + self._l2 * params)
        else:
            self._direction /= 4

        self._n_observed += 1
        self.done |= self._n_observed > self._setting.max_iter
        self._trial = self._best + self._direction
        self._trial[self._trial * self._orthant < 0] = 0

    def _gap(
        self, params: np.ndarray, penalty: float, loss_gradient: np.ndarray
    ) -> float:
        """Estimate suboptimality as the duality gap of the weights plus the absolute intercept gradient."""
        excess = _soft_threshold(loss_gradient, self._l1)
        gaps = params * loss_gradient + excess**2 / np.maximum(2 * self._l2, 1e-15)
        return penalty + gaps[:-1].sum() + abs(loss_gradient[-1])

    def _move_to(
        self, params: np.ndarray, objective: float, gradient: np.ndarray
    ) -> None:
        if self._gradient is not None:
            changed = np.flatnonzero(params != self._best)
            param_diff = params[changed] - self._best[changed]
            grad_diff = gradient[changed] - self._gradient[changed]
            if (curvature := param_diff @ grad_diff) > 1e-18:
                self._history.append((changed, param_diff, grad_diff, curvature))
                self._step = curvature / (grad_diff**2 @ self._pace[changed])
        self._best, self._objective, self._gradient = params, objective, gradient

        # A zero weight may only move in a descent direction, and an L1-penalized weight cannot change sign in one step.
        is_zero = params == 0
        steepest_descent = -np.where(
            is_zero,
            _soft_threshold(gradient, self._l1),
            gradient + self._l1 * np.sign(params),
        )
        self._direction = self._newton_direction(steepest_descent.copy())
        self._direction[is_zero & (self._direction * steepest_descent <= 0)] = 0
        self._orthant = np.where(is_zero, steepest_descent, params) * (self._l1 > 0)

    def _newton_direction(self, direction: np.ndarray) -> np.ndarray:
        """Apply the inverse Hessian approximation to `direction` in place, using the L-BFGS two-loop recursion."""
        alphas = []
        for changed, param_diff, grad_diff, curvature in reversed(self._history):
            alphas.append(param_diff @ direction[changed] / curvature)
            direction[changed] -= alphas[-1] * grad_diff
        direction *= self._step * self._pace
        for (changed, param_diff, grad_diff, curvature), alpha in zip(
            self._history, reversed(alphas)
        ):
            direction[changed] += (
                alpha - grad_diff @ direction[changed] / curvature
            ) * param_diff
        return direction

    def _as_weights(self, params: np.ndarray) -> Weights:
        nonzero = np.flatnonzero(params[:-1])
        return Weights(
            float(params[-1] - params[nonzero] @ self._mean[nonzero]),
            self._buckets[nonzero],
            params[nonzero],
        )


def _soft_threshold(values: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return np.sign(values) * np.maximum(np.abs(values) - threshold, 0)
