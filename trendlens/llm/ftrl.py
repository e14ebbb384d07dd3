"""Multinomial logistic regression on sparse rows, using FTRL-Proximal (McMahan et al., 2013)."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# The indices of a row's non-zero features, which must be distinct, and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


class FtrlParams(NamedTuple):
    """Hyperparameters for the learning rate and the elastic-net penalty.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    # Training stops once an epoch reduces the mean loss by less than this many nats.
    tolerance: float = 0.01


def fit_weights(
    rows: Sequence[SparseRow],
    labels: np.ndarray,
    shape: tuple[int, int],
    params: FtrlParams = FtrlParams(),
    seed: int = 0,
) -> np.ndarray:
    """Fit a weight matrix of shape (features, classes). The L1 penalty keeps most weights at exactly 0."""
    # The z and n accumulators from the paper: sums of adjusted gradients and of squared gradients.
    z = np.zeros(shape, dtype=np.float32)
    n = np.zeros(shape, dtype=np.float32)

    def compute_weights(z_values: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z_values - np.clip(z_values, -params.l1, params.l1)
        return -soft_thresholded / ((params.beta + sqrt_n) / params.alpha + params.l2)

    def train_step(
        feature_indices: np.ndarray, values: np.ndarray, label: int
    ) -> float:
        z_active = z.take(feature_indices, axis=0)
        n_active = n.take(feature_indices, axis=0)
        sqrt_n = np.sqrt(n_active)
        weights = compute_weights(z_active, sqrt_n)
        errors = softmax(values @ weights)
        loss = -np.log(max(errors[label], 1e-12))
        errors[label] -= 1
        gradient = np.outer(values, errors)
        n_active += gradient**2
        z[feature_indices] = (
            z_active + gradient - (np.sqrt(n_active) - sqrt_n) / params.alpha * weights
        )
        n[feature_indices] = n_active
        return loss

    rng = np.random.default_rng(seed % 2**64)
    previous_loss = np.inf
    while True:
        losses = [train_step(*rows[i], labels[i]) for i in rng.permutation(len(rows))]
        loss = sum(losses) / max(len(losses), 1)
        if previous_loss - loss < params.tolerance:
            return compute_weights(z, np.sqrt(n))
        previous_loss = loss


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Fit the softmax temperature that maximises held-out likelihood (Guo et al., 2017).

    As in Platt scaling, the targets are smoothed to allow for one error, so perfect predictions do
    not drive the temperature to zero. The loss is convex in the inverse temperature, so the optimum
    is found by bisection between 0.01 and 100.
    """
    if not logits.size:
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    target_logits = (1 - smoothing) * logits[
        np.arange(len(labels)), labels
    ] + smoothing * logits.mean(axis=1)
    low, high = 0.01, 100.0
    while high / low > 1.001:
        mid = np.sqrt(low * high)
        is_overconfident = (softmax(logits / mid) * logits).sum() > target_logits.sum()
        low, high = (mid, high) if is_overconfident else (low, mid)
    return float(high)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
