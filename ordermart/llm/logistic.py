"""Logistic regression on hashed features, for classifiers trained on a bounded sample of rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.llm.texts import to_list_array, flatten, segment_sums

FEATURE_BITS = 20


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def build_feature_sets(
    row_indices: np.ndarray, hashes: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Map 64-bit hashes to feature indices and return the distinct indices for each of `num_rows` rows."""
    packed_keys = np.sort(
        row_indices << FEATURE_BITS | (hashes >> (64 - FEATURE_BITS)).view(np.int64)
    )
    packed_keys = packed_keys[np.diff(packed_keys, prepend=-1) > 0]
    offsets = np.searchsorted(packed_keys, np.arange(num_rows + 1) << FEATURE_BITS)
    return to_list_array(
        (packed_keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), offsets
    )


def draw(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, limit: int, *keys: str) -> DataFrame:
    """Return `df` if it has at most `limit` rows, else sample close to that many by hashing their distinct `keys`."""
    fraction = limit / max(df.count(), 1)
    return (
        df
        if fraction >= 1
        else df.filter(draw(*keys) < fraction).orderBy(draw(*keys)).limit(limit)
    )


def minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    num_params: int,
    max_iter: int = 200,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. `objective` must return its value and gradient."""
    params = np.zeros(num_params)
    history = deque(maxlen=10)
    value, gradient = objective(params)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1]
            if history
            else (gradient / max(np.linalg.norm(gradient), 1), gradient)
        )
        direction = direction * (step @ grad_diff / max(grad_diff @ grad_diff, 1e-300))
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = (
                direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
            )
        if -gradient @ direction < 1e-7 * max(value, 1):
            break
        while (trial := objective(params + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction = direction / 2
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        params, (value, gradient) = params + direction, trial
    return params


@dataclass(frozen=True)
class LinearModel:
    """Sparse linear model: a row's log-odds are the bias plus the weights of the `used` features it contains."""

    used: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _table(self) -> np.ndarray:
        """Dense weight lookup table. Built inside each task, so only the sparse weights are serialized."""
        table = np.zeros(1 << FEATURE_BITS, np.float32)
        table[self.used] = self.weights
        return table

    def logits(self, features: pa.Array) -> np.ndarray:
        feature_indices, offsets = flatten(features)
        return self.bias + segment_sums(
            self._table.take(feature_indices), offsets, np.float64
        )

    def calibrated(self, features: pa.Array, labels: np.ndarray) -> "LinearModel":
        """Return a copy calibrated with Platt scaling so that its probabilities are accurate on held-out rows."""
        inputs = np.column_stack([self.logits(features), np.ones(len(labels))])
        num_positives = labels.sum()
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )

        def loss(delta: np.ndarray) -> tuple[float, np.ndarray]:
            # The L2 penalty leaves the model nearly unchanged when there are few calibration rows.
            logits = inputs[:, 0] + inputs @ delta
            value = (np.logaddexp(0, logits) - targets * logits).sum() + delta @ delta
            return value, (sigmoid(logits) - targets) @ inputs + 2 * delta

        slope_delta, intercept = minimize_lbfgs(loss, 2)
        slope = float(max(1 + slope_delta, 0))
        return LinearModel(
            self.used, slope * self.weights, slope * self.bias + intercept
        )


def fit_logistic(
    features: pa.Array,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float,
) -> LinearModel:
    """Fit an L2-regularized logistic regression to targets between 0 and 1."""
    feature_indices, offsets = flatten(features)
    row_indices = np.repeat(np.arange(len(targets)), np.diff(offsets))
    used_features, col_indices = np.unique(feature_indices, return_inverse=True)

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = params[-1] + np.bincount(
            row_indices, params[col_indices], len(targets)
        )
        errors = sample_weights * (sigmoid(logits) - targets)
        value = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty * params @ params / 2
        )
        return (
            value,
            np.append(
                np.bincount(col_indices, errors[row_indices], len(used_features)),
                errors.sum(),
            )
            + l2_penalty * params,
        )

    params = minimize_lbfgs(loss, len(used_features) + 1)
    return LinearModel(used_features, params[:-1], float(params[-1]))
