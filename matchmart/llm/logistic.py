"""Logistic regression training on a bounded sample. Callers are responsible for scoring the full corpus."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from matchmart.llm.batches import lengths_to_offsets, segment_sums

_BLOCK_ROWS = 128


class SparseRows(NamedTuple):
    """A compressed sparse row (CSR) matrix. The entries of row `i` span `offsets[i]` to `offsets[i + 1]`."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(
            weights[self.columns] * self.values, self.offsets, np.float64
        )

    def transposed_times(self, errors: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self.columns,
            np.repeat(errors, np.diff(self.offsets)) * self.values,
            num_features,
        )


def build_sparse_blocks(
    rows: Sequence[tuple[np.ndarray, np.ndarray]], rows_per_block: int = _BLOCK_ROWS
) -> list[SparseRows]:
    """Pack `(columns, values)` rows into CSR blocks to keep intermediate arrays small during multiplication."""
    blocks = (
        zip(*rows[start : start + rows_per_block])
        for start in range(0, len(rows), rows_per_block)
    )
    return [
        SparseRows(
            np.concatenate(columns),
            np.concatenate(values),
            lengths_to_offsets(list(map(len, columns))),
        )
        for columns, values in blocks
    ]


def logits(
    blocks: Sequence[SparseRows], weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """Return each row's log odds for classes 1, 2, ... relative to class 0."""
    products = [
        np.column_stack([block.times(class_weights) for class_weights in weights])
        for block in blocks
    ]
    return np.concatenate([np.empty((0, len(bias))), *products]) + bias


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search. `objective` returns its value and gradient."""
    history = deque(maxlen=6)
    value, gradient = objective(params)
    for _ in range(max_iter):
        if np.abs(gradient).max() < 1e-6:
            break
        direction, alphas = -gradient, []
        for step, grad_delta in reversed(history):
            alphas.append(step @ direction / (step @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            step, grad_delta = history[-1]
            direction *= step @ grad_delta / (grad_delta @ grad_delta)
        for (step, grad_delta), alpha in zip(history, reversed(alphas)):
            direction += step * (alpha - grad_delta @ direction / (step @ grad_delta))
        for step_size in 0.5 ** np.arange(30):
            next_value, next_gradient = objective(params + step_size * direction)
            if next_value <= value + 1e-4 * step_size * (gradient @ direction):
                break
        else:
            break
        step = step_size * direction
        grad_delta = next_gradient - gradient
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
        params = params + step
        value = next_value
        gradient = next_gradient
    return params


def _cross_entropy(scores: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the mean cross-entropy loss and its gradient. Both arguments omit class 0, whose score is fixed at zero."""
    log_normalizer = np.logaddexp.reduce(scores, axis=1, initial=0.0, keepdims=True)
    loss = (log_normalizer.sum() - (scores * targets).sum()) / len(scores)
    return loss, (np.exp(scores - log_normalizer) - targets) / len(scores)


def fit_logistic(
    blocks: Sequence[SparseRows],
    labels: np.ndarray,
    num_classes: int,
    num_features: int,
    penalty: float,
    max_iter: int = 60,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit `weights` and `bias` for `logits` by L2-regularized maximum likelihood. Labels are zero-based."""
    targets = np.eye(num_classes)[labels][:, 1:]
    num_logits = num_classes - 1
    block_offsets = lengths_to_offsets([len(block.offsets) - 1 for block in blocks])

    def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (
            params[num_logits:].reshape(num_logits, num_features),
            params[:num_logits],
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = unpack(params)
        loss, errors = _cross_entropy(logits(blocks, weights, bias), targets)
        weight_grad = penalty * weights
        for block, block_errors in zip(blocks, np.split(errors, block_offsets[1:-1])):
            for class_grad, class_errors in zip(weight_grad, block_errors.T):
                class_grad += block.transposed_times(class_errors, num_features)
        return loss + penalty * np.square(weights).sum() / 2, np.concatenate(
            [errors.sum(axis=0), weight_grad.ravel()]
        )

    return unpack(
        _minimize(objective, np.zeros(num_logits * (num_features + 1)), max_iter)
    )


def calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the `scale` and `shift` that map held-out `logits` to calibrated log odds relative to class 0.

    Uses Platt scaling with smoothed targets, which keep the odds finite when the classes are separable.
    Returns the identity transform unless `labels` contains both class 0 and at least one other class.
    """
    num_negative = (labels == 0).sum()
    num_positive = (labels > 0).sum()
    if not num_negative or not num_positive:
        return 1.0, 0.0
    num_logits = scores.shape[1]
    targets = (
        np.eye(num_logits + 1)[labels][:, 1:] * (num_positive + 1) / (num_positive + 2)
    )
    targets[labels == 0] = 1 / (num_negative + 2) / num_logits

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = _cross_entropy(scores * params[0] + params[1], targets)
        return loss, np.array([(errors * scores).sum(), errors.sum()])

    scale, shift = _minimize(objective, np.array([1.0, 0.0]), 100)
    return float(scale), float(shift)
