"""Ordinal regression over sparse features. With two classes it reduces to logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPARSE_ROW_TYPE = "array<struct<column: int, value: float>>"

_TRAINING_STEPS = 200
_LEARNING_RATE = 0.25

# Label smoothing added to every target, so that unobserved classes still get finite thresholds.
_SMOOTHING = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    n_rows: int

    @classmethod
    def count(cls, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
        """Build a matrix counting the occurrences of each (row, column) pair."""
        coords, counts = np.unique(
            (rows << 32) | columns.astype(np.int64), return_counts=True
        )
        return cls(
            coords >> 32, coords.astype(np.int32), counts.astype(np.float32), n_rows
        )

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> SparseRows:
        columns, values = (field.to_numpy() for field in lists.flatten().flatten())
        return cls(lists.value_parent_indices().to_numpy(), columns, values, len(lists))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow array with one ``SPARSE_ROW_TYPE`` value per row."""
        fields = [self.columns.astype(np.int32), self.values.astype(np.float32)]
        offsets = np.searchsorted(self.rows, np.arange(self.n_rows + 1)).astype(
            np.int32
        )
        entries = pa.StructArray.from_arrays(fields, ["column", "value"])
        return pa.ListArray.from_arrays(offsets, entries)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)


@dataclass(frozen=True)
class CumulativeLink:
    """The model ``P(outcome > k) = sigmoid(weights . x - thresholds[k])`` of McCullagh (1980).

    Thresholds are increasing and share one weight vector, so probabilities are monotonic in ``k``.
    """

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        features: SparseRows,
        n_columns: int,
        targets: np.ndarray,
        l1: float,
        l2: float,
    ) -> CumulativeLink:
        """Minimize the negative log-likelihood plus ``l1 |w| + l2 w^2 / 2`` with proximal Adam.

        ``targets`` holds each row's weight for each class, so labels may be soft or weighted. The
        thresholds are parameterized as the first threshold followed by the log of each gap.
        """
        targets = targets + _SMOOTHING
        params = np.zeros(n_columns + targets.shape[1] - 1)
        weights = params[:n_columns]
        gaps = params[n_columns:]
        first_moment = np.zeros_like(params)
        second_moment = np.zeros_like(params)
        for step in range(1, _TRAINING_STEPS + 1):
            gradient = nll_gradient(features, targets, weights, gaps)
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            learning_rate = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
            step_sizes = learning_rate / (
                np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8
            )
            params -= step_sizes * first_moment / (1 - 0.9**step)

            step_sizes = step_sizes[:n_columns]
            magnitudes = np.maximum(np.abs(weights) - l1 * step_sizes, 0) / (
                1 + l2 * step_sizes
            )
            weights[:] = np.copysign(magnitudes, weights)
        return cls(weights, _gaps_to_thresholds(gaps))

    def exceeds(self, features: SparseRows) -> np.ndarray:
        """Return ``P(outcome > k)`` for each row and threshold ``k``."""
        return sigmoid(features.dot(self.weights)[:, None] - self.thresholds)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def nll_gradient(
    features: SparseRows, targets: np.ndarray, weights: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the negative log-likelihood gradients for ``weights`` and ``gaps``, concatenated.

    For numerical stability, each class probability is factored into three terms: exceeding the
    lower threshold, not exceeding the upper one, and a term that depends only on their gap.
    """
    exceedance_probs = sigmoid(
        features.dot(weights)[:, None] - _gaps_to_thresholds(gaps)
    )
    logit_grad = targets[:, :-1] * exceedance_probs - targets[:, 1:] * (
        1 - exceedance_probs
    )
    row_grad = logit_grad.sum(axis=1)[features.rows]
    weight_grad = np.bincount(
        features.columns, features.values * row_grad, len(weights)
    )

    gap_grad = -np.cumsum(logit_grad.sum(axis=0)[::-1])[::-1]
    widths = np.exp(gaps[1:])
    gap_grad[1:] = widths * (
        gap_grad[1:] - targets[:, 1:-1].sum(axis=0) / np.expm1(widths)
    )
    return np.concatenate([weight_grad, gap_grad])


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(gaps[0], np.exp(gaps[1:])))
