"""L1-regularised sparse logistic regression for a bounded, in-memory sample."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from openbell.llm.arrays import iter_block_slices

# A sparse feature column: the row indices and values of its non-zero entries.
Feature = tuple[np.ndarray, np.ndarray]

_MAX_SWEEPS = 40
_FULL_SWEEP_INTERVAL = 8
_MAX_STEP_SIZE = 0.5
_INITIAL_ACTIVE_SET_SIZE = 64
_ENTRY_BATCH_SIZE = 2**18


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_logistic(
    features: Sequence[Feature],
    penalties: Sequence[float],
    labels: np.ndarray,
    is_training: np.ndarray,
) -> tuple[list[float], np.ndarray]:
    """Minimise the training log loss plus per-weight L1 penalties, using coordinate descent with Newton steps.

    Returns the weights and the predicted probabilities for all rows, including those not used for training.
    """
    weights = [0.0] * len(features)
    logits = np.zeros(len(labels))
    for sweep in range(_MAX_SWEEPS):
        for i, ((rows, values), penalty) in enumerate(zip(features, penalties)):
            if weights[i] or sweep % _FULL_SWEEP_INTERVAL == 0:
                probs = sigmoid(logits[rows])
                train_values = values * is_training[rows]
                hessian = max(np.sum(probs * (1 - probs) * train_values**2), 1e-9)
                linear_term = weights[i] * hessian - np.sum(
                    (probs - labels[rows]) * train_values
                )
                target_weight = (
                    np.sign(linear_term) * max(abs(linear_term) - penalty, 0) / hessian
                )
                step = float(
                    min(
                        max(target_weight - weights[i], -_MAX_STEP_SIZE), _MAX_STEP_SIZE
                    )
                )
                weights[i] += step
                logits[rows] += step * values
    return weights, sigmoid(logits)


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A wide binary matrix in CSR format: ``slots`` holds the column indices and ``offsets`` the row boundaries."""

    slots: np.ndarray
    offsets: np.ndarray
    width: int

    def totals(self, row_values: np.ndarray) -> np.ndarray:
        """For each column, sum ``row_values`` over the rows where that column is set."""
        totals = np.zeros(self.width, np.float32)
        lengths = np.diff(self.offsets)
        for row_slice in iter_block_slices(lengths, _ENTRY_BATCH_SIZE):
            col_indices = self.slots[
                self.offsets[row_slice.start] : self.offsets[row_slice.stop]
            ]
            np.add.at(
                totals,
                col_indices,
                np.repeat(row_values[row_slice].astype(np.float32), lengths[row_slice]),
            )
        return totals

    def features(self, col_indices: np.ndarray) -> Iterator[Feature]:
        """Yield the given columns as sparse features. ``col_indices`` must be in ascending order."""
        is_selected = np.zeros(self.width, bool)
        is_selected[col_indices] = True
        entries = np.flatnonzero(is_selected[self.slots])
        entries = entries[np.argsort(self.slots[entries], kind="stable")]
        row_indices = self.offsets.searchsorted(entries, "right") - 1
        for rows in np.split(
            row_indices, self.slots[entries].searchsorted(col_indices[1:])
        ):
            yield rows, np.broadcast_to(1.0, len(rows))


def fit_sparse_logistic(
    matrix: SparseBinaryMatrix,
    dense_features: Sequence[np.ndarray],
    penalty: float,
    labels: np.ndarray,
) -> tuple[list[float], dict[int, float], np.ndarray]:
    """Run ``fit_logistic`` with an intercept, dense features and sparse columns, training on non-NaN labels.

    Uses an active set, since a weight stays at 0 unless the magnitude of its gradient exceeds the L1 penalty.
    The model is refitted, adding the most promising such columns each time, until none remain. Columns set in
    only one training row are never added, because they could only overfit that row.

    Returns the intercept and dense weights, the non-zero sparse weights by column, and probabilities for all rows.
    """
    is_training, labels, all_rows = (
        ~np.isnan(labels),
        np.nan_to_num(labels),
        np.arange(len(labels)),
    )
    features, active_cols = [
        (all_rows, values) for values in (np.ones(len(labels)), *dense_features)
    ], []
    col_counts = matrix.totals(is_training)
    while True:
        weights, probs = fit_logistic(
            features, [0.0] + [penalty] * (len(features) - 1), labels, is_training
        )
        abs_gradients = np.abs(matrix.totals((labels - probs) * is_training))
        abs_gradients[active_cols] = 0
        candidates = np.flatnonzero((abs_gradients > penalty) & (col_counts > 1))
        if not len(candidates):
            sparse_weights = {
                col: weight
                for col, weight in zip(active_cols, weights[1 + len(dense_features) :])
                if weight
            }
            return weights[: 1 + len(dense_features)], sparse_weights, probs
        ranking = np.argsort(
            (penalty - abs_gradients[candidates]) / np.sqrt(col_counts[candidates]),
            kind="stable",
        )
        new_cols = np.sort(
            candidates[ranking[: _INITIAL_ACTIVE_SET_SIZE + 4 * len(active_cols)]]
        )
        features, active_cols = [
            *features,
            *matrix.features(new_cols),
        ], active_cols + new_cols.tolist()
