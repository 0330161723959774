"""Shared utilities for small linear models: a sparse binary feature matrix and an optimizer."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

ENTRIES_PER_SLICE = 1 << 20


class SparseBinaryMatrix(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, storing the row and column of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    @classmethod
    def of(
        cls, features: Sequence[Sequence[int]], n_columns: int
    ) -> SparseBinaryMatrix:
        rows = np.repeat(
            np.arange(len(features), dtype=np.int32), [len(row) for row in features]
        )
        return cls(
            rows,
            np.concatenate([[], *features], dtype=np.int32, casting="unsafe"),
            len(features),
            n_columns,
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n_rows)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ values`` in chunks to avoid copying the whole matrix into a wider dtype."""
        sums = np.zeros(self.n_columns)
        for start in range(0, len(self.rows), ENTRIES_PER_SLICE):
            chunk = slice(start, start + ENTRIES_PER_SLICE)
            sums += np.bincount(
                self.columns[chunk], values[self.rows[chunk]], self.n_columns
            )
        return sums

    def only(self, columns: np.ndarray) -> SparseBinaryMatrix:
        """Return the submatrix of the given columns, reindexed from 0."""
        column_map = np.full(self.n_columns, -1, np.int32)
        column_map[columns] = np.arange(len(columns))
        selected = np.flatnonzero(column_map[self.columns] >= 0)
        return SparseBinaryMatrix(
            self.rows[selected],
            column_map[self.columns[selected]],
            self.n_rows,
            len(columns),
        )


def minimize(
    gradient: Callable[[np.ndarray], np.ndarray],
    start: np.ndarray,
    l1: np.ndarray | float = 0.0,
    steps: int = 150,
    rate: float = 0.3,
) -> np.ndarray:
    """Minimize a smooth loss plus an L1 penalty using Adam with soft thresholding and linear learning rate decay."""
    params = start.astype(float)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        step_size = (
            rate
            * (1 - step / (steps + 1))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-6)
        )
        updated = params - step_size * first_moment / (1 - 0.9**step)
        params = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
    return params


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
