"""Numerical kernels for tall-and-skinny matrices.

BLAS multiplies a small matrix without copying it, but first repacks a large or transposed one, which for short rows
costs more than the multiplication. Tall matrices are therefore multiplied in blocks, using contiguous weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_ROWS = 2048
# Clipping logits to this magnitude prevents overflow in exp() without computing each row's maximum.
LOGIT_LIMIT = 40.0


def product(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``matrix @ weights`` in row blocks."""
    weights, result = np.ascontiguousarray(weights), np.empty(
        (len(matrix), weights.shape[1]), matrix.dtype
    )
    for block in _iter_blocks(len(matrix)):
        np.matmul(matrix[block], weights, out=result[block])
    return result


def transposed_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` in row blocks."""
    return sum(left[block].T @ right[block] for block in _iter_blocks(len(left)))


def exp_in_place(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate the logits in place."""
    return np.exp(logits.clip(-LOGIT_LIMIT, LOGIT_LIMIT, out=logits), out=logits)


def row_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis. For short rows a matrix product is several times faster than ``sum``."""
    width = values.shape[-1]
    return (values.reshape(-1, width) @ np.ones(width, values.dtype)).reshape(
        values.shape[:-1]
    )


def _iter_blocks(num_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + BLOCK_ROWS) for start in range(0, num_rows, BLOCK_ROWS)
    )
