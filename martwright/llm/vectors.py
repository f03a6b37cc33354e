"""Vector normalisation and int8 quantization with a known angular error."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martwright.llm.batches import to_binary_array, unpack_binary_array

MAX_QUANTIZED_VALUE = np.iinfo(np.int8).max


def group_by_dimension(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Split the rows into one batch per vector dimension in ``column``."""
    dimensions = pc.list_value_length(batch[column]).to_numpy()
    return (
        batch.filter(dimensions == dimension) for dimension in np.unique(dimensions)
    )


def to_unit_vectors(vectors: pa.ListArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension in float64. Scaling by the largest component first avoids overflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    return _l2_normalize(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def encode(unit_vectors: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Quantize unit vectors to int8, returning each code and its angular error.

    By the triangle inequality, the angle between two vectors differs from the angle between their codes by at most
    the sum of their errors.
    """
    codes = np.rint(
        unit_vectors
        * (MAX_QUANTIZED_VALUE / np.abs(unit_vectors).max(axis=1, keepdims=True))
    )
    errors = 2 * np.arcsin(
        np.linalg.norm(unit_vectors - _l2_normalize(codes), axis=1) / 2
    )
    return (
        to_binary_array(
            codes.astype(np.int8).ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ),
        errors,
    )


def decode(codes: pa.Array) -> np.ndarray:
    """Dequantize int8 codes of equal dimension to unit vectors."""
    return _l2_normalize(
        unpack_binary_array(codes, np.int8)[0]
        .reshape(len(codes), -1)
        .astype(np.float64)
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
