"""Convert Arrow vectors to L2-normalised matrices, so dot products give cosine similarity."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def l2_normalise(vectors: pa.Array) -> np.ndarray:
    """Scale vectors to unit length in float64. They must be finite, non-zero and equally sized."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    # Scale by a power of two first to avoid overflow when squaring, without losing precision.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised matrix for each distinct vector dimension."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        yield indices, l2_normalise(vectors.take(indices))
