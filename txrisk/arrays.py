"""Moving equal-length array columns between Arrow and NumPy inside a task."""

import numpy as np
import pyarrow as pa


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return a non-empty column of equal-length arrays as a matrix with one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // len(column))


def vectors_to_matrix(vectors: pa.StructArray, width: int) -> np.ndarray:
    """Return a column of unwrapped MLlib vectors, sparse or dense, as a matrix."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    sparse = indices.is_valid().to_numpy(zero_copy_only=False)
    if not sparse.any():
        return to_matrix(values)
    matrix = np.zeros((len(vectors), width))
    stored = values.filter(sparse)
    matrix[~sparse] = values.filter(~sparse).flatten().to_numpy().reshape(-1, width)
    rows = np.repeat(np.flatnonzero(sparse), stored.value_lengths().to_numpy())
    matrix[rows, indices.flatten().to_numpy()] = stored.flatten().to_numpy()
    return matrix


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Return the rows of a matrix as a column of arrays."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
