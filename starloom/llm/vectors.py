"""Validation, matrix conversion and distance helpers for embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, coalesce, lit


def is_valid_vector(vector_col: str) -> Column:
    """Return false if the vector is null, empty or zero, or has a null or non-finite element."""
    infinity = float("inf")
    # NaN sorts above infinity. With no match, array_contains returns null if any element is null.
    max_value = array_max(vector_col)
    min_value = array_min(vector_col)
    is_finite = (max_value < infinity) & ~array_contains(
        vector_col, lit(-infinity).cast("float")
    )
    return coalesce(is_finite & ((max_value != 0) | (min_value != 0)), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert valid, equal-length vectors to a float64 matrix with one row per vector."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = combined.flatten().to_numpy().astype(np.float64)
    return values.reshape(len(combined), -1 if len(combined) else 0)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices.

    This is fast, but rounding error grows with the row norms.
    """
    distances = left @ (-2 * right.T)
    distances += squared_norms(left)[:, None]
    distances += squared_norms(right)
    return np.maximum(distances, 0, out=distances)


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
