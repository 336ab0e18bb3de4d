"""Spark and NumPy helpers for embedding columns. Shorter vectors are treated as zero-padded."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null, NaN or infinite component."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def as_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert valid (finite, nonzero) vectors to a float64 matrix with one row per vector.

    Each row is scaled by a power of two, which preserves cosine similarity exactly and prevents overflow when squaring.
    """
    matrix = np.zeros((len(vectors), dimension))
    matrix[np.arange(dimension) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt(np.vecdot(matrix, matrix))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / norms(matrix)[..., None]
