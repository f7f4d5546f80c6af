"""Conversions between array columns and NumPy matrices, for batched matrix multiplication on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType

_BLOCK_CELLS = 2**19
"""Number of values processed per block, to keep intermediate matrices small regardless of batch size."""


def to_matrix(vectors: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert equal-length Arrow lists to a matrix with one row per list. Null elements become NaN."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def iter_matrix_blocks(vectors: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield (row slice, matrix) for each block of vectors. A full block has at least as many rows as columns."""
    n_cols = max(len(vectors[0]) if len(vectors) else 0, 1)
    block_rows = max(_BLOCK_CELLS // n_cols, n_cols)
    for start in range(0, len(vectors), block_rows):
        row_slice = slice(start, start + block_rows)
        yield row_slice, to_matrix(vectors[row_slice])


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to Arrow lists."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def _project_vectors(
    vectors: pa.Array,
    means: np.ndarray,
    origin: np.ndarray,
    weights: np.ndarray,
    dtype: type,
) -> np.ndarray:
    scores = np.empty((len(vectors), weights.shape[1]), dtype)
    for row_slice, values in iter_matrix_blocks(vectors):
        imputed = np.where(np.isnan(values), means, values)
        imputed -= origin
        scores[row_slice] = imputed @ weights
    return scores


def project(
    vector: Column,
    means: np.ndarray,
    weights: np.ndarray,
    centred: bool,
    single_precision: bool = False,
) -> Column:
    """Multiply each vector by `weights` (features x outputs), imputing missing values with `means`.

    If `centred`, the means are subtracted first. If `single_precision`, the result is float32.
    """
    origin = means if centred else np.zeros_like(means)
    spark_type, numpy_type = (
        (FloatType(), np.float32) if single_precision else (DoubleType(), np.float64)
    )

    @F.arrow_udf(ArrayType(spark_type))
    def project_udf(vectors: pa.Array) -> pa.Array:
        return to_vectors(_project_vectors(vectors, means, origin, weights, numpy_type))

    return project_udf(vector)
