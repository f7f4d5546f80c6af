"""Single-pass means, covariances and correlations of vectors with missing values.

For each pair of features i and j, moments are accumulated over the rows where both are present. This
gives pairwise correlations directly. It also gives the covariance after mean imputation, without
needing the means in advance.

Batches are merged with the update formula of Chan, Golub and LeVeque (1979), which avoids the
catastrophic cancellation of raw sums of squares.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.reduction import Summary, reduce_vectors

_RELATIVE_TOLERANCE = 1e-13
"""Squared deviations below this fraction of the underlying sum of squares are floating-point error."""


class Moments(NamedTuple):
    """Second moments of vectors. Matrix entry [i, j] covers the rows where i and j are both present."""

    rows: np.int64
    totals: np.ndarray
    """The raw sum of each feature, which is exact for integers."""
    pair_counts: np.ndarray
    pair_means: np.ndarray
    """The mean of i."""
    pair_squares: np.ndarray
    """The sum of squared deviations of i."""
    pair_products: np.ndarray
    """The sum of products of the deviations of i and j."""
    noise: np.ndarray
    """The floating-point tolerance on `pair_squares` within which i is treated as constant."""

    def means(self) -> np.ndarray:
        """Return the mean of each feature's non-missing values, or 0 if it has none."""
        return self.pair_means.diagonal().copy()

    def covariance(self) -> np.ndarray:
        """Return the sample covariance over all rows, with missing values mean-imputed."""
        offsets = self.pair_means - self.means()[:, None]
        return (self.pair_products + self.pair_counts * offsets * offsets.T) / max(
            self.rows - 1, 1
        )

    def deviations(self) -> np.ndarray:
        """Return each feature's sample standard deviation, with missing values mean-imputed."""
        return np.sqrt(self.covariance().diagonal())

    def correlation(self) -> np.ndarray:
        """Return Pearson's r over pairwise-complete rows; NaN if either feature is constant on them."""
        norms = np.sqrt(
            np.where(self.pair_squares > self.noise, self.pair_squares, np.nan)
        )
        return np.clip(self.pair_products / (norms * norms.T), -1.0, 1.0)

    def take(self, indices: np.ndarray) -> "Moments":
        """Return the moments of the features at the given indices."""
        pairs = np.ix_(indices, indices)
        return Moments(
            self.rows, self.totals[indices], *(matrix[pairs] for matrix in self[2:])
        )

    def in_units(self, scales: np.ndarray) -> "Moments":
        """Return the moments after dividing each feature by its scale."""
        row_scales = scales[:, None]
        return self._replace(
            totals=self.totals / scales,
            pair_means=self.pair_means / row_scales,
            pair_squares=self.pair_squares / row_scales**2,
            pair_products=self.pair_products / (row_scales * scales),
            noise=self.noise / row_scales**2,
        )


def _compute_moments(values: np.ndarray) -> Summary:
    num_rows, num_features = values.shape
    is_finite = np.isfinite(values)
    finite_counts = is_finite.sum(axis=0)

    # Centre each column on its median, so values stay small and a constant column is exactly 0.
    sorted_values = np.sort(np.where(is_finite, values, np.inf), axis=0)
    medians = np.where(
        finite_counts > 0,
        sorted_values[finite_counts // 2, np.arange(num_features)],
        0.0,
    )
    shifted = np.where(is_finite, values - medians, 0.0)

    # Columns with no missing values share an all-ones mask, so complete data costs one matrix product.
    has_missing = finite_counts < num_rows
    masks = np.column_stack([np.ones(num_rows), is_finite[:, has_missing]])
    mask_indices = np.cumsum(has_missing) * has_missing
    counts = (masks.T @ masks)[np.ix_(mask_indices, mask_indices)]
    sums = (shifted.T @ masks)[:, mask_indices]
    sum_squares = (np.square(shifted).T @ masks)[:, mask_indices]

    divisor = np.maximum(counts, 1)
    return (
        np.int64(num_rows),
        values.sum(axis=0, where=is_finite),
        counts,
        np.where(counts > 0, medians[:, None] + sums / divisor, 0.0),
        sum_squares - sums * sums / divisor,
        shifted.T @ shifted - sums * sums.T / divisor,
        sum_squares * _RELATIVE_TOLERANCE,
    )


def _merge_moments(first: Summary, second: Summary) -> Summary:
    a, b = Moments(*first), Moments(*second)
    counts = a.pair_counts + b.pair_counts
    b_fraction = b.pair_counts / np.maximum(counts, 1)
    delta = b.pair_means - a.pair_means
    weight = a.pair_counts * b_fraction
    return (
        a.rows + b.rows,
        a.totals + b.totals,
        counts,
        a.pair_means + delta * b_fraction,
        a.pair_squares + b.pair_squares + delta * delta * weight,
        a.pair_products + b.pair_products + delta * delta.T * weight,
        a.noise + b.noise,
    )


def vector_moments(df: DataFrame, vector_sql: str, num_features: int) -> Moments:
    """Compute the moments of `vector_sql`, a SQL expression for an array of `num_features` numbers.

    Non-finite values are treated as missing. The result size is quadratic in `num_features` and
    independent of the row count.
    """
    summary = reduce_vectors(df, F.expr(vector_sql), _compute_moments, _merge_moments)
    if summary is None:
        return Moments(
            np.int64(0),
            np.zeros(num_features),
            *np.zeros((5, num_features, num_features))
        )
    return Moments(*summary)
