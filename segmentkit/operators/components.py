"""Principal component analysis (PCA) from a covariance matrix computed in a single pass."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from segmentkit.functions.vectors import project
from segmentkit.operators.moments import Moments
from segmentkit.sources.tables import local_table

VARIANCE_TARGET = 0.8
_TIE_TOLERANCE = 1e-9
_ZERO_VARIANCE_TOLERANCE = 1e-11
"""Correlation matrix eigenvalues below this threshold are treated as floating-point noise."""


@dataclass(frozen=True)
class Components:
    """Principal components with non-zero variance, in descending order of variance.

    Each has unit norm, and its largest loading by magnitude (the first, in a tie) is positive, so
    signs are deterministic.
    """

    names: list[str]
    means: np.ndarray
    variances: np.ndarray
    loadings: np.ndarray
    """Matrix of shape (features, components)."""

    def _leading(self, component_count: int) -> np.ndarray:
        weights = self.loadings[:, :component_count]
        return np.pad(weights, [(0, 0), (0, component_count - weights.shape[1])])

    def centred_scores(self, vector: Column, component_count: int) -> Column:
        """Return an array of `component_count` mean-centred scores. Zero-variance components score 0."""
        return project(vector, self.means, self._leading(component_count), centred=True)

    def place(self, points: np.ndarray, component_count: int) -> np.ndarray:
        """Project local points, such as cluster centres, into the same space as `centred_scores`."""
        return (points - self.means) @ self._leading(component_count)

    def variance_shares(self) -> np.ndarray:
        """Return each component's explained variance ratio, zero-padded to the number of features."""
        if not len(self.variances):
            return self.variances
        ratios = self.variances / self.variances.sum()
        return np.pad(ratios, (0, len(self.names) - len(ratios)))

    def variance_table(
        self, spark: SparkSession, target: float = VARIANCE_TARGET
    ) -> DataFrame:
        """Return scree plot data. `chosen` marks the first component whose cumulative ratio reaches `target`."""
        ratios = self.variance_shares()
        cumulative = np.cumsum(ratios)
        indices = np.arange(len(ratios))
        return local_table(
            spark,
            "component int, variance_share double, cumulative_share double, chosen boolean",
            indices + 1,
            ratios,
            cumulative,
            indices == np.searchsorted(cumulative, target - _TIE_TOLERANCE),
        )

    def loading_table(self, spark: SparkSession, component_count: int) -> DataFrame:
        """Return feature loadings and explained variance ratios for the first `component_count` components."""
        loadings = self.loadings[:, :component_count]
        feature_indices, component_indices = np.indices(loadings.shape).reshape(
            2, loadings.size
        )
        ratios = self.variance_shares()
        return local_table(
            spark,
            "component int, column_name string, loading double, "
            "variance_share double, cumulative_share double",
            component_indices + 1,
            np.array(self.names, dtype=object)[feature_indices],
            loadings.ravel(),
            ratios[component_indices],
            np.cumsum(ratios)[component_indices],
        )


def _normalise_signs(loadings: np.ndarray) -> np.ndarray:
    if not loadings.size:
        return loadings
    magnitudes = np.abs(loadings)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=0) - _TIE_TOLERANCE, axis=0
    )
    return loadings * np.sign(loadings[max_indices, np.arange(loadings.shape[1])]) + 0.0


def fit_components(features: Sequence[str], moments: Moments) -> Components:
    """Fit PCA on the covariance matrix of the features, treating missing values as mean-imputed."""
    # Variances can differ by twelve orders of magnitude, so small components would be lost to rounding.
    # To avoid this, take the rank from the correlation matrix and the components from a square root of
    # the covariance matrix, whose condition number spans only half as many orders of magnitude.
    covariance = moments.covariance()
    stddevs = moments.deviations()
    nonconstant = np.flatnonzero(stddevs > 0)
    scale = stddevs[nonconstant]
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(nonconstant, nonconstant)] / np.outer(scale, scale)
    )
    is_nonzero = eigenvalues > _ZERO_VARIANCE_TOLERANCE
    covariance_root = (
        scale[:, None] * eigenvectors[:, is_nonzero] * np.sqrt(eigenvalues[is_nonzero])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(
        covariance_root, full_matrices=False
    )

    loadings = np.zeros((len(features), len(singular_values)))
    loadings[nonconstant] = singular_vectors
    return Components(
        list(features),
        moments.means(),
        np.square(singular_values),
        _normalise_signs(loadings),
    )


def fit_standardised_components(
    features: Sequence[str], moments: Moments
) -> Components:
    """Fit PCA on features scaled to unit variance, excluding constant features."""
    nonconstant = np.flatnonzero(moments.deviations())
    selected_moments = moments.take(nonconstant)
    return fit_components(
        [features[i] for i in nonconstant],
        selected_moments.in_units(selected_moments.deviations()),
    )


def score_columns(scores: str, component_count: int) -> list[str]:
    """Build SQL to extract `pc1` to `pc<component_count>` from a score array; null if out of bounds."""
    return [f"get({scores}, {i}) AS pc{i + 1}" for i in range(component_count)]
