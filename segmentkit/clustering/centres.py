"""Cluster centroids and nearest-centroid assignment."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.vectors import to_matrix
from segmentkit.operators.reduction import Summary, reduce_vectors
from segmentkit.operators.sizing import collect_small_table
from segmentkit.sources.tables import local_table

_DISTANCE_BLOCK_CELLS = 2**18
"""Number of distances or coordinates processed per block, sized to fit in the CPU cache."""


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (the lowest on ties) and the squared distance to it.

    Distances are computed in the dtype of `points`.
    """
    # Centring on the rounded mean keeps intermediate terms small, and exact for integer inputs.
    centroids = centroids.astype(points.dtype, copy=False)
    origin = np.round(centroids.mean(axis=0))
    offsets = centroids - origin
    weights = -2 * offsets.T
    biases = (offsets * (centroids + origin)).sum(axis=1)
    labels = np.empty(len(points), np.intp)
    squared_distances = np.empty(len(points), points.dtype)
    block_rows = max(_DISTANCE_BLOCK_CELLS // max(centroids.shape), 256)
    for start in range(0, len(points), block_rows):
        row_slice = slice(start, start + block_rows)
        costs = points[row_slice] @ weights
        costs += biases
        labels[row_slice] = costs.argmin(axis=1)
        residuals = centroids[labels[row_slice]]
        residuals -= points[row_slice]
        squared_distances[row_slice] = np.einsum("ij,ij->i", residuals, residuals)
    return labels, squared_distances


def _sum_by_cluster(
    points: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Sum each cluster's vectors as doubles. Equal-sized clusters are summed in one vectorised operation."""
    order = np.argsort(labels, kind="stable")
    offsets = np.cumsum(counts) - counts
    sums = np.zeros((len(counts), points.shape[1]))
    for size in np.unique(counts[counts > 0]):
        cluster_indices = np.flatnonzero(counts == size)
        point_indices = order[offsets[cluster_indices] + np.arange(size)[:, None]]
        sums[cluster_indices] = points[point_indices].sum(axis=0, dtype=np.float64)
    return sums


class ClusterTotals(NamedTuple):
    """Per-cluster point count, vector sum and inertia (sum of squared distances to the centroid)."""

    counts: np.ndarray
    sums: np.ndarray
    inertias: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray, centroids: np.ndarray) -> "ClusterTotals":
        """Compute the cluster totals for one batch of points."""
        labels, squared_distances = find_nearest_centroids(points, centroids)
        counts = np.bincount(labels, minlength=len(centroids))
        inertias = np.bincount(labels, squared_distances, len(centroids)).astype(
            np.float64
        )
        return cls(counts, _sum_by_cluster(points, labels, counts), inertias)

    def moved(
        self, centroids: np.ndarray, prior_counts: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return the updated cluster means, weighting each previous centroid as `prior_counts` extra points.

        A centroid is returned exactly as given if its cluster is empty or has zero inertia.
        """
        weights = np.broadcast_to(prior_counts, self.counts.shape)[:, None]
        means = (weights * centroids + self.sums) / np.maximum(
            weights + self.counts[:, None], 1
        )
        return np.where(self.inertias[:, None] > 0, means, centroids)

    def gain(self, centroids: np.ndarray) -> float:
        """Return the reduction in inertia from updating the centroids to their cluster means."""
        return float(
            self.counts @ np.square(self.moved(centroids) - centroids).sum(axis=1)
        )


def summarise_models(points: np.ndarray, models: Sequence[np.ndarray]) -> Summary:
    """Compute one batch's cluster totals for several models, concatenated so they can be summed across batches."""
    totals_by_model = [ClusterTotals.of(points, centroids) for centroids in models]
    return tuple(np.concatenate(arrays) for arrays in zip(*totals_by_model))


def split_by_model(
    summary: Summary | None, models: Sequence[np.ndarray]
) -> list[ClusterTotals]:
    """Split aggregated `summarise_models` results into per-model totals. None is treated as empty input."""
    summary = summary or summarise_models(models[0][:0], models)
    split_indices = np.cumsum([len(centroids) for centroids in models])[:-1]
    return [
        ClusterTotals(*fields)
        for fields in zip(*(np.split(array, split_indices) for array in summary))
    ]


def compute_cluster_totals(
    df: DataFrame, vector: Column, models: Sequence[np.ndarray]
) -> list[ClusterTotals]:
    """Compute cluster totals over all rows for several models in a single scan, without caching."""
    return split_by_model(
        reduce_vectors(df, vector, lambda points: summarise_models(points, models)),
        models,
    )


@dataclass(frozen=True)
class Centres:
    """Centroids sorted by ascending id, so that ties resolve to the lowest id."""

    ids: np.ndarray
    values: np.ndarray
    """Matrix of shape (n_centroids, n_features)."""

    @classmethod
    def numbered(cls, values: np.ndarray) -> "Centres":
        """Wrap fitted centroids, assigning sequential ids from 0."""
        return cls(np.arange(len(values)), values)

    @classmethod
    def from_table(cls, df: DataFrame, id_column: str, vector: Column) -> "Centres":
        """Load centroids from a DataFrame with one row per centroid."""
        arrow_table = collect_small_table(
            df.select(id_column, vector.alias("centre")), "centres"
        )
        if not arrow_table.num_rows:
            raise ValueError("The table of centres is empty")
        arrow_table = arrow_table.sort_by(id_column)
        ids = arrow_table[id_column].to_numpy().astype(np.int64)
        return cls(ids, to_matrix(arrow_table["centre"].combine_chunks()))

    def nearest(self, vector: Column) -> Column:
        """Return a struct column with the nearest centroid's `centre_id` and the `squared_distance` to it."""
        ids, values = self.ids, self.values

        @F.arrow_udf("centre_id bigint, squared_distance double")
        def nearest_centroid_udf(vectors: pa.Array) -> pa.Array:
            labels, squared_distances = find_nearest_centroids(
                to_matrix(vectors), values
            )
            field_names = ["centre_id", "squared_distance"]
            return pa.StructArray.from_arrays(
                [ids[labels], squared_distances], field_names
            )

        return nearest_centroid_udf(vector)

    def cluster_no(self, vector: Column) -> Column:
        """Return the id of the nearest fitted centroid as an int column named `cluster_no`."""
        return self.nearest(vector)["centre_id"].cast("int").alias("cluster_no")

    def assign(
        self, df: DataFrame, vector: Column, keep_columns: Sequence[str]
    ) -> DataFrame:
        """Assign each row to its nearest centroid, returning `keep_columns`, `centre_id` and `squared_distance`."""
        return df.select(*keep_columns, self.nearest(vector).alias("nearest")).select(
            *keep_columns, "nearest.*"
        )

    def table(
        self, spark: SparkSession, feature_names: Sequence[str], **counts: np.ndarray
    ) -> DataFrame:
        """Return one row per `centre_id` and feature, with the `centre_value` and any per-cluster counts."""
        centroid_indices, feature_indices = np.indices(self.values.shape).reshape(
            2, self.values.size
        )
        schema = "centre_id bigint, column_name string, centre_value double"
        return local_table(
            spark,
            ", ".join([schema, *(f"{name} bigint" for name in counts)]),
            self.ids[centroid_indices],
            np.array(feature_names, dtype=object)[feature_indices],
            self.values.ravel(),
            *(values[centroid_indices] for values in counts.values()),
        )
