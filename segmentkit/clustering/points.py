"""Cached feature vectors for iterative fitting."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.clustering.centres import (
    ClusterTotals,
    find_nearest_centroids,
    split_by_model,
    summarise_models,
)
from segmentkit.functions.draws import DEFAULT_SEED, seeded_uniform
from segmentkit.functions.vectors import to_matrix
from segmentkit.operators.reduction import Merge, Summary, add, reduce_batches
from segmentkit.operators.sizing import repartition_if_small

_VALUE_TYPES = {1: np.int8, 4: np.float32, 8: np.float64}


def _downcast_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a matrix losslessly, preserving float32 and downcasting small integers to int8."""
    if vectors.type.value_type == pa.float32():
        return to_matrix(vectors, np.float32)
    values = to_matrix(vectors)
    int8_values = values.clip(-128, 127).astype(np.int8)
    return int8_values if np.array_equal(int8_values, values) else values


def _pack_vector(vector: Column) -> Column:
    """Serialise a vector to a struct of its bytes and element size. An upstream UDF shares the Python worker."""

    @F.arrow_udf("vector binary, value_bytes tinyint")
    def pack_udf(vectors: pa.Array) -> pa.Array:
        values = _downcast_vectors(vectors)
        n_rows = len(vectors)
        offsets = np.arange(n_rows + 1, dtype=np.int32) * (
            values.shape[1] * values.itemsize
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.ravel())]
        fields = [
            pa.Array.from_buffers(pa.binary(), n_rows, buffers),
            np.full(n_rows, values.itemsize, np.int8),
        ]
        return pa.StructArray.from_arrays(fields, ["vector", "value_bytes"])

    return pack_udf(vector)


def _unpack(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (draws, vectors) for each run of rows with the same dtype, read directly from the Arrow buffers."""
    draws = batch["draw"].to_numpy()
    item_sizes = batch["value_bytes"].to_numpy()
    vectors = batch["vector"]
    _, offsets, data = vectors.buffers()
    offset_type = np.int64 if vectors.type == pa.large_binary() else np.int32
    offsets = np.frombuffer(offsets, offset_type, vectors.offset + len(vectors) + 1)[
        vectors.offset :
    ]
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(item_sizes)) + 1, len(item_sizes)]
    ):
        values = np.frombuffer(
            memoryview(data)[offsets[start] : offsets[end]],
            _VALUE_TYPES[item_sizes[start]],
        )
        if values.dtype == np.int8:
            values = values.astype(np.float64)
        yield draws[start:end], values.reshape(
            end - start, len(values) // (end - start)
        )


def _rehash_draws(draws: np.ndarray, turn: int) -> np.ndarray:
    """Derive new uniform draws in (0, 1) for iteration `turn` using the SplitMix64 mixing function."""
    hashes = draws.view(np.uint64) + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        hashes = (hashes ^ hashes >> np.uint64(shift)) * np.uint64(multiplier)
    return ((hashes >> np.uint64(12)) + 0.5) / 2**52


class Points:
    """A DataFrame's vectors, cached on the executors in memory or on disk.

    Use as a context manager. Vectors are cached as bytes, so each pass can read them directly as NumPy
    matrices, one Arrow batch at a time regardless of partition size.

    Each vector has a random draw derived from its key, so initialisation and mini-batch sampling don't
    depend on partitioning. The cache retains its lineage, so Spark can recompute it after executor loss.
    """

    def __init__(
        self, df: DataFrame, key: str, vector: Column, seed: int = DEFAULT_SEED
    ):
        self.seed = seed
        self.count = df.count()
        packed_df = df.select(
            seeded_uniform(key, "clustering", seed).alias("draw"),
            _pack_vector(vector).alias("packed"),
        )
        self._blocks = repartition_if_small(
            packed_df.select("draw", "packed.*")
        ).persist()

    def __enter__(self) -> "Points":
        return self

    def __exit__(self, *_: object) -> None:
        self._blocks.unpersist()

    def _reduce(
        self, summarise: Callable[[np.ndarray, np.ndarray], Summary], merge: Merge
    ) -> Summary | None:
        return reduce_batches(
            self._blocks,
            lambda batch: reduce(
                merge, (summarise(*block) for block in _unpack(batch))
            ),
            merge,
        )

    def totals(self, models: Sequence[np.ndarray]) -> list[ClusterTotals]:
        """Compute cluster totals over all points for several models in a single pass."""
        return split_by_model(
            self._reduce(lambda _, vectors: summarise_models(vectors, models), add),
            models,
        )

    def batch_totals(
        self, models: Sequence[np.ndarray], batch_rows: int, turn: int
    ) -> list[ClusterTotals]:
        """Compute `totals` on about `batch_rows` points, resampled from all points for each iteration `turn`."""
        sample_fraction = batch_rows / self.count

        def summarise(draws: np.ndarray, vectors: np.ndarray) -> Summary:
            return summarise_models(
                vectors[_rehash_draws(draws, turn) < sample_fraction], models
            )

        return split_by_model(self._reduce(summarise, add), models)

    def draw_far_from(
        self, centroids: np.ndarray | None, sample_size: int, turn: int
    ) -> np.ndarray:
        """Sample up to `sample_size` points not in `centroids`, weighted by squared distance to the nearest one.

        Uses weighted reservoir sampling: each point gets an exponential key with its weight as the rate, and the
        smallest keys are selected. This avoids an extra pass to normalise the weights into probabilities.
        """

        def take_smallest(sort_keys: np.ndarray, vectors: np.ndarray) -> Summary:
            order = np.argsort(sort_keys)[:sample_size]
            return sort_keys[order], vectors[order]

        def sample_block(draws: np.ndarray, vectors: np.ndarray) -> Summary:
            weights = (
                np.ones(len(draws))
                if centroids is None
                else find_nearest_centroids(vectors, centroids)[1]
            )
            is_new = weights > 0
            return take_smallest(
                -np.log(_rehash_draws(draws[is_new], ~turn)) / weights[is_new],
                vectors[is_new],
            )

        _, vectors = self._reduce(
            sample_block, lambda a, b: take_smallest(*map(np.concatenate, zip(a, b)))
        )
        return vectors.astype(np.float64)
