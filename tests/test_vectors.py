"""Tests for task memory usage when processing batches of vectors."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from segmentkit.functions.vectors import project, to_matrix, to_vectors
from segmentkit.operators.moments import vector_moments
from segmentkit.operators.reduction import reduce_vectors

ROWS, WIDTH = 30_000, 100


@pytest.fixture
def values():
    matrix = np.arange(ROWS)[:, None] * np.arange(1, WIDTH + 1) % 101
    return np.where(matrix == 7, np.nan, matrix)


def test_large_batch_is_aggregated_in_small_blocks_without_dropping_rows(
    spark, with_setting, values
):
    with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS))
    df = spark.range(ROWS, numPartitions=1)
    vector_expr = (
        f"transform(sequence(1, {WIDTH}), n -> double(nullif(id * n % 101, 7)))"
    )
    (max_block_bytes,) = reduce_vectors(
        df, F.expr(vector_expr), lambda block: (block.nbytes,), max
    )
    assert max_block_bytes < values.nbytes / 5

    moments = vector_moments(df, vector_expr, WIDTH)
    means = np.nanmean(values, axis=0)
    assert moments.rows == ROWS
    assert_allclose(moments.means(), means, rtol=1e-12)
    assert_allclose(
        moments.covariance(),
        np.cov(np.where(np.isnan(values), means, values).T),
        atol=1e-9,
    )


def test_projection_does_not_copy_entire_batch(monkeypatch, values):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    means = np.nanmean(values, axis=0)
    weights = np.random.default_rng(0).normal(size=(WIDTH, 2))
    vectors = to_vectors(values)
    tracemalloc.start()
    scores = project(vectors, means, weights, centred=True)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < values.nbytes / 2
    assert_allclose(
        to_matrix(scores), np.nan_to_num(values - means) @ weights, atol=1e-9
    )
