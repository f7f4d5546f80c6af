"""Tests for how tasks read the vectors cached for model fitting."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal
from pyspark.sql import functions as F

from segmentkit.clustering.points import Points, _unpack
from segmentkit.functions.vectors import project
from segmentkit.operators.reduction import reduce_batches


def test_batch_size_is_bounded_for_large_partitions(spark, with_setting):
    with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(3000 * cores, numPartitions=cores).selectExpr(
        "id", "array_repeat(id + 0.5D, 50) AS v"
    )
    with Points(df, "id", F.col("v")) as points:
        (max_batch_bytes,) = reduce_batches(
            points._blocks, lambda batch: (batch.nbytes,), max
        )
    assert max_batch_bytes < 2 * 100 * 50 * 8


def test_batch_can_mix_small_integers_and_floats(spark, with_setting):
    with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    df = spark.range(1000).selectExpr(
        "id", "array(if(id % 50 = 0, 300.5D, 1D), -2D) AS v"
    )
    with Points(df, "id", F.col("v")) as points:
        (small_batch_totals,) = points.totals([np.zeros((1, 2))])
        with_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
        (large_batch_totals,) = points.totals([np.zeros((1, 2))])
    assert_array_equal(small_batch_totals.sums, [[20 * 300.5 + 980, -2000]])
    assert_array_equal(large_batch_totals.sums, small_batch_totals.sums)


def test_projection_and_packing_share_one_python_worker(spark):
    df = spark.range(100).selectExpr("id", "array(double(id), 1D) AS v")
    vector = project(
        F.col("v"),
        np.zeros(2),
        np.diag([0.5, 3.0]),
        centred=False,
        single_precision=True,
    )
    with Points(df, "id", vector) as points:
        plan = points._blocks._jdf.queryExecution().executedPlan().toString()
        (totals,) = points.totals([np.zeros((1, 2))])
    assert plan.count("ArrowEvalPython") + plan.count("MapInArrow") == 1
    assert_array_equal(totals.sums, [[2475, 300]])


@pytest.mark.parametrize("binary", [pa.binary(), pa.large_binary()])
def test_unpack_is_zero_copy(binary):
    values = np.arange(12, dtype=np.float32).reshape(4, 3)
    vectors = pa.array([row.tobytes() for row in values], binary)
    batch = pa.record_batch(
        {"draw": np.zeros(4), "vector": vectors, "value_bytes": np.full(4, 4, np.int8)}
    )
    ((_, unpacked),) = _unpack(batch[1:3])
    assert_array_equal(unpacked, values[1:3])
    assert np.shares_memory(unpacked, np.frombuffer(vectors.buffers()[2], np.uint8))
