"""Aggregations whose state is a few NumPy arrays, such as a covariance matrix or cluster sums.

Each task reduces its Arrow batches to one summary. Summaries are merged by a tree reduction with
bounded fan-in, so only a few are collected to the driver, regardless of the input partition count.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from segmentkit.functions.vectors import iter_matrix_blocks

Summary = tuple[np.ndarray, ...]
Merge = Callable[[Summary, Summary], Summary]

FAN_IN = 64
"""The approximate number of summaries merged per task, and the maximum collected to the driver."""

_SUMMARY_SCHEMA = StructType([StructField("summary", BinaryType())])


def add(first: Summary, second: Summary) -> Summary:
    """Merge summaries of counts and sums by element-wise addition."""
    return tuple(a + b for a, b in zip(first, second, strict=True))


def _merge_summaries(
    summaries: Iterable[Summary], merge: Merge
) -> Iterator[pa.RecordBatch]:
    acc = None
    for summary in summaries:
        acc = summary if acc is None else merge(acc, summary)
    if acc is not None:
        yield pa.record_batch({"summary": [pickle.dumps(tuple(acc))]})


def reduce_batches(
    df: DataFrame, summarise: Callable[[pa.RecordBatch], Summary], merge: Merge = add
) -> Summary | None:
    """Summarise each Arrow batch and merge the results. Return None if there are no rows.

    Summary size must be independent of the row count, and `merge` must be order-independent.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _merge_summaries(
            (summarise(batch) for batch in batches if batch.num_rows), merge
        )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pickled = (value.as_buffer() for batch in batches for value in batch.column(0))
        return _merge_summaries(map(pickle.loads, pickled), merge)

    summaries = df.mapInArrow(summarise_partition, _SUMMARY_SCHEMA)
    num_partitions = summaries.rdd.getNumPartitions()
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        summaries = summaries.repartition(num_partitions).mapInArrow(
            merge_partition, _SUMMARY_SCHEMA
        )
    collected = [pickle.loads(row.summary) for row in summaries.collect()]
    return reduce(merge, collected) if collected else None


def reduce_vectors(
    df: DataFrame,
    vector: Column,
    summarise: Callable[[np.ndarray], Summary],
    merge: Merge = add,
) -> Summary | None:
    """Run `reduce_batches` on an array column, splitting each batch into small matrices of doubles."""

    def summarise_blocks(batch: pa.RecordBatch) -> Summary:
        return reduce(
            merge,
            (summarise(values) for _, values in iter_matrix_blocks(batch["vector"])),
        )

    return reduce_batches(df.select(vector.alias("vector")), summarise_blocks, merge)
