"""Pairwise correlations of numeric columns and cross-tabulations of flag columns.

Both are computed with matrix products inside Spark tasks, which avoids exploding rows per column pair.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.functions.codes import UNKNOWN, YES, flag_vector
from segmentkit.operators.moments import Moments
from segmentkit.operators.reduction import Summary, reduce_vectors
from segmentkit.sources.tables import local_table

# Numeric encoding of each flag state.
_FLAG_STATES = {YES: 1.0, UNKNOWN: 0.0, "missing": 0.5}


def correlation_table(
    spark: SparkSession,
    columns: Sequence[str],
    moments: Moments,
    pair_mask: np.ndarray | None = None,
) -> DataFrame:
    """Return correlations as rows of `column_a`, `column_b`, `pair_count` and `r`.

    `r` is null if either column is constant. `pair_mask` selects the pairs to include (all by default).
    """
    if pair_mask is None:
        pair_mask = np.ones_like(moments.pair_counts, dtype=bool)
    indices_a, indices_b = np.nonzero(pair_mask)
    labels = np.array(columns, dtype=object)
    return local_table(
        spark,
        "column_a string, column_b string, pair_count bigint, r double",
        labels[indices_a],
        labels[indices_b],
        moments.pair_counts[pair_mask].astype(np.int64),
        moments.correlation()[pair_mask],
    )


def upper_triangle_mask(column_count: int) -> np.ndarray:
    """Return a mask that selects each pair of distinct columns once, with the lower index first."""
    return np.triu(np.ones((column_count, column_count), dtype=bool), k=1)


def _count_state_pairs(flags: np.ndarray) -> Summary:
    one_hot = np.hstack(
        [flags == value for value in _FLAG_STATES.values()], dtype=np.float64
    )
    return ((one_hot.T @ one_hot).astype(np.int64),)


def flag_crosstabs(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Count households by observed combination of Y, U and missing, for each pair of flags."""
    shape = (len(_FLAG_STATES), len(flags)) * 2
    summary = reduce_vectors(df, F.expr(flag_vector(flags)), _count_state_pairs)
    counts = summary[0].reshape(shape) if summary else np.zeros(shape, dtype=np.int64)

    observed_mask = (counts > 0) & upper_triangle_mask(len(flags))[None, :, None, :]
    state_a, flag_a, state_b, flag_b = np.nonzero(observed_mask)
    names = np.array(flags, dtype=object)
    states = np.array(list(_FLAG_STATES), dtype=object)
    return local_table(
        df.sparkSession,
        "flag_a string, flag_b string, state_a string, state_b string, household_count bigint",
        names[flag_a],
        names[flag_b],
        states[state_a],
        states[state_b],
        counts[observed_mask],
    )
