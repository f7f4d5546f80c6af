"""Correlations between household attributes, including modelled versus self-reported interests."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from segmentkit import layout
from segmentkit.functions.codes import flag_value, impute_score
from segmentkit.operators import correlation
from segmentkit.operators.density import value_pair_counts
from segmentkit.operators.features import number_vector
from segmentkit.operators.merging import union_with_source_label
from segmentkit.operators.moments import vector_moments
from segmentkit.operators.ordering import top_n_by_magnitude
from segmentkit.plans.inputs import (
    FLAG_VECTOR,
    LIFESTYLE_VECTOR,
    column_group_moments,
    numeric_columns,
    read_households,
)

MATCHES_PER_SCORE = 3


def topic_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlation matrices for the lifestyle scores, interest flags and media scores."""
    groups = column_group_moments(read_households(spark, data_dir))
    tables = {
        name: correlation.correlation_table(spark, *group)
        for name, group in groups.items()
    }
    return union_with_source_label(tables, "column_group").drop("pair_count")


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each pair of raw numeric columns, using pairwise-complete observations."""
    households = read_households(spark, data_dir)
    columns = numeric_columns(households)
    moments = vector_moments(
        households, number_vector(households, columns), len(columns)
    )
    return correlation.correlation_table(
        spark, columns, moments, correlation.upper_triangle_mask(len(columns))
    )


def best_reported_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three self-reported interests most strongly correlated with each lifestyle score.

    A lower modelled score means a higher likelihood, so a negative `r` indicates agreement.
    """
    columns = [*layout.LIFESTYLE_SCORES, *layout.LIFESTYLE_FLAGS]
    vector = f"concat({LIFESTYLE_VECTOR}, {FLAG_VECTOR})"
    moments = vector_moments(read_households(spark, data_dir), vector, len(columns))
    is_score = np.isin(columns, layout.LIFESTYLE_SCORES)
    pairs = correlation.correlation_table(
        spark, columns, moments, np.outer(is_score, ~is_score)
    )
    pairs = pairs.withColumnsRenamed(
        {"column_a": "score_column", "column_b": "flag_column"}
    )
    return top_n_by_magnitude(
        pairs, "score_column", "r", "flag_column", MATCHES_PER_SCORE
    )


def score_flag_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households by modelled photography score and each reported photography attribute."""
    score_expr = impute_score(layout.PHOTOGRAPHY_SCORE, layout.LIFESTYLE_MIDPOINT)
    photography_df = read_households(spark, data_dir).selectExpr(
        f"{score_expr} AS score",
        *[f"{flag_value(name)} AS {name}" for name in layout.PHOTOGRAPHY_FLAGS],
        layout.PHOTOGRAPHY_BUYER,
    )
    counts = value_pair_counts(
        photography_df, [("score", name) for name in photography_df.columns[1:]]
    )
    return counts.selectExpr(
        "column_b AS attribute",
        "int(value_a) AS score",
        "value_b AS attribute_value",
        "row_count AS household_count",
    )


def flag_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each pair of self-reported interest flags."""
    return correlation.flag_crosstabs(
        read_households(spark, data_dir), layout.LIFESTYLE_FLAGS
    )
