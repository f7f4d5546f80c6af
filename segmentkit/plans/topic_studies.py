"""Correlation, PCA and clustering studies of any catalogue topic in the household table."""

from collections.abc import Mapping, Sequence
from types import MappingProxyType

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructType

from segmentkit import layout
from segmentkit.clustering.kmeans import fit_kmeans_centroids
from segmentkit.functions.codes import impute_score
from segmentkit.layout import KEY
from segmentkit.operators.columns import columns_of_type
from segmentkit.operators.components import fit_components, score_columns
from segmentkit.operators.correlation import correlation_table
from segmentkit.operators.features import number_vector, scaled_vector
from segmentkit.operators.merging import union_with_source_label
from segmentkit.operators.moments import vector_moments
from segmentkit.operators.topics import match_topics
from segmentkit.plans.components import SHOWN_COMPONENTS
from segmentkit.plans.inputs import CATALOGUE, HOUSEHOLDS
from segmentkit.plans.lifestyle_clusters import CLUSTER_COUNT
from segmentkit.session import map_concurrently
from segmentkit.sources.catalogue import read_catalogue
from segmentkit.sources.store import Store
from segmentkit.sources.tables import (
    empty_table,
    local_rows,
    local_table,
    scan_parquet,
    table_path,
)
from segmentkit.sources.workspace import new_scratch_path

SCORE_MIDPOINTS = MappingProxyType(
    {"lifestyle": layout.LIFESTYLE_MIDPOINT, "media": layout.MEDIA_MIDPOINT}
)

_PROJECTION_SCHEMA = (
    f"topic string, {KEY} bigint, pc1 double, pc2 double, cluster_no int"
)


def _feature_vector_expr(
    df: DataFrame, feature_cols: Sequence[str], midpoint: int | None
) -> str:
    vector = number_vector(df, feature_cols)
    return (
        vector
        if midpoint is None
        else f"transform({vector}, x -> {impute_score('x', midpoint)})"
    )


def _study_topic(
    df: DataFrame, topic_cols: Sequence[str], midpoint: int | None, cluster_count: int
) -> dict[str, DataFrame]:
    """Build one topic's output tables, or return an empty dict if it has fewer than two non-constant columns."""
    spark = df.sparkSession
    all_moments = vector_moments(
        df, _feature_vector_expr(df, topic_cols, midpoint), len(topic_cols)
    )
    nonconstant_indices = np.flatnonzero(all_moments.deviations())
    if len(nonconstant_indices) < 2:
        return {}
    feature_cols = [topic_cols[i] for i in nonconstant_indices]
    moments = all_moments.take(nonconstant_indices)
    if midpoint is None:
        vector = scaled_vector(df, feature_cols, moments)
        moments = moments.in_units(moments.deviations())
    else:
        vector = F.expr(_feature_vector_expr(df, feature_cols, midpoint))

    components = fit_components(feature_cols, moments)
    centres = fit_kmeans_centroids(df, KEY, vector, cluster_count)
    projected_df = df.select(
        KEY,
        components.centred_scores(vector, 2).alias("pcs"),
        centres.cluster_no(vector),
    )
    projected_centres = components.place(centres.values, 2)
    return {
        "households": projected_df.selectExpr(
            KEY, *score_columns("pcs", 2), "cluster_no"
        ),
        "centres": local_table(
            spark,
            "cluster_no int, pc1 double, pc2 double",
            centres.ids,
            *projected_centres.T,
        ),
        "correlations": correlation_table(spark, feature_cols, moments),
        "variance_shares": components.variance_table(spark),
        "loadings": components.loading_table(spark, SHOWN_COMPONENTS),
    }


def study_topics(
    spark: SparkSession,
    households: str,
    catalogue: str,
    output: str,
    topics: Sequence[str] = (),
    midpoints: Mapping[str, int] = SCORE_MIDPOINTS,
    cluster_count: int = CLUSTER_COUNT,
) -> DataFrame:
    """Run PCA and k-means on the numeric columns of the given topics (all topics by default).

    A topic with a midpoint holds scores on a common scale, and zeros and missing values are imputed with
    that midpoint. Other topics are mean-imputed and scaled. Writes these tables, each with a `topic` column:
    `households`, with two component scores and a cluster label; `centres`, projected onto the same
    components; `correlations`, `variance_shares` and `loadings`; `absent_columns`; and `skipped_topics`,
    those with fewer than two non-constant columns.
    """
    households_df = scan_parquet(spark, households, [KEY])
    matches = match_topics(read_catalogue(spark, catalogue), households_df.columns)
    selected = sorted(
        {topic.lower() for topic in topics} or {*matches.columns, *matches.absent}
    )
    numeric_cols = set(columns_of_type(households_df, IntegerType, DoubleType))

    def run_study(topic: str) -> dict[str, DataFrame]:
        cols = [name for name in matches.columns.get(topic, []) if name in numeric_cols]
        return (
            _study_topic(households_df, cols, midpoints.get(topic), cluster_count)
            if len(cols) > 1
            else {}
        )

    results = {
        topic: result
        for topic, result in zip(selected, map_concurrently(spark, run_study, selected))
        if result
    }
    missing_cols = [
        (topic, name) for topic in selected for name in matches.absent.get(topic, [])
    ]
    tables = {
        "households": empty_table(spark, StructType.fromDDL(_PROJECTION_SCHEMA)),
        "absent_columns": local_rows(
            spark, "topic string, column_name string", missing_cols
        ),
        "skipped_topics": local_table(
            spark, "topic string", [topic for topic in selected if topic not in results]
        ),
    }
    for name in next(iter(results.values()), {}):
        tables[name] = union_with_source_label(
            {topic: result[name] for topic, result in results.items()}, "topic"
        )
    return Store(spark, output).write_all(tables)["households"]


def catalogue_topic_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's first two component scores and cluster label for every catalogue topic."""
    households = table_path(data_dir, HOUSEHOLDS)
    catalogue = table_path(data_dir, CATALOGUE)
    return study_topics(
        spark, households, catalogue, new_scratch_path(spark, "topic-study")
    )
