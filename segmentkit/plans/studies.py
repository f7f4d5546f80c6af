"""Correlation, PCA and clustering studies of a single catalogue topic in a CSV extract."""

from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from segmentkit import layout
from segmentkit.clustering.centres import Centres
from segmentkit.clustering.kmeans import (
    BATCH_ROWS,
    fit_kmeans,
    fit_minibatch_kmeans,
    fit_kmeans_centroids,
)
from segmentkit.clustering.points import Points
from segmentkit.functions.codes import flag_value, impute_score
from segmentkit.functions.numbers import to_finite_double
from segmentkit.functions.sql import SqlTransform, array_of, quoted
from segmentkit.layout import KEY
from segmentkit.operators.components import Components, fit_components, score_columns
from segmentkit.operators.correlation import correlation_table
from segmentkit.operators.density import scatter_density, value_pair_counts
from segmentkit.operators.moments import vector_moments
from segmentkit.operators.topics import match_topics
from segmentkit.plans.components import (
    LIFESTYLE_COMPONENTS,
    PLOT_BINS,
    SHOWN_COMPONENTS,
)
from segmentkit.plans.extracts import read_extract
from segmentkit.plans.inputs import CATALOGUE, EXTRACT
from segmentkit.plans.lifestyle_clusters import CLUSTER_COUNT, ELBOW_KS
from segmentkit.sources.catalogue import read_catalogue
from segmentkit.sources.extract import Extract, RawRecords
from segmentkit.sources.store import Store
from segmentkit.sources.tables import local_rows, column_names_table, table_path
from segmentkit.sources.workspace import checkpoint, new_scratch_path

SHOWN_FLAG_COMPONENTS = 20

_CLUSTER_SCHEMA = (
    "method string, k int, cluster_no int, centre array<double>, pc1 double, pc2 double, "
    "record_count bigint, inertia double"
)


class TopicFields(NamedTuple):
    """An extract's fields for one catalogue topic, grouped by inferred type."""

    records: RawRecords
    """Materialised raw text of the fields."""
    scores: list[str]
    """Fields containing only numeric values."""
    flags: list[str]
    """Fields containing non-numeric text."""
    stray_counts: dict[str, int]
    """Number of unexpected codes (other than Y and U) for each flag field that has any."""
    absent: list[str]
    """Fields listed in the catalogue but missing from the extract."""


def find_topic_fields(
    extract: Extract, catalogue: DataFrame, topic: str
) -> TopicFields:
    """Look up a topic's fields in the catalogue and infer their types from all records."""
    topics = match_topics(catalogue, extract.columns)
    records = extract.records.stored(topics.columns.get(topic, []))
    field_stats = sorted(records.inspect().collect(), key=lambda field: field.column_no)
    invalid_counts = {
        field.column_name: field.record_count
        - field.null_count
        - field.yes_count
        - field.unknown_count
        for field in field_stats
        if field.inferred_type == "string"
    }
    return TopicFields(
        records=records,
        scores=[
            field.column_name
            for field in field_stats
            if field.column_name not in invalid_counts
        ],
        flags=list(invalid_counts),
        stray_counts={name: count for name, count in invalid_counts.items() if count},
        absent=topics.absent.get(topic, []),
    )


def _score_rule(midpoint: int) -> SqlTransform:
    return lambda expr: impute_score(to_finite_double(expr, StringType()), midpoint)


def _run_pca_study(
    records: DataFrame,
    vector: str,
    feature_cols: list[str],
    absent: list[str],
    num_components: int,
) -> tuple[Components, dict[str, DataFrame]]:
    """Fit PCA for a topic in a single pass and return it with the output tables common to all studies."""
    spark = records.sparkSession
    moments = vector_moments(records, vector, len(feature_cols))
    components = fit_components(feature_cols, moments)
    return components, {
        "absent_columns": column_names_table(spark, absent),
        "correlations": correlation_table(spark, feature_cols, moments),
        "variance_shares": components.variance_table(spark),
        "loadings": components.loading_table(spark, num_components),
    }


def _lifestyle_vectors(
    spark: SparkSession, extract: str, catalogue: str
) -> tuple[TopicFields, DataFrame]:
    fields = find_topic_fields(
        read_extract(spark, extract), read_catalogue(spark, catalogue), "lifestyle"
    )
    scores_expr = fields.records.fields(
        fields.scores, _score_rule(layout.LIFESTYLE_MIDPOINT)
    )
    return fields, checkpoint(
        fields.records.rows.selectExpr("line_id", KEY, f"{scores_expr} AS vector")
    )


def study_lifestyle_scores(
    spark: SparkSession, extract: str, catalogue: str, output: str
) -> DataFrame:
    """Run PCA and k-means (k=6) on an extract's modelled lifestyle scores.

    Writes `absent_columns`, `correlations`, `variance_shares` and `loadings`; `records`, with ten
    component scores and a cluster label per record; and `centres`, projected onto the same components.
    """
    fields, features_df = _lifestyle_vectors(spark, extract, catalogue)
    components, tables = _run_pca_study(
        features_df, "vector", fields.scores, fields.absent, SHOWN_COMPONENTS
    )

    vector = F.col("vector")
    centres = fit_kmeans_centroids(features_df, "line_id", vector, CLUSTER_COUNT)
    projection = components.centred_scores(vector, LIFESTYLE_COMPONENTS).alias("placed")
    pc_exprs = score_columns("placed", LIFESTYLE_COMPONENTS)
    labelled_df = features_df.select(
        "line_id", KEY, projection, centres.cluster_no(vector)
    )
    tables["records"] = labelled_df.selectExpr("line_id", KEY, *pc_exprs, "cluster_no")
    projected_centres = enumerate(
        components.place(centres.values, LIFESTYLE_COMPONENTS)
    )
    tables["centres"] = local_rows(
        spark, "cluster_no int, placed array<double>", projected_centres
    ).selectExpr("cluster_no", *pc_exprs)
    return Store(spark, output).write_all(tables)["records"]


def lifestyle_score_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first two lifestyle component scores and the cluster label for each extract record."""
    extract = table_path(data_dir, EXTRACT)
    catalogue = table_path(data_dir, CATALOGUE)
    records_df = study_lifestyle_scores(
        spark, extract, catalogue, new_scratch_path(spark, "score-study")
    )
    return records_df.select("line_id", KEY, "pc1", "pc2", "cluster_no")


def compare_cluster_methods(
    spark: SparkSession,
    extract: str,
    catalogue: str,
    output: str,
    cluster_count: int = CLUSTER_COUNT,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Compare full and mini-batch k-means on an extract's lifestyle scores, for k from 1 to 19.

    Writes `clusters`, with each model's centres, sizes and inertias; `elbow`, the total inertia per model;
    and `absent_columns`. For k = `cluster_count` it also writes each method's labelled `records`,
    their `density` on a grid of the first two components, and the `centres` to overlay on that grid.
    """
    store = Store(spark, output)
    ks = sorted({*ELBOW_KS, cluster_count})
    fields, features_df = _lifestyle_vectors(spark, extract, catalogue)
    components = fit_components(
        fields.scores, vector_moments(features_df, "vector", len(fields.scores))
    )
    vector = F.col("vector")
    with Points(features_df, "line_id", vector) as points:
        sweeps = {
            "full": fit_kmeans(points, ks),
            "minibatch": fit_minibatch_kmeans(points, ks, batch_rows),
        }
        models = {
            (method, k): centres
            for method, sweep in sweeps.items()
            for k, centres in zip(ks, sweep)
        }
        model_totals = points.totals(list(models.values()))
    rows = [
        (*model_key, cluster_no, *cluster_stats)
        for (model_key, centres), totals in zip(models.items(), model_totals)
        for cluster_no, cluster_stats in enumerate(
            zip(
                centres, *components.place(centres, 2).T, totals.counts, totals.inertias
            )
        )
    ]
    clusters_df = local_rows(spark, _CLUSTER_SCHEMA, rows)

    labels = [
        Centres.numbered(models[method, cluster_count]).cluster_no(vector).alias(method)
        for method in sweeps
    ]
    projected_df = features_df.select(
        "line_id", KEY, components.centred_scores(vector, 2).alias("placed"), *labels
    )
    projected_df = projected_df.selectExpr(
        "line_id", KEY, *score_columns("placed", 2), *map(quoted, sweeps)
    )
    tables = store.write_all(
        {
            "clusters": clusters_df,
            "elbow": clusters_df.groupBy("method", "k").agg(
                F.sum("inertia").alias("inertia")
            ),
            "centres": clusters_df.filter(F.col("k") == cluster_count).select(
                "method", "cluster_no", "pc1", "pc2"
            ),
            "records": projected_df.unpivot(
                ["line_id", KEY, "pc1", "pc2"], list(sweeps), "method", "cluster_no"
            ),
            "absent_columns": column_names_table(spark, fields.absent),
        }
    )
    store.write(
        "density",
        scatter_density(
            tables["records"], "pc1", "pc2", PLOT_BINS, ["method", "cluster_no"]
        ),
    )
    return tables["clusters"]


def extract_cluster_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full and mini-batch k-means clusters of the extract's lifestyle scores, for k from 1 to 19."""
    extract = table_path(data_dir, EXTRACT)
    catalogue = table_path(data_dir, CATALOGUE)
    return compare_cluster_methods(
        spark, extract, catalogue, new_scratch_path(spark, "cluster-study")
    )


def study_lifestyle_flags(
    spark: SparkSession, extract: str, catalogue: str, output: str
) -> DataFrame:
    """Run PCA on an extract's self-reported interest flags.

    Writes `absent_columns`, `stray_codes`, `correlations`, `variance_shares` and `loadings`.
    """
    fields = find_topic_fields(
        read_extract(spark, extract), read_catalogue(spark, catalogue), "lifestyle"
    )
    flags_expr = fields.records.fields(fields.flags, flag_value)
    _, tables = _run_pca_study(
        fields.records.rows,
        flags_expr,
        fields.flags,
        fields.absent,
        SHOWN_FLAG_COMPONENTS,
    )
    invalid_counts_df = local_rows(
        spark, "column_name string, stray_count bigint", fields.stray_counts.items()
    )
    return Store(spark, output).write_all({**tables, "stray_codes": invalid_counts_df})[
        "loadings"
    ]


def lifestyle_flag_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the extract's interest flags on their first 20 principal components."""
    extract = table_path(data_dir, EXTRACT)
    catalogue = table_path(data_dir, CATALOGUE)
    return study_lifestyle_flags(
        spark, extract, catalogue, new_scratch_path(spark, "flag-study")
    )


def study_media_scores(
    spark: SparkSession, extract: str, catalogue: str, output: str
) -> DataFrame:
    """Run PCA on an extract's media scores.

    Writes `absent_columns`, `correlations`, `variance_shares` and `loadings`.
    """
    fields = find_topic_fields(
        read_extract(spark, extract), read_catalogue(spark, catalogue), "media"
    )
    scores_expr = fields.records.fields(
        fields.scores, _score_rule(layout.MEDIA_MIDPOINT)
    )
    _, tables = _run_pca_study(
        fields.records.rows, scores_expr, fields.scores, fields.absent, SHOWN_COMPONENTS
    )
    return Store(spark, output).write_all(tables)["loadings"]


def media_score_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PCA loadings of the extract's media scores."""
    extract = table_path(data_dir, EXTRACT)
    catalogue = table_path(data_dir, CATALOGUE)
    return study_media_scores(
        spark, extract, catalogue, new_scratch_path(spark, "media-study")
    )


def compare_modelled_with_reported(
    spark: SparkSession, extract: str, output: str
) -> DataFrame:
    """Compare the modelled photography score with households' self-reported interests and purchases.

    Writes `interests`, the photography and video-game columns for each record;
    `value_pairs`, cross-tabulated counts for every pair of photography columns; and `correlations`.
    """
    store = Store(spark, output)
    records = read_extract(spark, extract).records
    score_transform = _score_rule(layout.LIFESTYLE_MIDPOINT)
    photography_transforms = {
        layout.PHOTOGRAPHY_SCORE: score_transform,
        **dict.fromkeys(layout.PHOTOGRAPHY_FLAGS, flag_value),
        layout.PHOTOGRAPHY_BUYER: lambda expr: to_finite_double(expr, StringType()),
    }
    video_game_transforms = {
        layout.VIDEO_GAME_SCORE: score_transform,
        layout.VIDEO_GAME_FLAG: lambda expr: f"nullif({expr}, '')",
    }
    transforms = photography_transforms | video_game_transforms
    select_exprs = [
        f"{transform(records.field(name))} AS {name}"
        for name, transform in transforms.items()
    ]
    interests_df = store.write(
        "interests", records.rows.selectExpr("line_id", KEY, *select_exprs)
    )

    photography_cols = list(photography_transforms)
    moments = vector_moments(
        interests_df, array_of(photography_cols), len(photography_cols)
    )
    tables = {
        "value_pairs": value_pair_counts(
            interests_df, list(combinations(photography_cols, 2))
        ),
        "correlations": correlation_table(spark, photography_cols, moments),
    }
    return store.write_all(tables)["correlations"]


def modelled_vs_reported_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlations of the extract's four photography columns, using pairwise-complete records."""
    output = new_scratch_path(spark, "interest-study")
    return compare_modelled_with_reported(spark, table_path(data_dir, EXTRACT), output)
