"""Principal component analysis (PCA) of the household table: scree curves, loadings and scores."""

from pyspark.sql import Column, DataFrame, SparkSession

from segmentkit import layout
from segmentkit.clustering.kmeans import fit_kmeans_centroids
from segmentkit.layout import KEY
from segmentkit.operators.components import (
    Components,
    fit_components,
    fit_standardised_components,
    score_columns,
)
from segmentkit.operators.density import scatter_density
from segmentkit.operators.features import feature_moments
from segmentkit.operators.merging import union_with_source_label
from segmentkit.operators.moments import vector_moments
from segmentkit.operators.ordering import top_n_by_magnitude
from segmentkit.plans.inputs import (
    CENTRES,
    DICTIONARY,
    LIFESTYLE_VECTOR,
    column_group_moments,
    lifestyle_vector,
    read_centres,
    read_households,
)
from segmentkit.plans.lifestyle_clusters import CLUSTER_COUNT
from segmentkit.sources.tables import read_table, table_path
from segmentkit.sources.workspace import checkpoint

LIFESTYLE_COMPONENTS = 10
SHOWN_COMPONENTS = 30
TOP_LOADINGS = 10
PLOT_BINS = 50


def lifestyle_components(households: DataFrame) -> Components:
    """Fit PCA on the lifestyle scores. They share one scale, so they aren't standardised."""
    columns = layout.LIFESTYLE_SCORES
    return fit_components(
        columns, vector_moments(households, LIFESTYLE_VECTOR, len(columns))
    )


def _compute_loadings(
    spark: SparkSession, data_dir: str, component_count: int
) -> DataFrame:
    loadings = lifestyle_components(read_households(spark, data_dir)).loading_table(
        spark, component_count
    )
    return loadings.select("component", "column_name", "loading")


def _project_records(df: DataFrame, key: str, components: Components) -> DataFrame:
    scores = components.centred_scores(lifestyle_vector(), LIFESTYLE_COMPONENTS)
    projected_df = df.select(key, scores.alias("scores"))
    return projected_df.selectExpr(key, *score_columns("scores", LIFESTYLE_COMPONENTS))


def topic_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column group's scree curve and the fewest components that explain 80% of its variance."""
    groups = column_group_moments(read_households(spark, data_dir))
    curves = {
        name: fit_components(*group).variance_table(spark)
        for name, group in groups.items()
    }
    return union_with_source_label(curves, "column_group")


def topic_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's loadings on the first 30 components of its group, using all households."""
    groups = column_group_moments(read_households(spark, data_dir))
    tables = {
        name: fit_components(*group).loading_table(spark, SHOWN_COMPONENTS)
        for name, group in groups.items()
    }
    return union_with_source_label(tables, "column_group")


def standardised_explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scree curve of all numeric features, standardised so monetary columns don't dominate."""
    households = read_households(spark, data_dir)
    feature_names, moments = feature_moments(
        households, layout.get_attribute_columns(households.columns)
    )
    return fit_standardised_components(feature_names, moments).variance_table(spark)


def lifestyle_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each lifestyle score's loadings on the first 30 components."""
    return _compute_loadings(spark, data_dir, SHOWN_COMPONENTS)


def approx_lifestyle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten lifestyle components that maximise explained variance over the full table.

    Guaranteeing this requires a full scan, since a few unsampled rows could account for most of the
    variance. With this few columns, that scan computes the exact covariance more cheaply than a sketch.
    """
    return _compute_loadings(spark, data_dir, LIFESTYLE_COMPONENTS)


def lifestyle_top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lifestyle component's top ten loadings by magnitude, with descriptions for labelling."""
    loadings = _compute_loadings(spark, data_dir, LIFESTYLE_COMPONENTS)
    top_loadings = top_n_by_magnitude(
        loadings, "component", "loading", "column_name", TOP_LOADINGS
    )
    descriptions = read_table(spark, data_dir, DICTIONARY).select(
        "column_name", "description"
    )
    return top_loadings.join(descriptions, "column_name", "left").select(
        *top_loadings.columns, "description"
    )


def lifestyle_component_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each household's 60 lifestyle scores to ten centred component scores."""
    households = read_households(spark, data_dir)
    return _project_records(households, KEY, lifestyle_components(households))


def project_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the stored centroids onto the households' ten lifestyle components for plotting."""
    components = lifestyle_components(read_households(spark, data_dir))
    return _project_records(
        read_table(spark, data_dir, CENTRES), "centre_id", components
    )


def _plot_density(
    households: DataFrame, group_column: Column, group_alias: str
) -> DataFrame:
    scores = lifestyle_components(households).centred_scores(lifestyle_vector(), 2)
    projected_df = households.select(
        group_column.alias(group_alias), scores.alias("scores")
    )
    points = checkpoint(
        projected_df.selectExpr(group_alias, *score_columns("scores", 2))
    )
    return scatter_density(points, "pc1", "pc2", PLOT_BINS, by=[group_alias])


def component_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households by nearest stored centroid on a 50 x 50 grid of lifestyle PC1 and PC2."""
    nearest = read_centres(spark, table_path(data_dir, CENTRES)).nearest(
        lifestyle_vector()
    )
    return _plot_density(
        read_households(spark, data_dir), nearest["centre_id"], "centre_id"
    )


def learned_cluster_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households by fitted k-means cluster on the PC1/PC2 grid, to assess cluster separation."""
    households = read_households(spark, data_dir)
    vector = lifestyle_vector()
    centroids = fit_kmeans_centroids(households, KEY, vector, CLUSTER_COUNT)
    return _plot_density(households, centroids.cluster_no(vector), "cluster_no")
