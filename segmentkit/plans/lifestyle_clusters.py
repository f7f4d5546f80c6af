"""K-means clustering of households on their 60 lifestyle scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.clustering.centres import Centres
from segmentkit.clustering.elbow import ElbowCurve, elbow_curve, minibatch_elbow_curve
from segmentkit.clustering.kmeans import (
    BATCH_ROWS,
    fit_kmeans,
    fit_kmeans_centroids,
    fit_minibatch_centroids,
    refine_centroids,
)
from segmentkit.clustering.points import Points
from segmentkit.layout import KEY, LIFESTYLE_SCORES
from segmentkit.plans.inputs import (
    CENTRES,
    HOUSEHOLDS,
    lifestyle_vector,
    read_centres,
    read_households,
)
from segmentkit.sources.store import Store
from segmentkit.sources.tables import scan_parquet, table_path
from segmentkit.sources.workspace import new_scratch_path

CLUSTER_COUNT = 6
ELBOW_KS = tuple(range(1, 20))


def _scan_lifestyle_scores(spark: SparkSession, households: str) -> DataFrame:
    return scan_parquet(spark, households, [KEY, *LIFESTYLE_SCORES])


def _cluster_tables(households: DataFrame, centroids: Centres) -> dict[str, DataFrame]:
    assignments = centroids.assign(households, lifestyle_vector(), [KEY])
    return {
        "centres": centroids.table(households.sparkSession, LIFESTYLE_SCORES),
        "clusters": assignments.selectExpr(
            KEY, "int(centre_id) AS cluster_no", "squared_distance"
        ),
    }


def cluster_lifestyles(
    spark: SparkSession,
    households: str,
    output: str,
    cluster_count: int = CLUSTER_COUNT,
) -> DataFrame:
    """Fit k-means on the lifestyle scores of all households. Writes `centres` and `clusters`."""
    scores_df = _scan_lifestyle_scores(spark, households)
    centroids = fit_kmeans_centroids(scores_df, KEY, lifestyle_vector(), cluster_count)
    return Store(spark, output).write_all(_cluster_tables(scores_df, centroids))[
        "clusters"
    ]


def lifestyle_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's lifestyle cluster (k=6) and squared distance to its centroid."""
    return cluster_lifestyles(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "clusters")
    )


def cluster_lifestyles_in_batches(
    spark: SparkSession,
    households: str,
    output: str,
    cluster_count: int = CLUSTER_COUNT,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Fit mini-batch k-means until convergence, then assign every household to a lifestyle cluster.

    Writes `centres` and `clusters`.
    """
    scores_df = _scan_lifestyle_scores(spark, households)
    centroids = fit_minibatch_centroids(
        scores_df, KEY, lifestyle_vector(), cluster_count, batch_rows
    )
    return Store(spark, output).write_all(_cluster_tables(scores_df, centroids))[
        "clusters"
    ]


def minibatch_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each household to one of six lifestyle clusters using mini-batch k-means."""
    output = new_scratch_path(spark, "batch-clusters")
    return cluster_lifestyles_in_batches(
        spark, table_path(data_dir, HOUSEHOLDS), output
    )


def minibatch_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate full and mini-batch k-means assignments to check whether the cheaper fit suffices.

    `cluster_share` is each pair's fraction of its full k-means cluster; values near 1 indicate agreement.
    """
    households = read_households(spark, data_dir)
    vector = lifestyle_vector()
    full_centroids = fit_kmeans_centroids(households, KEY, vector, CLUSTER_COUNT)
    minibatch_centroids = fit_minibatch_centroids(
        households, KEY, vector, CLUSTER_COUNT
    )
    labels = full_centroids.cluster_no(vector), minibatch_centroids.cluster_no(
        vector
    ).alias("minibatch_cluster_no")
    assignments = households.select(*labels)
    pair_counts = assignments.groupBy(*assignments.columns).agg(
        F.count("*").alias("household_count")
    )
    cluster_size = F.sum("household_count").over(Window.partitionBy("cluster_no"))
    return pair_counts.withColumn(
        "cluster_share", F.col("household_count") / cluster_size
    )


def lifestyle_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve for 1 to 19 lifestyle clusters."""
    return elbow_curve(
        read_households(spark, data_dir), KEY, lifestyle_vector(), ELBOW_KS
    ).table(spark)


def minibatch_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elbow curve for 1 to 19 lifestyle clusters using the cheaper mini-batch k-means."""
    households = read_households(spark, data_dir)
    return minibatch_elbow_curve(households, KEY, lifestyle_vector(), ELBOW_KS).table(
        spark
    )


def cluster_at_elbow(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Fit k-means with 1 to 19 lifestyle clusters and select k by the elbow method.

    Writes `elbow` (with the selected k flagged as `chosen`), and the `centres` and `clusters` for that k.
    """
    scores_df = _scan_lifestyle_scores(spark, households)
    with Points(scores_df, KEY, lifestyle_vector()) as points:
        models = fit_kmeans(points, ELBOW_KS)
        curve = ElbowCurve.measure(points, ELBOW_KS, models)
    best_k = curve.knee()
    tables = _cluster_tables(
        scores_df, Centres.numbered(models[ELBOW_KS.index(best_k)])
    )
    tables["clusters"] = tables["clusters"].withColumn("cluster_count", F.lit(best_k))
    tables["elbow"] = curve.table(spark).withColumn("chosen", F.col("k") == best_k)
    return Store(spark, output).write_all(tables)["clusters"]


def choose_segment_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each household to a lifestyle segment, selecting the segment count by the elbow method."""
    clusters = cluster_at_elbow(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "elbow")
    )
    return clusters.withColumnsRenamed(
        {"cluster_no": "segment", "cluster_count": "segment_count"}
    )


def refine_profiles(
    spark: SparkSession, households: str, centres: str, output: str
) -> DataFrame:
    """Refine analyst-provided lifestyle centroids with up to 20 k-means iterations.

    Writes `centres`. Rerunning with the same output path resumes an interrupted run.
    """
    store = Store(spark, output)
    initial_centroids = read_centres(spark, centres)
    with Points(
        _scan_lifestyle_scores(spark, households), KEY, lifestyle_vector()
    ) as points:
        centroids, cluster_sizes = refine_centroids(points, initial_centroids, store)
    return store.write(
        "centres",
        centroids.table(spark, LIFESTYLE_SCORES, household_count=cluster_sizes),
    )


def kmeans_from_start_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the stored initial centroids and return one row per centroid and score."""
    households_path = table_path(data_dir, HOUSEHOLDS)
    centroids_path = table_path(data_dir, CENTRES)
    return refine_profiles(
        spark,
        households_path,
        centroids_path,
        new_scratch_path(spark, "refined-centres"),
    )
