"""Test clustering against reference k-means, on degenerate inputs and after interrupted runs."""

import tracemalloc

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from segmentkit.clustering.centres import Centres, ClusterTotals
from segmentkit.clustering.kmeans import (
    fit_kmeans,
    fit_minibatch_kmeans,
    run_minibatch_updates,
    refine_centroids,
)
from segmentkit.clustering.points import Points
from segmentkit.plans import components, lifestyle_clusters
from segmentkit.sources.store import Store
from segmentkit.sources.tables import local_table, table_path
from tests.brute_force import (
    SCORES,
    cluster_quality,
    to_indexed_pandas,
    kmeans_inertia,
    load_table,
    recode_scores,
    squared_distances,
)


def make_vector_df(spark, values):
    rows = np.asarray(values, dtype=float).reshape(len(values), -1).tolist()
    return local_table(spark, "id bigint, v array<double>", range(len(rows)), rows)


def make_points(spark, values, partitions=3):
    return Points(
        make_vector_df(spark, values).repartition(partitions), "id", F.col("v")
    )


def lifestyle_points(data_dir):
    return recode_scores(load_table(data_dir)[SCORES]).to_numpy()


def test_lifestyle_kmeans(spark, data_dir):
    points = lifestyle_points(data_dir)
    result = to_indexed_pandas(
        lifestyle_clusters.lifestyle_kmeans(spark, data_dir), "hh_id"
    )
    nearest_centroid_rate, inertia = cluster_quality(
        points, result["cluster_no"].to_numpy()
    )
    assert set(result["cluster_no"]) == set(range(6))
    assert nearest_centroid_rate >= 0.97
    assert result["squared_distance"].sum() == pytest.approx(inertia, rel=0.01)
    assert inertia <= 1.05 * kmeans_inertia(points, 6)


def test_minibatch_kmeans(spark, data_dir):
    points = lifestyle_points(data_dir)
    result = to_indexed_pandas(
        lifestyle_clusters.minibatch_kmeans(spark, data_dir), "hh_id"
    )
    nearest_centroid_rate, inertia = cluster_quality(
        points, result["cluster_no"].to_numpy()
    )
    assert nearest_centroid_rate >= 0.9
    assert (
        inertia * (1 - 1e-12)
        <= result["squared_distance"].sum()
        <= 1.1 * kmeans_inertia(points, 6)
    )


@pytest.mark.parametrize(
    "job",
    [
        lifestyle_clusters.cluster_lifestyles,
        lifestyle_clusters.cluster_lifestyles_in_batches,
    ],
)
def test_households_are_assigned_to_nearest_saved_centroid(
    spark, awkward_dir, output, job
):
    result = to_indexed_pandas(
        job(spark, table_path(awkward_dir, "households"), output, cluster_count=4),
        "hh_id",
    )
    centroids = to_indexed_pandas(
        Store(spark, output).read("centres"), "centre_id", "column_name"
    )["centre_value"]
    distances = squared_distances(
        lifestyle_points(awkward_dir), centroids.unstack()[SCORES].to_numpy()
    )
    assert_array_equal(result["cluster_no"], distances.argmin(axis=1))
    assert_allclose(result["squared_distance"], distances.min(axis=1))


def test_agreement_and_density_counts_match_cluster_labels(spark, data_dir):
    kmeans_labels = to_indexed_pandas(
        lifestyle_clusters.lifestyle_kmeans(spark, data_dir), "hh_id"
    )["cluster_no"]
    minibatch_labels = to_indexed_pandas(
        lifestyle_clusters.minibatch_kmeans(spark, data_dir), "hh_id"
    )["cluster_no"]

    agreement = lifestyle_clusters.minibatch_agreement(spark, data_dir)
    pairs = to_indexed_pandas(agreement, "cluster_no", "minibatch_cluster_no")
    assert (
        pairs["household_count"].to_dict()
        == kmeans_labels.groupby([kmeans_labels, minibatch_labels]).size().to_dict()
    )
    assert_allclose(pairs.groupby("cluster_no")["cluster_share"].sum(), 1)
    grid = to_indexed_pandas(
        components.learned_cluster_density(spark, data_dir),
        "cluster_no",
        "x_bin",
        "y_bin",
    )
    assert (
        grid.groupby("cluster_no")["household_count"].sum().to_dict()
        == kmeans_labels.value_counts().to_dict()
    )


@pytest.mark.parametrize(
    "query", [lifestyle_clusters.lifestyle_elbow, lifestyle_clusters.minibatch_elbow]
)
def test_elbow_curves(spark, data_dir, query):
    points = lifestyle_points(data_dir)
    curve = to_indexed_pandas(query(spark, data_dir), "k")
    total_sum_of_squares = np.square(points - points.mean(axis=0)).sum()
    assert list(curve.index) == list(range(1, 20))
    assert_allclose(curve["total_squares"], total_sum_of_squares, rtol=1e-12)
    assert 1 <= curve["inertia"][1] / curve["total_squares"][1] <= 1.001
    for k in (2, 5, 11, 19):
        assert 0.9 <= curve["inertia"][k] / kmeans_inertia(points, k) <= 1.1


def test_chosen_segment_count_matches_ground_truth(spark, awkward_dir):
    result = to_indexed_pandas(
        lifestyle_clusters.choose_segment_count(spark, awkward_dir), "hh_id"
    )
    assert set(result["segment_count"]) == {6}
    assert set(result["segment"]) == set(range(6))
    assert (
        cluster_quality(lifestyle_points(awkward_dir), result["segment"].to_numpy())[0]
        == 1
    )


def test_kmeans_from_start_centres(spark, data_dir):
    points = lifestyle_points(data_dir)
    initial_centroids = load_table(data_dir, "start_centres")
    centroids = recode_scores(initial_centroids[SCORES]).to_numpy()
    for _ in range(20):
        labels = squared_distances(points, centroids).argmin(axis=1)
        for label in set(labels):
            centroids[label] = points[labels == label].mean(axis=0)

    result = to_indexed_pandas(
        lifestyle_clusters.kmeans_from_start_centres(spark, data_dir),
        "centre_id",
        "column_name",
    )
    assert_allclose(
        result["centre_value"].unstack().loc[initial_centroids.index, SCORES],
        centroids,
        rtol=1e-12,
    )
    assert_array_equal(
        result["household_count"][:, SCORES[0]],
        np.bincount(labels, minlength=len(initial_centroids)),
    )


def test_interrupted_refinement_resumes_from_checkpoint(spark, tmp_path):
    values = np.square(np.arange(60.0))
    initial_centroids = Centres(np.array([1, 2, 3]), np.array([[0.0], [1.0], [4.0]]))
    baseline_store = Store(spark, str(tmp_path / "whole"))
    interrupted_store = Store(spark, str(tmp_path / "stopped"))
    with make_points(spark, values) as points:
        expected, expected_counts = refine_centroids(
            points, initial_centroids, baseline_store, iterations=6
        )
        intermediate, _ = refine_centroids(
            points, initial_centroids, interrupted_store, iterations=2
        )
        resumed, counts = refine_centroids(
            points, initial_centroids, interrupted_store, iterations=6
        )
        with pytest.raises(ValueError, match="other centres"):
            refine_centroids(points, intermediate, interrupted_store)
    assert not np.array_equal(intermediate.values, expected.values)
    assert_array_equal(resumed.values, expected.values)
    assert_array_equal(counts, expected_counts)
    assert [state["done"] for state in interrupted_store.saved_states("progress")] == [
        6,
        5,
        4,
        3,
        2,
        1,
    ]


def test_rare_points_among_duplicates_get_own_centroids(spark):
    with make_points(spark, [0.1] * 3000 + [5, 6, 7]) as points:
        (centroids,) = fit_kmeans(points, [4])
    assert sorted(centroids.ravel()) == [0.1, 5, 6, 7]


def test_centroids_do_not_depend_on_partitioning(spark):
    values = np.random.default_rng(0).integers(0, 100, (6000, 3))
    with make_points(spark, values, 2) as few_partitions, make_points(
        spark, values, 11
    ) as many_partitions:
        assert_array_equal(
            few_partitions.draw_far_from(None, 500, 0),
            many_partitions.draw_far_from(None, 500, 0),
        )
        assert len(few_partitions.draw_far_from(None, 500, 0)) == 500
        assert_array_equal(
            *(
                fit_kmeans(points, [4], max_iterations=2)[0]
                for points in (few_partitions, many_partitions)
            )
        )


def test_minibatch_updates_converge_from_poor_initial_centroids(spark):
    values = np.random.default_rng(1).normal([0, 100] * 500)
    with make_points(spark, values) as points:
        (centroids,) = run_minibatch_updates(
            points, [np.array([[40.0], [60.0], [900.0]])], batch_rows=1000
        )
    assert_allclose(centroids.ravel(), [values[::2].mean(), values[1::2].mean(), 900])


def test_minibatch_kmeans_recovers_clusters_with_small_batches(spark):
    df = make_vector_df(spark, np.random.default_rng(2).normal([0, 50, 100] * 2000))
    with Points(df, "id", F.col("v")) as points:
        (centroids,) = fit_minibatch_kmeans(points, [3], batch_rows=100)
    assert_allclose(sorted(centroids.ravel()), [0, 50, 100], atol=0.5)


def test_batches_are_sampled_independently_from_full_table(spark):
    values = np.arange(1000.0)
    with make_points(spark, values) as points:
        first, second = (
            points.batch_totals([values[:, None]], 300, iteration)[0].counts
            for iteration in range(2)
        )
    assert first.sum() == pytest.approx(300, abs=60) == second.sum()
    assert first @ second == pytest.approx(90, abs=40)


@pytest.mark.parametrize("fit", [fit_kmeans, fit_minibatch_kmeans])
def test_finds_small_outlier_cluster_in_large_table(spark, fit):
    df = spark.range(300_000).selectExpr(
        "id", "array(if(id < 3, 1e4, id % 2 * 50) + sin(id)) AS v"
    )
    with Points(df, "id", F.col("v")) as points:
        (totals,) = points.totals(fit(points, [3]))
    assert sorted(totals.counts) == [3, 149_998, 149_999]


def test_large_k_in_high_dimensions_produces_few_tiny_clusters(spark):
    with make_points(
        spark, np.random.default_rng(4).standard_t(4, (3000, 150))
    ) as points:
        (totals,) = points.totals(fit_kmeans(points, [60]))
    assert (totals.counts > 5).mean() > 0.9


def test_points_are_recomputed_identically_after_cache_is_cleared(spark):
    df = make_vector_df(spark, np.arange(2000))
    models = [np.array([[0.0], [900.0]])]
    with Points(df, "id", F.col("v")) as points:
        (before,) = points.batch_totals(models, 500, turn=1)
        spark.catalog.clearCache()
        (after,) = points.batch_totals(models, 500, turn=1)
    assert_array_equal(before.sums, after.sums)


def test_totals_for_many_centroids_are_exact_without_full_distance_matrix():
    values = np.random.default_rng(5).integers(0, 1000, (10_000, 3)).astype(float)
    centroids = np.vstack([values[:999], [[1e5] * 3]])
    tracemalloc.start()
    totals = ClusterTotals.of(values, centroids)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 8 * len(values) * len(centroids) / 10

    distances = squared_distances(values, centroids)
    membership = distances.argmin(axis=1) == np.arange(len(centroids))[:, None]
    assert_array_equal(totals.counts, membership.sum(axis=1))
    assert_array_equal(totals.sums, membership @ values)
    assert_allclose(totals.inertias, membership @ distances.min(axis=1))
