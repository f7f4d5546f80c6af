"""K-means fitting: full-batch, mini-batch, and checkpointed refinement of existing centroids."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame

from segmentkit.clustering.centres import Centres
from segmentkit.clustering.points import Points
from segmentkit.clustering.seeding import seed_centres
from segmentkit.functions.draws import DEFAULT_SEED
from segmentkit.sources.store import Store

MAX_ITERATIONS = 20
TOLERANCE = 1e-4
"""A fit has converged when an iteration reduces its inertia by less than this fraction."""

BATCH_ROWS = 4096
MAX_BATCHES = 100


def fit_kmeans(
    points: Points, ks: Sequence[int], max_iterations: int = MAX_ITERATIONS
) -> list[np.ndarray]:
    """Fit centroids for each k by running Lloyd's algorithm on all points.

    The models share each pass over the data, and converged models are skipped. A sweep over many values
    of k therefore needs no more passes than its slowest fit.
    """
    models, active_indices = seed_centres(points, ks), list(range(len(ks)))
    for _ in range(max_iterations):
        results, active_indices = (
            zip(active_indices, points.totals([models[i] for i in active_indices])),
            [],
        )
        for i, totals in results:
            if totals.gain(models[i]) > TOLERANCE * totals.inertias.sum():
                active_indices.append(i)
            models[i] = totals.moved(models[i])
        if not active_indices:
            break
    return models


def run_minibatch_updates(
    points: Points, initial_models: Sequence[np.ndarray], batch_rows: int
) -> list[np.ndarray]:
    """Update each centroid to the running mean of its points across random mini-batches, until convergence.

    Uses the update rule from Sculley, "Web-Scale K-Means Clustering" (2010).
    """
    if batch_rows < 1:
        raise ValueError("A batch needs at least one row")
    models, counts, active_indices = (
        list(initial_models),
        [0] * len(initial_models),
        list(range(len(initial_models))),
    )
    for iteration in range(MAX_BATCHES):
        batch_totals = points.batch_totals(
            [models[i] for i in active_indices], batch_rows, iteration
        )
        results, active_indices = zip(active_indices, batch_totals), []
        for i, totals in results:
            new_centroids = totals.moved(models[i], counts[i])
            centroid_shift = totals.counts @ np.square(new_centroids - models[i]).sum(
                axis=1
            )
            if (
                centroid_shift > TOLERANCE * totals.inertias.sum()
                or not totals.counts.any()
            ):
                active_indices.append(i)
            models[i], counts[i] = new_centroids, counts[i] + totals.counts
        if not active_indices:
            break
    return models


def fit_minibatch_kmeans(
    points: Points, ks: Sequence[int], batch_rows: int = BATCH_ROWS
) -> list[np.ndarray]:
    """Fit centroids for each k on random mini-batches of about `batch_rows` points."""
    return run_minibatch_updates(points, seed_centres(points, ks), batch_rows)


def fit_kmeans_centroids(
    df: DataFrame, key: str, vector: Column, k: int, seed: int = DEFAULT_SEED
) -> Centres:
    """Fit k centroids to a DataFrame's vectors, or fewer if it has fewer than k distinct vectors."""
    with Points(df, key, vector, seed) as points:
        return Centres.numbered(*fit_kmeans(points, [k]))


def fit_minibatch_centroids(
    df: DataFrame,
    key: str,
    vector: Column,
    k: int,
    batch_rows: int = BATCH_ROWS,
    seed: int = DEFAULT_SEED,
) -> Centres:
    """Fit centroids like `fit_kmeans_centroids`, but on random mini-batches."""
    with Points(df, key, vector, seed) as points:
        return Centres.numbered(*fit_minibatch_kmeans(points, [k], batch_rows))


def refine_centroids(
    points: Points,
    initial_centroids: Centres,
    store: Store,
    iterations: int = MAX_ITERATIONS,
) -> tuple[Centres, np.ndarray]:
    """Run Lloyd's algorithm deterministically from the given centroids.

    State is checkpointed after every iteration, and a later call with the same store resumes from it.
    Returns the centroids and the cluster sizes from the last iteration.
    """
    run_info = {
        "ids": initial_centroids.ids.tolist(),
        "start": initial_centroids.values.tolist(),
        "points": points.count,
    }
    state = next(store.saved_states("progress"), None)
    if state is None:
        counts = [0] * len(initial_centroids.ids)
        state = {
            "run": run_info,
            "done": 0,
            "settled": False,
            "centres": run_info["start"],
            "counts": counts,
        }
    elif state["run"] != run_info:
        raise ValueError(
            f"{store.root} holds the progress of a run on other centres or rows"
        )

    while state["done"] < iterations and not state["settled"]:
        centroids = np.array(state["centres"])
        (totals,) = points.totals([centroids])
        new_centroids = totals.moved(centroids)
        state = {
            "run": run_info,
            "done": state["done"] + 1,
            "settled": np.array_equal(new_centroids, centroids),
            "centres": new_centroids.tolist(),
            "counts": totals.counts.tolist(),
        }
        store.save_state("progress", state)
    return Centres(initial_centroids.ids, np.array(state["centres"])), np.array(
        state["counts"]
    )
