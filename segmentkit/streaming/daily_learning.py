"""Mini-batch k-means with one batch per day of data."""

from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.clustering.centres import Centres, compute_cluster_totals
from segmentkit.operators.sizing import collect_small_table
from segmentkit.sources.store import Store


def update_centres_by_day(
    points_df: DataFrame, initial_centres: Centres, store: Store
) -> tuple[Centres, np.ndarray]:
    """Run one k-means update per `day` of an append-only table of `vector`s, in date order.

    Returns the centres and their cumulative point counts. Both are saved after each day, and days
    already trained on are skipped. If late data arrives for such a day, training resumes from the
    state before it, so the result never depends on arrival order.
    """
    daily_counts = (
        collect_small_table(points_df.groupBy("day").count(), "days")
        .sort_by("day")
        .to_pydict()
    )
    cumulative_counts = dict(
        zip(map(str, daily_counts["day"]), accumulate(daily_counts["count"]))
    )

    # The table is append-only, so a saved state is still valid if it counts all points through its day.
    valid_states = (
        state
        for state in store.saved_states("steps")
        if sum(state["seen"]) == cumulative_counts[state["day"]]
    )
    initial_state = {
        "ids": initial_centres.ids,
        "centres": initial_centres.values,
        "seen": np.zeros_like(initial_centres.ids),
    }
    resume_state = next(valid_states, initial_state)
    centres = Centres(np.array(resume_state["ids"]), np.array(resume_state["centres"]))
    cluster_counts = np.array(resume_state["seen"])

    for day in [
        day
        for day, row_count in cumulative_counts.items()
        if row_count > cluster_counts.sum()
    ]:
        day_df = points_df.filter(f"day = DATE '{day}'")
        (totals,) = compute_cluster_totals(day_df, F.col("vector"), [centres.values])
        centres = Centres(centres.ids, totals.moved(centres.values, cluster_counts))
        cluster_counts = cluster_counts + totals.counts
        state_arrays = {
            "ids": centres.ids,
            "centres": centres.values,
            "seen": cluster_counts,
        }
        store.save_state(
            "steps",
            {"day": day} | {key: array.tolist() for key, array in state_arrays.items()},
        )
    return centres, cluster_counts
