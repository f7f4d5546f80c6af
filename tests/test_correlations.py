"""Test moments, correlations and cross-tabulations against pandas."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from segmentkit.operators import reduction
from segmentkit.operators.moments import vector_moments
from segmentkit.plans import correlations
from segmentkit.sources.tables import local_table
from tests import brute_force
from tests.brute_force import to_indexed_pandas, load_table


def compute_moments(spark, rows, partitions=3):
    df = local_table(spark, "v array<double>", np.asarray(rows, dtype=float).tolist())
    return vector_moments(df.repartition(partitions), "v", len(rows[0]))


def test_topic_correlations(spark, data_dir):
    result = to_indexed_pandas(
        correlations.topic_correlations(spark, data_dir),
        "column_group",
        "column_a",
        "column_b",
    )
    for group, values in brute_force.column_groups(load_table(data_dir)).items():
        matrix = result.loc[group, "r"].unstack().loc[values.columns, values.columns]
        assert_allclose(matrix, values.corr(), atol=1e-10)
    assert len(result) == 60**2 + 135**2 + 15**2


def test_pairwise_correlations(spark, data_dir):
    households = load_table(data_dir).drop(columns="file_no")
    values = brute_force.numbers(households.select_dtypes("number"))
    upper_indices = np.triu_indices(values.shape[1], 1)
    pairs = list(
        zip(values.columns[upper_indices[0]], values.columns[upper_indices[1]])
    )

    result = to_indexed_pandas(
        correlations.pairwise_correlations(spark, data_dir), "column_a", "column_b"
    )
    not_null = values.notna().to_numpy(dtype=float)
    assert len(result) == len(pairs)
    assert_allclose(
        result.loc[pairs, "pair_count"], (not_null.T @ not_null)[upper_indices]
    )
    assert_allclose(
        result.loc[pairs, "r"], values.corr().to_numpy()[upper_indices], atol=1e-10
    )


def test_best_reported_matches(spark, data_dir):
    groups = brute_force.column_groups(load_table(data_dir))
    matrix = (
        groups["scores"]
        .join(groups["flags"])
        .corr()
        .loc[brute_force.SCORES, brute_force.FLAGS]
    )
    expected = {}
    for score, row in matrix.iterrows():
        ranked = sorted(
            row.dropna().items(), key=lambda pair: (-round(abs(pair[1]), 9), pair[0])
        )
        expected |= {(score, rank): pair for rank, pair in enumerate(ranked[:3], 1)}
    result = to_indexed_pandas(
        correlations.best_reported_matches(spark, data_dir), "score_column", "rank_no"
    )
    assert set(result.index) == set(expected)
    for key, flag, r in result.itertuples():
        assert (flag, pytest.approx(r, abs=1e-10)) == expected[key]


def test_flag_crosstabs(spark, data_dir):
    flags = load_table(data_dir)[brute_force.FLAGS]
    state_names = ["missing", "Y", "U"]
    states = ((flags == "Y") + 2 * (flags == "U")).to_numpy()
    expected = {
        (
            flags.columns[a],
            flags.columns[b],
            state_names[joint_state // 3],
            state_names[joint_state % 3],
        ): count
        for a, b in zip(*np.triu_indices(flags.shape[1], 1))
        for joint_state, count in enumerate(
            np.bincount(3 * states[:, a] + states[:, b])
        )
        if count
    }
    result = to_indexed_pandas(
        correlations.flag_crosstabs(spark, data_dir),
        "flag_a",
        "flag_b",
        "state_a",
        "state_b",
    )
    assert result["household_count"].to_dict() == expected


def test_covariance_is_numerically_stable_with_large_offset(spark):
    noise = np.random.default_rng(1).integers(-50, 50, (400, 3)).astype(float)
    assert_allclose(
        compute_moments(spark, noise + 1e9).covariance(), np.cov(noise.T), rtol=1e-7
    )


def test_single_pass_covariance_matches_mean_imputed_covariance(spark):
    rng = np.random.default_rng(2)
    values = pd.DataFrame(rng.normal(5, 2, (300, 4))).mask(
        rng.random((300, 4)) < [0, 0.2, 0.6, 0.95]
    )
    assert_allclose(
        compute_moments(spark, values.values).covariance(),
        values.fillna(values.mean()).cov(),
    )


def test_correlation_is_nan_when_column_is_constant_on_pairwise_complete_rows(spark):
    rows = [[0.1, i] for i in range(50)] + [[i * 0.37, np.nan] for i in range(200)]
    assert_allclose(
        compute_moments(spark, rows).correlation(), [[1, np.nan], [np.nan, 1]]
    )


def test_tree_reduction_merges_moments_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(reduction, "FAN_IN", 3)
    values = np.random.default_rng(3).normal(size=(200, 3))
    moments = compute_moments(spark, values, partitions=20)
    assert moments.rows == 200
    assert_allclose(moments.covariance(), np.cov(values.T))
