"""Test that approximate results stay within their stated error bounds."""

import numpy as np

from segmentkit import layout
from segmentkit.operators import grouped, profiling
from segmentkit.plans import profiles, reports
from tests.brute_force import to_indexed_pandas, load_table
from tests.comparison import run_duckdb_query


def test_approx_distinct_counts(spark, data_dir):
    result = to_indexed_pandas(
        profiles.approx_distinct_counts(spark, data_dir), "column_name"
    )
    exact = (
        run_duckdb_query("distinct_counts", data_dir)
        .to_pandas()
        .set_index("column_name")["distinct_count"]
    )
    null_counts = (
        run_duckdb_query("null_counts", data_dir)
        .to_pandas()
        .set_index("column_name")["null_count"]
    )
    assert set(result.index) == set(exact.index)
    assert (
        (result["distinct_estimate"] - exact).abs()
        <= np.maximum(1, 0.03 * exact.sort_index())
    ).all()
    assert (
        result["value_count"] + null_counts[result.index] == len(load_table(data_dir))
    ).all()


def test_approx_measure_quantiles(spark, data_dir):
    result = reports.approx_measure_quantiles(spark, data_dir).fillna(
        "(null)", ["metro"]
    )
    estimates = to_indexed_pandas(result, "measure", "metro", "percent_point")
    values = (
        load_table(data_dir)
        .fillna({"metro": "(null)"})
        .melt("metro", layout.MONEY_MEASURES)
        .dropna()
    )
    groups = {
        key: group.to_numpy()
        for key, group in values.groupby(["variable", "metro"])["value"]
    }
    assert len(estimates) == 6 * len(groups)
    for (measure, metro, percentile), count, estimate in estimates.itertuples():
        group, quantile = groups[measure, metro], percentile / 100
        assert count == len(group) and estimate in group
        assert (group < estimate).sum() <= (quantile + 0.001) * count + 1
        assert (group <= estimate).sum() >= (quantile - 0.001) * count - 1


def test_sketches_stay_within_error_bounds_at_high_cardinality(spark):
    columns = "0 AS area", "int(id * 7919 % 400000) AS amount", "string(id) AS name"
    df = spark.range(400_000).selectExpr(*columns)
    for row in profiling.approx_distinct_counts(df, ["amount", "name"]).collect():
        assert abs(row.distinct_estimate / 400_000 - 1) < 0.03
    for row in grouped.approx_group_quantiles(
        df, "area", ["amount"], reports.PERCENT_POINTS
    ).collect():
        assert abs(row.estimate / 400_000 - row.percent_point / 100) < 0.001
