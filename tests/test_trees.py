"""Tests for random forest scoring, duplicate row bundling and feature importance on a small dataset."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from segmentkit.models.forest import bundle_duplicate_rows, fit_forest
from segmentkit.sources.tables import local_rows
from segmentkit.sources.workspace import checkpoint
from tests.comparison import assert_same_rows

FEATURES = ["colour", "shape"]
SCHEMA = "id int, colour string, shape string, amount double, kind string, fold int"


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(0)
    colours = ["red", "Red", "", None, *(f"c{n}" for n in range(36))]
    effects = rng.normal(0, 10, (len(colours), 3))
    records = []
    for row_id in range(3000):
        colour = rng.integers(len(colours))
        shape = rng.integers(3)
        kind = "big" if colour % 2 else "curved" if shape else "flat"
        amount = rng.normal(effects[colour, shape])
        records.append((row_id, colours[colour], f"s{shape}", amount, kind, row_id % 3))
    return checkpoint(local_rows(spark, SCHEMA, records).coalesce(2))


def test_predict_combinations_balances_partitions_across_cores(spark, rows):
    forest = fit_forest(rows, FEATURES, "kind", tree_count=2)
    cores = spark.sparkContext.defaultParallelism
    df = spark.range(300 * cores).selectExpr(
        "concat('c', id DIV 6) AS colour", "concat('s', id % 3) AS shape"
    )
    predictions_df = forest.predict_combinations(df)
    partition_sizes = [
        count
        for _, count in predictions_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == cores and max(partition_sizes) <= 160
    assert_same_rows(
        predictions_df,
        forest.pipeline.transform(df).select(*predictions_df.columns).distinct(),
    )


def test_bundling_preserves_row_counts_regardless_of_partitioning(rows):
    df = rows.select(*FEATURES, "kind")
    bundles_df = bundle_duplicate_rows(df, 7)
    assert bundles_df.filter("bundle_rows NOT BETWEEN 1 AND 7").isEmpty()
    totals_df = (
        bundles_df.groupBy(*df.columns).sum("bundle_rows").toDF(*df.columns, "count")
    )
    assert_same_rows(totals_df, df.groupBy(*df.columns).count())
    assert bundles_df.collect() == bundle_duplicate_rows(df.repartition(5), 7).collect()


def test_only_predictive_feature_has_nonzero_importance(rows):
    labelled_df = rows.selectExpr("*", "shape AS answer")
    assert fit_forest(labelled_df, FEATURES, "answer", tree_count=5).importances() == {
        "colour": 0,
        "shape": 1,
    }
