"""Random forest classification.

MLlib stores a bootstrap count for every row and tree, and scans them all at each tree level. Duplicate rows
are indistinguishable to a tree, so in large tables they are collapsed into bundles weighted by row count.
"""

import math
from collections.abc import Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.draws import DEFAULT_SEED
from segmentkit.models.pipelines import PREDICTION, TreeLimits, TreeModel
from segmentkit.operators.sizing import collect_small_table, repartition_if_small
from segmentkit.sources.workspace import checkpoint

TREE_COUNT = 1000
FOREST_LIMITS = TreeLimits(max_depth=5, min_rows=4)

BUNDLE_FRACTION = 1e-5
"""Maximum size of a bundle of duplicate rows, as a fraction of the table, rounded up to whole rows."""

_WEIGHT_COLUMN = "bundle_rows"


def _count_duplicates(df: DataFrame) -> DataFrame:
    return checkpoint(df.groupBy(*df.columns).agg(F.count("*").alias("copy_count")))


def _split_into_bundles(counts_df: DataFrame, max_bundle_size: int) -> DataFrame:
    columns = counts_df.drop("copy_count").columns
    return (
        counts_df.withColumn(
            "bundle_count", F.ceil(F.col("copy_count") / max_bundle_size)
        )
        .withColumn("bundle_no", F.expr("explode(sequence(0, bundle_count - 1))"))
        .repartition(
            counts_df.sparkSession.sparkContext.defaultParallelism,
            *columns,
            "bundle_no"
        )
        .sortWithinPartitions(*columns, "bundle_no")
        .select(
            *columns,
            F.expr("(copy_count + bundle_no) DIV bundle_count").alias(_WEIGHT_COLUMN)
        )
    )


def bundle_duplicate_rows(df: DataFrame, max_bundle_size: int) -> DataFrame:
    """Collapse duplicates into evenly sized bundles of at most `max_bundle_size`, weighted by `bundle_rows`.

    Every row belongs to exactly one bundle. The output order is independent of the input order.
    """
    return _split_into_bundles(_count_duplicates(df), max_bundle_size)


def _class_sizes(counts_df: DataFrame, label: str) -> dict[str, int]:
    """Return the row count per class in `StringIndexer` order: by descending frequency, then by name."""
    sizes_df = counts_df.groupBy(F.col(label).cast("string").alias("name")).agg(
        F.sum("copy_count").alias("size")
    )
    sorted_sizes = collect_small_table(sizes_df, "classes").sort_by(
        [("size", "descending"), ("name", "ascending")]
    )
    return dict(zip(sorted_sizes["name"].to_pylist(), sorted_sizes["size"].to_pylist()))


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    tree_count: int = TREE_COUNT,
    limits: TreeLimits = FOREST_LIMITS,
    seed: int = DEFAULT_SEED,
    bundle_share: float = BUNDLE_FRACTION,
) -> TreeModel:
    """Fit a random forest using bootstrap sampling, Gini impurity and sqrt(n) candidate features per split.

    The label must be a non-null string. Impurities and node sizes use the original row counts, but each
    bundle is sampled as a unit, so sampling variance matches that of a table of about 1 / `bundle_share`
    rows. If the table is no larger than that, or `bundle_share` is 0, rows are sampled individually.
    With bundling, the input is scanned only once.
    """
    train_df = train.select(*features, label)
    counts_df = _count_duplicates(train_df)
    class_sizes = _class_sizes(counts_df, label)
    row_count = sum(class_sizes.values())
    if not row_count:
        raise ValueError("There are no rows to train on")
    label_indexer = StringIndexerModel.from_labels(
        list(class_sizes), label, "class_index"
    )
    forest = RandomForestClassifier(
        labelCol="class_index",
        predictionCol="predicted_index",
        numTrees=tree_count,
        maxDepth=limits.max_depth,
        minInstancesPerNode=limits.min_rows,
        minInfoGain=limits.min_gain,
        featureSubsetStrategy="sqrt",
        # Avoid traversing every tree from the root for every row at each level.
        cacheNodeIds=True,
        seed=seed,
    )
    max_bundle_size = math.ceil(row_count * bundle_share)
    min_weight_fraction = (limits.min_rows - 0.5) / row_count
    # MLlib takes the minimum node weight as a fraction of the total weight, which must be below 0.5.
    if max_bundle_size > 1 and min_weight_fraction < 0.5:
        train_df = _split_into_bundles(counts_df, max_bundle_size)
        forest.setParams(
            weightCol=_WEIGHT_COLUMN,
            minInstancesPerNode=1,
            minWeightFractionPerNode=min_weight_fraction,
        )
    else:
        # Bundled data is already repartitioned, and checking its partition count would rerun the shuffle.
        train_df = repartition_if_small(train_df)
    label_converter = IndexToString(
        inputCol="predicted_index", outputCol=PREDICTION, labels=label_indexer.labels
    )
    return TreeModel.fit(
        label_indexer.transform(train_df), features, forest, label_converter
    )
