"""Feature importance for the tree models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmentkit.layout import BUYER_CLASS, MODEL_FEATURES, YEARLY_SPEND
from segmentkit.models.boosting import fit_boosted_trees
from segmentkit.models.forest import fit_forest
from segmentkit.operators.cleaning import filter_not_null
from segmentkit.plans.inputs import read_households
from segmentkit.plans.preparation import model_input
from segmentkit.session import map_concurrently
from segmentkit.sources.tables import local_rows

_MODELS = {
    "forest": (fit_forest, BUYER_CLASS),
    "boosted_trees": (fit_boosted_trees, YEARLY_SPEND),
}


def model_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by impurity-based importance for the random forest and the boosted trees.

    Both models are trained on all labelled households. This metric favours high-cardinality features.
    """
    input_df = model_input(read_households(spark, data_dir))

    def compute_importances(model_name: str) -> list[tuple]:
        fit_model, label_column = _MODELS[model_name]
        model = fit_model(
            filter_not_null(input_df, [label_column]), MODEL_FEATURES, label_column
        )
        return [
            (model_name, label_column, *item) for item in model.importances().items()
        ]

    rows = [
        row
        for model_rows in map_concurrently(spark, compute_importances, _MODELS)
        for row in model_rows
    ]
    df = local_rows(
        spark,
        "model string, label_column string, feature string, importance double",
        rows,
    )
    return df.withColumn(
        "rank", F.rank().over(Window.partitionBy("model").orderBy(F.desc("importance")))
    )
