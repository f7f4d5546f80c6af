"""Random forest classification of buyer class from pet, density, occupation and dwelling features."""

from pyspark.sql import DataFrame, SparkSession

from segmentkit.layout import BUYER_CLASS, KEY, MODEL_COLUMNS, MODEL_FEATURES, UPDATE_ID
from segmentkit.models.evaluation import (
    HOUSEHOLD_COUNT,
    class_scores,
    confusion_matrix,
    scored_counts,
)
from segmentkit.models.forest import fit_forest
from segmentkit.models.pipelines import PREDICTION, TreeModel
from segmentkit.operators.cleaning import filter_not_null
from segmentkit.operators.splitting import is_held_out
from segmentkit.plans.inputs import HOUSEHOLDS, UPDATES, read_households
from segmentkit.plans.preparation import model_columns, model_input, model_input_report
from segmentkit.sources.store import Store
from segmentkit.sources.tables import scan_parquet, table_path
from segmentkit.sources.workspace import new_scratch_path


def _select_labelled(households: DataFrame) -> DataFrame:
    return filter_not_null(
        model_input(households).withColumnRenamed(BUYER_CLASS, "label"), ["label"]
    )


def _split_and_fit(households: DataFrame) -> tuple[DataFrame, TreeModel]:
    """Return labelled households with a `held_out` flag, and a random forest fit on the training set."""
    split_df = _select_labelled(households).withColumn("held_out", is_held_out(KEY))
    return split_df, fit_forest(
        split_df.filter("NOT held_out"), MODEL_FEATURES, "label"
    )


def train_classifier(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Train and evaluate the buyer-class random forest on a 70/30 split of the labelled households.

    Writes `model` (overwriting any existing one), `predictions`, the test-set `confusion_matrix`
    and `cleaning_report`.
    """
    store = Store(spark, output)
    households_df = scan_parquet(spark, households, [KEY, *MODEL_COLUMNS])
    split_df, model = _split_and_fit(households_df)
    predictions = model.predict(split_df).select(KEY, "held_out", "label", PREDICTION)
    store.save_model(model, replace=True)
    written = store.write_all(
        {
            "predictions": predictions,
            "cleaning_report": model_input_report(households_df),
        }
    )
    store.write(
        "confusion_matrix",
        confusion_matrix(written["predictions"].filter("held_out"), "label"),
    )
    return written["predictions"]


def household_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted buyer class of each labelled household in both splits."""
    return train_classifier(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "classifier")
    )


def forest_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's buyer-class confusion matrix for the training and test sets."""
    split_df, model = _split_and_fit(read_households(spark, data_dir))
    prediction_counts = scored_counts(model, split_df, "label", by=["held_out"])
    return confusion_matrix(
        prediction_counts, "label", by=["held_out"], weight=HOUSEHOLD_COUNT
    )


def forest_class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test-set precision and recall per buyer class, to expose errors on rare classes."""
    split_df, model = _split_and_fit(read_households(spark, data_dir))
    prediction_counts = scored_counts(model, split_df.filter("held_out"), "label")
    return class_scores(prediction_counts, "label", weight=HOUSEHOLD_COUNT)


def apply_classifier(
    spark: SparkSession, trained: str, updates: str, output: str
) -> DataFrame:
    """Score updates with the model saved under `trained`, and write deduplicated `predictions`."""
    model = TreeModel.load(spark, Store(spark, trained).model_folder())
    updates_df = model_columns(scan_parquet(spark, updates), UPDATE_ID, KEY)
    predictions = model.predict(updates_df).selectExpr(
        UPDATE_ID, KEY, f"{BUYER_CLASS} AS label", PREDICTION
    )
    return Store(spark, output).write("predictions", predictions.distinct())


def saved_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on all labelled households, save and reload it, then score the updates."""
    output = new_scratch_path(spark, "forest")
    model = fit_forest(
        _select_labelled(read_households(spark, data_dir)), MODEL_FEATURES, "label"
    )
    Store(spark, output).save_model(model, replace=True)
    return apply_classifier(spark, output, table_path(data_dir, UPDATES), output)
