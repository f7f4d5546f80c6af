"""Household data preprocessing: cleaning, encoding, imputation, scaling and train/test splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit import layout
from segmentkit.functions.codes import UNKNOWN, is_stray
from segmentkit.functions.sql import array_of, count_where
from segmentkit.layout import KEY
from segmentkit.operators import cleaning, splitting
from segmentkit.operators.columns import select_columns
from segmentkit.operators.features import scaled_features
from segmentkit.operators.indexing import CategoryIndex
from segmentkit.operators.sizing import repartition_if_small
from segmentkit.plans.inputs import HOUSEHOLDS, numeric_columns, read_households
from segmentkit.sources.store import Store
from segmentkit.sources.tables import (
    local_rows,
    column_names_table,
    scan_parquet,
    table_path,
)
from segmentkit.sources.workspace import new_scratch_path


def model_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `extra_columns` and the model columns, fill null pet flags with U, and cast spend to double."""
    selected_df = select_columns(df, [*extra_columns, *layout.MODEL_COLUMNS])
    return cleaning.cast_to_double(
        selected_df.fillna(UNKNOWN, [layout.HAS_PET]), [layout.YEARLY_SPEND]
    )


def model_input(households: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the key, `extra_columns` and cleaned model columns for rows with a non-null household size."""
    return cleaning.filter_not_null(
        model_columns(households, KEY, *extra_columns), [layout.HOUSEHOLD_SIZE]
    )


def model_input_report(households: DataFrame) -> DataFrame:
    """Report null counts per model column before and after `model_input`, and the dropped row count."""
    return cleaning.cleaning_report(
        households, model_input(households), layout.MODEL_COLUMNS
    )


def prepare_model_input(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Build the cleaned input table for both supervised models.

    Writes `model_input` and `cleaning_report`.
    """
    households_df = scan_parquet(spark, households)
    tables = {
        "model_input": model_input(households_df),
        "cleaning_report": model_input_report(households_df),
    }
    return Store(spark, output).write_all(tables)["model_input"]


def clean_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and the nine cleaned model columns for rows with a non-null household size."""
    output = new_scratch_path(spark, "model-input")
    return prepare_model_input(spark, table_path(data_dir, HOUSEHOLDS), output)


def prepare_scores(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Impute unknown lifestyle and media scores with the scale midpoint. Writes `scores`."""
    columns = [KEY, *layout.LIFESTYLE_SCORES, *layout.MEDIA_SCORES]
    scores = select_columns(scan_parquet(spark, households), columns)
    scores = cleaning.recode_unknown_scores(
        scores, layout.LIFESTYLE_SCORES, layout.LIFESTYLE_MIDPOINT
    )
    scores = cleaning.recode_unknown_scores(
        scores, layout.MEDIA_SCORES, layout.MEDIA_MIDPOINT
    )
    return Store(spark, output).write("scores", scores)


def recode_unknown_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's recoded lifestyle scores and media scores as two arrays."""
    scores = prepare_scores(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "scores")
    )
    return scores.selectExpr(
        KEY,
        f"{array_of(layout.LIFESTYLE_SCORES)} AS lifestyle_scores",
        f"{array_of(layout.MEDIA_SCORES)} AS media_scores",
    )


def prepare_flags(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Encode the interest flags numerically, distinguishing unknown (0) from missing (0.5).

    Writes `flags` (with invalid codes counted in `stray_count`) and `stray_codes` (the affected columns).
    """
    columns = layout.LIFESTYLE_FLAGS
    flags = select_columns(scan_parquet(spark, households), [KEY, *columns])
    flags_with_counts = repartition_if_small(flags).withColumn(
        "stray_count", F.expr(count_where(columns, is_stray))
    )
    tables = {
        "flags": cleaning.encode_flags(flags_with_counts, columns),
        "stray_codes": cleaning.count_invalid_flags(flags, columns),
    }
    return Store(spark, output).write_all(tables)["flags"]


def encode_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's encoded interest flags as an array, with its invalid code count."""
    flags = prepare_flags(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "flags")
    )
    flags_expr = f"{array_of(layout.LIFESTYLE_FLAGS)} AS lifestyle_flags"
    return flags.selectExpr(KEY, flags_expr, "stray_count")


def prepare_measures(spark: SparkSession, households: str, output: str) -> DataFrame:
    """Cast the numeric columns and yearly spend to double, and impute missing values with column means.

    Writes `measures` and `empty_columns` (columns that remain null because they have no numeric values).
    """
    df = scan_parquet(spark, households, [KEY, layout.YEARLY_SPEND])
    measure_columns = {*numeric_columns(df), layout.YEARLY_SPEND}
    means = cleaning.compute_column_means(
        df, [name for name in df.columns if name in measure_columns]
    )
    tables = {
        "measures": cleaning.fill_with_means(
            repartition_if_small(select_columns(df, [KEY, *means])), means
        ),
        "empty_columns": column_names_table(
            spark, (name for name, mean in means.items() if mean is None)
        ),
    }
    return Store(spark, output).write_all(tables)["measures"]


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's mean-imputed measures as an array of doubles."""
    imputed_df = prepare_measures(
        spark, table_path(data_dir, HOUSEHOLDS), new_scratch_path(spark, "measures")
    )
    return imputed_df.selectExpr(
        KEY, f"{array_of(layout.get_attribute_columns(imputed_df.columns))} AS measures"
    )


def prepare_scaled_features(
    spark: SparkSession, households: str, output: str
) -> DataFrame:
    """Scale numeric features to unit standard deviation and assemble one vector per household.

    Writes `features` and `feature_names` (with each feature's 1-based vector index in `place`).
    """
    df = scan_parquet(spark, households, [KEY])
    feature_names, vector = scaled_features(
        df, layout.get_attribute_columns(df.columns)
    )
    features_df = repartition_if_small(select_columns(df, [KEY, *feature_names]))
    tables = {
        "features": features_df.select(KEY, vector.alias("features")),
        "feature_names": local_rows(
            spark, "place int, column_name string", enumerate(feature_names, 1)
        ),
    }
    return Store(spark, output).write_all(tables)["features"]


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's numeric features, imputed and scaled to unit standard deviation."""
    output = new_scratch_path(spark, "scaled-features")
    return prepare_scaled_features(spark, table_path(data_dir, HOUSEHOLDS), output)


def prepare_indexed_features(
    spark: SparkSession, households: str, output: str
) -> DataFrame:
    """Encode the categorical model features and the buyer class as frequency-ordered indexes.

    Writes `indexed_features` and `category_indexes` (the category-to-index mapping).
    """
    store = Store(spark, output)
    input_df = model_input(scan_parquet(spark, households))
    indexer = CategoryIndex.fit(
        input_df, [*layout.MODEL_FEATURES, layout.BUYER_CLASS], store
    )
    index_columns = [f"{name}_index" for name in layout.MODEL_FEATURES]
    indexed_df = indexer.transform(input_df).select(
        KEY,
        *index_columns,
        f"{layout.BUYER_CLASS}_index",
        F.array(*index_columns).alias("features"),
    )
    return store.write("indexed_features", indexed_df)


def indexed_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category indexes and feature array for rows with a non-null household size."""
    output = new_scratch_path(spark, "indexed-features")
    return prepare_indexed_features(spark, table_path(data_dir, HOUSEHOLDS), output)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 30% of households to the test set and the rest to cross-validation folds."""
    return splitting.train_test_split(read_households(spark, data_dir).select(KEY), KEY)
