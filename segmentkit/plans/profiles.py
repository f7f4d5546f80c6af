"""Household table profiling: shape, column types, missing values, value counts and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType

from segmentkit import layout
from segmentkit.functions.codes import UNKNOWN, UNKNOWN_SCORE, YES, all_unknown
from segmentkit.functions.sql import array_of
from segmentkit.operators import profiling, topics, validation
from segmentkit.operators.columns import columns_of_type
from segmentkit.plans.inputs import CATALOGUE, DICTIONARY, read_households
from segmentkit.sources.tables import read_table


def _flat_columns(households: DataFrame) -> list[str]:
    return [name for name in households.columns if name != layout.LOCATION]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's dimensions and each column's declared type."""
    return profiling.table_shape(read_households(spark, data_dir))


def column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each attribute is numeric or categorical from its values."""
    households = read_households(spark, data_dir)
    return profiling.infer_column_kinds(
        households, layout.get_attribute_columns(households.columns)
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profiling.null_counts(read_households(spark, data_dir))


def missing_cells_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and complete household records per catalogue topic."""
    households = read_households(spark, data_dir)
    matched_topics = topics.match_topics(
        read_table(spark, data_dir, CATALOGUE), households.columns
    )
    return topics.missing_cells_by_topic(households, matched_topics.columns)


def unknown_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scores equal to 0 and flags equal to Y or U, per column and in total."""
    households = read_households(spark, data_dir)
    score_columns = [*layout.LIFESTYLE_SCORES, *layout.MEDIA_SCORES]
    unknown_score_counts = profiling.value_match_counts(
        households, score_columns, [UNKNOWN_SCORE]
    )
    flag_counts = profiling.value_match_counts(
        households, layout.LIFESTYLE_FLAGS, [YES, UNKNOWN]
    )
    return unknown_score_counts.union(flag_counts)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts for each string or integer column, to help detect invalid codes."""
    households = read_households(spark, data_dir)
    columns = columns_of_type(
        households, StringType, IntegerType, excluding=[layout.FILE_NO]
    )
    return profiling.distinct_values(households, columns)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each column."""
    households = read_households(spark, data_dir)
    return profiling.distinct_counts(households, _flat_columns(households))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to about 1%, enough to tell categorical from continuous."""
    households = read_households(spark, data_dir)
    return profiling.approx_distinct_counts(households, _flat_columns(households))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, minimum and maximum of each attribute."""
    households = read_households(spark, data_dir)
    return profiling.describe_columns(
        households, layout.get_attribute_columns(households.columns)
    )


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count households by interest flag null pattern and whether all lifestyle or media scores are unknown."""
    null_indicators = array_of(
        layout.LIFESTYLE_FLAGS, lambda flag: f"if({flag} IS NULL, '1', '0')"
    )
    pattern_exprs = {
        "scores_unknown": all_unknown(layout.LIFESTYLE_SCORES),
        "media_unknown": all_unknown(layout.MEDIA_SCORES),
        "flag_pattern": f"concat_ws('', {null_indicators})",
    }
    return profiling.pattern_counts(read_households(spark, data_dir), pattern_exprs)


def dictionary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the supplier's data dictionary per column; high counts suggest a wrong entry."""
    households = read_households(spark, data_dir)
    dictionary = read_table(spark, data_dir, DICTIONARY)
    return validation.dictionary_violations(
        households, dictionary, _flat_columns(households)
    )


def catalogue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalogue against the table, reporting missing, unlisted and duplicate columns."""
    catalogue = read_table(spark, data_dir, CATALOGUE)
    return validation.audit_catalogue(read_households(spark, data_dir), catalogue)
