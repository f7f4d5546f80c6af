"""Operators for recoding, casting and imputing existing columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmentkit.functions.codes import flag_value, is_stray, recode_unknown
from segmentkit.functions.numbers import to_finite_double
from segmentkit.functions.sql import double_literal, quoted
from segmentkit.operators.cells import aggregate_columns
from segmentkit.operators.columns import (
    transform_columns,
    column_types,
    replace_columns,
    require_columns,
)
from segmentkit.operators.profiling import column_means


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows where any of the columns is null. Unlike `dropna`, this keeps NaN."""
    require_columns(df, columns)
    return df.filter(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast columns of any type to double. Non-numeric and non-finite values become null."""
    require_columns(df, columns)
    types = column_types(df)
    return replace_columns(
        df, {name: to_finite_double(quoted(name), types[name]) for name in columns}
    )


def lower_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lowercase string columns using Unicode case mapping, regardless of the system locale."""
    return transform_columns(
        df, columns, lambda text: f"cast(lower({text} COLLATE UNICODE) AS string)"
    )


def recode_unknown_scores(
    df: DataFrame, columns: Iterable[str], midpoint: int
) -> DataFrame:
    """Replace the unknown code in score columns with the scale's `midpoint`. Nulls are preserved."""
    return transform_columns(df, columns, lambda score: recode_unknown(score, midpoint))


def encode_flags(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Encode flags as doubles: 1 for Y, 0 for U, and 0.5 for null or any other code."""
    return transform_columns(df, columns, flag_value)


def count_invalid_flags(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count codes other than Y and U per flag column, omitting columns that have none."""
    counts_df = aggregate_columns(
        df, columns, lambda _: [f"count_if({is_stray('cell')}) stray_count"]
    )
    return counts_df.filter("stray_count > 0").select("column_name", "stray_count")


def compute_column_means(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Compute the mean of each column's finite values (None if there are none), in the order given."""
    means = {row.column_name: row.mean for row in column_means(df, columns).collect()}
    return {name: means[name] for name in columns}


def fill_with_means(df: DataFrame, means: dict[str, float | None]) -> DataFrame:
    """Cast columns to double and impute null, non-numeric and non-finite values with the given means."""
    return replace_columns(
        cast_to_double(df, list(means)),
        {
            name: f"coalesce({quoted(name)}, {double_literal(mean)})"
            for name, mean in means.items()
        },
    )


def cleaning_report(
    raw_df: DataFrame, cleaned_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Report null counts before and after cleaning, and the dropped row count, for a small set of columns."""

    def flag_nulls(df: DataFrame, is_clean: bool) -> DataFrame:
        null_checks = [f"{quoted(name)} IS NULL AS {quoted(name)}" for name in columns]
        return df.selectExpr(f"{is_clean} AS is_clean", *null_checks)

    null_patterns_df = (
        flag_nulls(raw_df, False)
        .union(flag_nulls(cleaned_df, True))
        .groupBy("is_clean", *columns)
        .count()
    )
    return (
        null_patterns_df.unpivot(
            ["is_clean", "count"], list(columns), "column_name", "is_null"
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(is_null AND NOT is_clean, count, 0)) AS nulls_before"),
            F.expr("sum(if(is_null AND is_clean, count, 0)) AS nulls_after"),
            F.expr("sum(if(is_clean, -count, count)) AS dropped_rows"),
        )
    )
