"""2D histograms for scatter plots, which keep the output small regardless of the input row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmentkit.operators.cleaning import cast_to_double, filter_not_null


def _bin_number(
    column: str, min_value: float | None, max_value: float | None, bins: int
) -> Column:
    if min_value == max_value:
        return F.lit(1)
    bin_index = F.floor(bins * (F.col(column) - min_value) / (max_value - min_value))
    return F.least(bin_index, F.lit(bins - 1)).cast("int") + 1


def scatter_density(
    df: DataFrame, x: str, y: str, bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows with finite `x` and `y` per non-empty 2D bin, optionally grouped by the `by` columns.

    Each axis has `bins` equal-width bins between its min and max, numbered from 1. The last bin includes
    the max, and a constant axis uses bin 1. `df` is scanned twice: for the bounds, then for the counts.
    """
    points_df = filter_not_null(cast_to_double(df.select(*by, x, y), [x, y]), [x, y])
    x_min, x_max, y_min, y_max = points_df.agg(
        F.min(x), F.max(x), F.min(y), F.max(y)
    ).first()
    return points_df.groupBy(
        *by,
        _bin_number(x, x_min, x_max, bins).alias("x_bin"),
        _bin_number(y, y_min, y_max, bins).alias("y_bin"),
    ).agg(F.count("*").alias("household_count"))


def value_pair_counts(
    df: DataFrame, column_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """For each pair of numeric columns, count the rows per pair of non-null values, in one scan."""
    pair_structs = [
        F.struct(
            F.lit(column_a).alias("column_a"),
            F.lit(column_b).alias("column_b"),
            F.col(column_a).cast("double").alias("value_a"),
            F.col(column_b).cast("double").alias("value_b"),
        )
        for column_a, column_b in column_pairs
    ]
    values_df = filter_not_null(
        df.select(F.inline(F.array(*pair_structs))), ["value_a", "value_b"]
    )
    return values_df.groupBy(*values_df.columns).agg(F.count("*").alias("row_count"))
