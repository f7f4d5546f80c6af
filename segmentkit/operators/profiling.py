"""Profile hundreds of columns at once. Each profile scans a column once and shuffles only aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from segmentkit.functions.numbers import to_finite_double, is_decimal_string
from segmentkit.operators.cells import (
    aggregate_columns,
    cells,
    reindex_by_columns,
    summarise_cells,
    with_column_names,
)
from segmentkit.operators.columns import NUMERIC, classify_data_type
from segmentkit.sources.tables import local_table

CATEGORICAL = "categorical"

SKETCH_BITS = 14
"""A HyperLogLog sketch with 2^14 registers has a standard error under 1%."""


def table_shape(df: DataFrame) -> DataFrame:
    """Return each column's position, declared type and kind, with the table's row and column counts."""
    types = [field.dataType for field in df.schema]
    column_metadata = local_table(
        df.sparkSession,
        "column_name string, column_no int, declared_type string, kind string",
        df.columns,
        range(1, len(types) + 1),
        [data_type.simpleString().partition("<")[0] for data_type in types],
        [classify_data_type(data_type) for data_type in types],
    )
    return column_metadata.withColumns(
        {
            "row_count": df.select(F.count("*")).scalar(),
            "column_count": F.lit(len(types)),
        }
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return the count and share of nulls per column. NaN and empty strings don't count as null."""
    totals = aggregate_columns(
        df,
        df.columns if columns is None else columns,
        lambda _: ["count(*) AS cell_count", "count(*) - count(cell) AS nulls"],
    )
    return totals.selectExpr(
        "column_name",
        "coalesce(nulls, 0) AS null_count",
        "nulls / cell_count AS null_share",
    )


def column_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the `mean` of each column's finite numeric values, regardless of its declared type."""

    def compute_means(cells_df: DataFrame, data_type: DataType) -> DataFrame:
        # Most string cells are missing values or letter codes, so filter them out before aggregating.
        numeric_df = (
            cells_df.filter(is_decimal_string("cell"))
            if isinstance(data_type, StringType)
            else cells_df
        )
        return numeric_df.groupBy("column_no").agg(
            F.expr(f"avg({to_finite_double('cell', data_type)}) AS mean")
        )

    means = reindex_by_columns(summarise_cells(df, columns, compute_means), df, columns)
    return means.select("column_name", "column_no", "mean")


def infer_column_kinds(
    df: DataFrame, columns: Sequence[str], overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Classify a column as numeric if its numeric values have a non-zero mean, otherwise categorical.

    This heuristic misclassifies digit codes as numeric and zero-mean measures as categorical.
    `overrides` maps the names of such columns to their correct kind.
    """
    kind = F.when(F.col("mean") != 0, NUMERIC).otherwise(CATEGORICAL)
    for name, override_kind in (overrides or {}).items():
        kind = F.when(F.col("column_name") == name, override_kind).otherwise(kind)
    return column_means(df, columns).withColumn("kind", kind)


def _value_counts(cells_df: DataFrame) -> DataFrame:
    return cells_df.groupBy("column_no", "cell").agg(F.count("*").alias("row_count"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's distinct values as strings, including null, with their row counts."""

    def count_values(cells_df: DataFrame, _: DataType) -> DataFrame:
        return _value_counts(cells_df).selectExpr(
            "column_no", "string(cell) AS cell_value", "row_count"
        )

    values = summarise_cells(df, columns, count_values)
    return with_column_names(values, df, columns).select(
        "column_name", "cell_value", "row_count"
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count per column, counting null as a value."""

    def count_distinct(cells_df: DataFrame, _: DataType) -> DataFrame:
        per_column = cells_df.distinct().groupBy("column_no")
        return per_column.agg(
            F.count("*").alias("classes"), F.count("cell").alias("filled")
        )

    return reindex_by_columns(
        summarise_cells(df, columns, count_distinct), df, columns
    ).selectExpr(
        "column_name",
        "coalesce(classes, 0) AS distinct_count",
        "coalesce(classes > filled, false) AS has_null",
    )


def approx_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate `distinct_counts` with HyperLogLog, shuffling per-column sketches instead of values."""
    # Hash first so the sketch counts doubles, nulls and empty strings, which it would otherwise skip.
    sketch = f"hll_sketch_agg(xxhash64(cell), {SKETCH_BITS})"
    totals = aggregate_columns(
        df,
        columns,
        lambda _: [
            "count(cell) AS filled",
            f"hll_sketch_estimate({sketch}) AS classes",
        ],
    )
    return totals.selectExpr(
        "column_name",
        "coalesce(filled, 0) AS value_count",
        "coalesce(classes, 0) AS distinct_estimate",
    )


def _describe_numbers(cells_df: DataFrame, data_type: DataType) -> DataFrame:
    numeric_df = cells_df.withColumn(
        "number", F.expr(to_finite_double("cell", data_type))
    )
    return numeric_df.groupBy("column_no").agg(
        F.count("cell").alias("value_count"),
        F.avg("number").alias("mean"),
        F.stddev_samp("number").alias("stddev"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.expr("string(NULL) AS min_text"),
        F.expr("string(NULL) AS max_text"),
    )


def _describe_text(cells_df: DataFrame) -> DataFrame:
    """Summarise strings from value counts rather than cells, as Spark sorts to find string min and max."""
    value_counts = _value_counts(cells_df).withColumn(
        "number", F.expr(to_finite_double("cell", StringType()))
    )
    totals = value_counts.groupBy("column_no").agg(
        F.expr("sum(if(cell IS NULL, 0, row_count)) AS value_count"),
        F.expr("sum(if(number IS NULL, NULL, row_count)) AS number_count"),
        F.expr("sum(number * row_count) AS number_total"),
        F.min("cell").alias("min_text"),
        F.max("cell").alias("max_text"),
    )
    totals = totals.withColumn("mean", F.expr("number_total / number_count"))
    return (
        value_counts.join(F.broadcast(totals), "column_no")
        .groupBy(*totals.columns)
        .agg(F.expr("sum(pow(number - mean, 2) * row_count) AS squares"))
        .selectExpr(
            "column_no",
            "value_count",
            "mean",
            "sqrt(try_divide(squares, number_count - 1)) AS stddev",
            "double(NULL) AS min_number",
            "double(NULL) AS max_number",
            "min_text",
            "max_text",
        )
    )


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max per column, as typed values.

    Mean and standard deviation cover finite numbers, including those in string columns. String min
    and max use code point order.
    """

    def describe_cells(cells_df: DataFrame, data_type: DataType) -> DataFrame:
        is_text = isinstance(data_type, StringType)
        return (
            _describe_text(cells_df)
            if is_text
            else _describe_numbers(cells_df, data_type)
        )

    summary = reindex_by_columns(
        summarise_cells(df, columns, describe_cells), df, columns
    )
    return summary.drop("column_no").fillna(0, ["value_count"])


def value_match_counts(
    df: DataFrame,
    columns: Sequence[str],
    codes: Sequence[str | int],
    total_label: str = "all",
) -> DataFrame:
    """Count the cells equal to each code, per column and across all columns (as `total_label`).

    The columns must have the same type. `match_share` is the fraction of scanned cells that match.
    """
    matches = F.array(*[F.count_if(F.col("cell") == code) for code in codes])
    totals = cells(df, columns).groupBy("column_no")
    totals = totals.agg(F.count("*").alias("cell_count"), matches.alias("matches"))
    code_labels = F.lit([str(code) for code in codes])
    return (
        reindex_by_columns(totals, df, columns)
        .select("*", F.posexplode(code_labels).alias("place", "code"))
        .withColumn(
            "column_name", F.explode(F.array("column_name", F.lit(total_label)))
        )
        .groupBy("column_name", "code")
        .agg(
            F.expr("coalesce(sum(matches[place]), 0) AS match_count"),
            F.expr("sum(matches[place]) / sum(cell_count) AS match_share"),
        )
    )


def pattern_counts(df: DataFrame, group_exprs: Mapping[str, str]) -> DataFrame:
    """Return the count and share of households per value combination of the named SQL expressions."""
    projected = df.selectExpr(
        *[f"{sql} AS {name}" for name, sql in group_exprs.items()]
    )
    counts = projected.groupBy(*group_exprs).agg(F.count("*").alias("household_count"))
    total = df.select(F.count("*")).scalar()
    return counts.withColumn("household_share", F.col("household_count") / total)


def sample_bias(df: DataFrame, columns: Sequence[str], in_sample: Column) -> DataFrame:
    """Compare each column's finite numeric values between a sample and the full table.

    `gap` is the standardised mean difference, or null for a constant column.
    """

    def compute_stats(cells_df: DataFrame, data_type: DataType) -> DataFrame:
        numeric_df = cells_df.withColumn(
            "number", F.expr(to_finite_double("cell", data_type))
        )
        sample_value = F.when(F.col("in_sample"), F.col("number"))
        return numeric_df.groupBy("column_no").agg(
            F.count(sample_value).alias("sample_count"),
            F.avg(sample_value).alias("sample_mean"),
            F.count("number").alias("full_count"),
            F.avg("number").alias("full_mean"),
            F.stddev_samp("number").alias("full_stddev"),
            (F.min("number") < F.max("number")).alias("varies"),
        )

    totals = summarise_cells(
        df.withColumn("in_sample", in_sample), columns, compute_stats, ["in_sample"]
    )
    return (
        reindex_by_columns(totals, df, columns)
        .fillna(0, ["sample_count", "full_count"])
        .withColumn(
            "gap",
            F.expr(
                "if(varies, try_divide(sample_mean - full_mean, full_stddev), NULL)"
            ),
        )
        .drop("column_no", "varies")
    )
