"""Validate a table against the supplier's data dictionary and the analysts' catalogue."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from segmentkit.functions.numbers import to_finite_double
from segmentkit.operators.cells import build_column_lookup, summarise_cells
from segmentkit.operators.cleaning import lower_columns


def dictionary_violations(
    df: DataFrame, dictionary: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Count the non-null cells that violate the data dictionary, for each column it covers.

    The dictionary has one row per `column_name`. String values must be in `codes`, if any are listed.
    If `min_value` or `max_value` is set, a cell must be a finite number within those bounds.
    """
    # There is at most one rule per table column, which bounds the size of both broadcasts below.
    rules = dictionary.join(
        F.broadcast(build_column_lookup(df, columns)), "column_name"
    ).selectExpr(
        "column_no",
        "column_name",
        "codes",
        "nanvl(min_value, NULL) AS low",
        "nanvl(max_value, NULL) AS high",
    )

    def count_violations(cells_df: DataFrame, data_type: DataType) -> DataFrame:
        violation_sql = "coalesce(low, high) IS NOT NULL AND number IS NULL OR number < low OR number > high"
        if isinstance(data_type, StringType):
            violation_sql += (
                " OR codes IS NOT NULL AND array_contains(codes, cell) IS NOT TRUE"
            )
        return (
            cells_df.filter("cell IS NOT NULL")
            .join(F.broadcast(rules), "column_no")
            .withColumn("number", F.expr(to_finite_double("cell", data_type)))
            .groupBy("column_no")
            .agg(
                F.count("*").alias("checked"),
                F.expr(f"count_if({violation_sql}) AS violations"),
            )
        )

    totals = summarise_cells(df, columns, count_violations)
    return rules.join(F.broadcast(totals), "column_no", "left").selectExpr(
        "column_name",
        "coalesce(checked, 0) AS checked_count",
        "coalesce(violations, 0) AS violation_count",
        "violations / checked AS violation_share",
    )


def audit_catalogue(df: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Assign each column in the table or catalogue a status: absent, unlisted, conflict or ok."""
    entries = (
        lower_columns(catalogue, ["vertical"])
        .filter("column_name IS NOT NULL")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("entry_count"),
            F.count_distinct("vertical").alias("topic_count"),
        )
    )
    status = (
        F.when(F.isnull("column_no"), "absent")
        .when(F.col("topic_count") == 0, "unlisted")
        .when(F.col("topic_count") > 1, "conflict")
        .otherwise("ok")
    )
    return (
        entries.join(build_column_lookup(df, df.columns), "column_name", "full")
        .fillna(0, ["entry_count", "topic_count"])
        .select("column_name", "entry_count", "topic_count", status.alias("status"))
    )
