"""Row numbers, running totals and top-N queries that avoid moving a table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.operators.sizing import broadcast_if_small

_BLOCK_BITS = 16
_RANKING_DECIMALS = 9


def head_rows(df: DataFrame, n: int, order_by: Sequence[str]) -> DataFrame:
    """Return the first `n` rows in the given order, with a leading 1-based `row_no` column."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def top_n_by_magnitude(
    df: DataFrame, group_column: str, value_column: str, name_column: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by absolute value, with a 1-based `rank_no`.

    Values are compared to nine decimals, so ties are broken by `name_column`, not floating-point error.
    """
    magnitude = F.round(F.abs(value_column), _RANKING_DECIMALS)
    rank = F.row_number().over(
        Window.partitionBy(group_column).orderBy(magnitude.desc(), name_column)
    )
    ranked = df.filter(F.isnotnull(value_column)).withColumn("rank_no", rank)
    return ranked.filter(F.col("rank_no") <= n).select(
        group_column, "rank_no", name_column, value_column
    )


def cumulative_counts(df: DataFrame, column: str) -> DataFrame:
    """Count the rows per value of an int column, with the running total in ascending order.

    Running totals are computed within blocks of 65,536 values and then across blocks. The int range
    spans at most 65,536 blocks, which bounds the size of both windows and the broadcast.
    """
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    counts = counts.withColumn("block", F.shiftright(column, _BLOCK_BITS))
    blocks = counts.groupBy("block").agg(F.sum("row_count").alias("block_rows"))
    block_offset = F.sum("block_rows").over(Window.orderBy("block")) - F.col(
        "block_rows"
    )
    block_running_total = F.sum("row_count").over(
        Window.partitionBy("block").orderBy(column)
    )
    return counts.join(
        F.broadcast(blocks.withColumn("earlier", block_offset)), "block"
    ).select(
        column,
        "row_count",
        (F.col("earlier") + block_running_total).alias("running_total"),
    )


def add_row_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based `row_no` to a table read from Parquet files that were written in sorted order.

    A row's number is its position in its file plus the row count of all preceding files. The window
    runs only over the file list, and the numbering is deterministic across task retries.
    """
    indexed = df.selectExpr(
        "*", "_metadata.file_name AS stored_file", "_metadata.row_index AS stored_place"
    )
    # Spark pads part numbers to only five digits, so compare them numerically.
    part_no = F.regexp_extract("stored_file", r"^part-(\d+)", 1).cast("bigint")
    file_offset = F.sum("count").over(Window.orderBy(part_no, "stored_file")) - F.col(
        "count"
    )
    offsets = (
        indexed.groupBy("stored_file")
        .count()
        .select("stored_file", file_offset.alias("earlier"))
    )
    return (
        indexed.join(broadcast_if_small(offsets, len(df.inputFiles())), "stored_file")
        .withColumn("row_no", F.col("earlier") + F.col("stored_place") + 1)
        .drop("stored_file", "stored_place", "earlier")
    )
