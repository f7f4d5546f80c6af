"""Helpers for building document keys and joining results back to input rows while preserving other columns."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from segmentkit.functions.draws import seeded_uniform
from segmentkit.llm.text import digest, document_text
from segmentkit.operators.sizing import broadcast_if_small
from segmentkit.sources.workspace import checkpoint

_NARROW_ROW_BYTES = 32


def document_key() -> Column:
    """Return a non-null key hashed from `doc_id` and `text`. Only duplicate rows share a key."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return digest(F.concat_ws(":", doc_id, document_text()))


def document_order(*tiebreakers: str) -> Column:
    """Return a struct that sorts by `doc_id` with nulls last, then by `key` and the `tiebreakers` columns."""
    return F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", *tiebreakers
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns like `withColumns`, but evaluate each expensive expression only once per row.

    The optimiser inlines a regular column's expression into every filter and lambda that references it.
    It does not inline generator output, so `explode` acts as an optimisation barrier.
    """
    temp_col = unique_column_name(df, "evaluated")
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    evaluated = df.select("*", F.explode(F.array(values)).alias(temp_col))
    return evaluated.withColumns(
        {name: F.col(temp_col)[name] for name in columns}
    ).drop(temp_col)


def _estimate_row_equivalents(field: StructField) -> Column:
    """Estimate the size of a variable-length field as an equivalent number of narrow rows."""
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(F.array_size(field.name), F.lit(0))
    if isinstance(field.dataType, StringType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) / _NARROW_ROW_BYTES
    return F.lit(0)


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and add a broadcast hint if its estimated size is small enough.

    Otherwise it is shuffled, and adaptive query execution (AQE) handles skew on the other side. AQE could
    not do so if this side were an aggregate computed in the same stage as the join.
    """
    checkpointed = checkpoint(df)
    estimated_size = checkpointed.agg(
        F.sum(sum(map(_estimate_row_equivalents, checkpointed.schema), F.lit(1)))
    ).first()[0]
    return broadcast_if_small(checkpointed, estimated_size or 0)


def find_duplicates_by(df: DataFrame, column: str) -> DataFrame:
    """Return the rows whose `column` value occurs more than once, with the number of occurrences as `count`.

    The counts table grows with the corpus, so it always uses a shuffle join. Checkpointing it first
    lets adaptive query execution split skewed partitions.
    """
    return df.join(checkpoint(df.groupBy(column).count().filter("count > 1")), column)


def left_join_findings(
    docs: DataFrame, join_key: Column, findings: DataFrame
) -> DataFrame:
    """Left join `findings` where its `key` equals `join_key`, adding its other columns (null if unmatched)."""
    temp_col = unique_column_name(docs, "finding")
    right_df = prepare_join_side(findings).select(F.struct("*").alias(temp_col))
    joined = docs.join(right_df, join_key == F.col(temp_col)["key"], "left")
    finding_cols = {
        name: F.col(temp_col)[name] for name in findings.columns if name != "key"
    }
    return joined.withColumns(finding_cols).drop(temp_col)


def join_distinct_texts(texts: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join `text` onto `keys_df` by `key`, filtering `texts` to the requested keys before deduplicating it."""
    matched_texts = texts.select("key", "text").join(
        prepare_join_side(keys_df.select("key")), "key", "left_semi"
    )
    return matched_texts.dropDuplicates(["key"]).join(keys_df, "key")


def literal_table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small config DataFrame as a query plan literal, so it needs neither Python workers nor Arrow."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int) -> DataFrame:
    """Sample up to `max_rows` distinct rows by `key` from the whole table, for training a classifier."""
    random_value = seeded_uniform(key, "training sample", seed)
    fraction = 2 * max_rows / max(df.count(), 1)
    return (
        df.filter(random_value < fraction)
        .distinct()
        .orderBy(random_value, *df.columns)
        .limit(max_rows)
    )
