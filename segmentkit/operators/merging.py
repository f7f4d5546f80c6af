"""Combine tables with unions, outer joins and upserts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from segmentkit.functions.sql import quoted


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column position, keeping duplicates. Column names come from the first table."""
    tables = list(tables)
    column_counts = [len(table.columns) for table in tables]
    if len(set(column_counts)) != 1:
        raise ValueError(
            f"Tables to append must have one column count, but have {column_counts}"
        )
    return reduce(lambda left, right: left.union(right), tables)


def union_with_source_label(
    tables: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union tables by column position, prepending a column that identifies each row's source."""
    return union_all(
        table.select(F.lit(label).alias(label_column), "*")
        for label, table in tables.items()
    )


def outer_join_on_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Full outer join tables on a key that is unique within each table.

    Each `has_<name>` column indicates whether that table contained the key.
    """
    flagged_tables = [
        table.withColumn(f"has_{name}", F.lit(True)) for name, table in tables.items()
    ]
    joined = reduce(lambda left, right: left.join(right, key, "full"), flagged_tables)
    return joined.fillna(False, [f"has_{name}" for name in tables])


def get_latest_records(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the latest record per key by the `order_by` columns, treating nulls as oldest.

    Spark also applies the one-row-per-key limit before the shuffle, so even a heavily skewed key
    shuffles only one row per input partition.
    """
    window = Window.partitionBy(key).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = df.withColumn("recency_rank", F.row_number().over(window))
    return ranked.filter("recency_rank = 1").drop("recency_rank")


def upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    counters: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest update for each key into `target`, keeping whichever record is newer.

    An update replaces the whole record, including nulls, only if it is newer, so stale or duplicate
    updates replace nothing. Target columns missing from `updates` keep their values, and `counters` are
    always summed. This is a single join on the key, so a side already partitioned by it isn't shuffled.
    """

    def build_struct_sql(columns: Iterable[str]) -> str:
        return f"struct({', '.join(map(quoted, columns))})"

    def prepare_join_side(table: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        # Pack the record into a struct so the join and conditional copy it as bytes, not column by column.
        exprs = {
            "id": quoted(key),
            "stamp": build_struct_sql(order_by),
            "record": build_struct_sql(record_columns),
            "rest": build_struct_sql(extra_columns),
        }
        return table.selectExpr(*[f"{expr} AS {name}" for name, expr in exprs.items()])

    def build_merge_sql(name: str) -> str:
        if name in counters:
            return f"nvl(old.rest.{quoted(name)}, 0) + nvl(new.rest.{quoted(name)}, 0)"
        return (
            f"chosen.{quoted(name)}"
            if name in update_columns
            else f"old.rest.{quoted(name)}"
        )

    update_columns = set(updates.columns) - set(counters)
    record_columns = [name for name in target.columns if name in update_columns]
    old = prepare_join_side(
        target, [name for name in target.columns if name not in update_columns]
    )
    new = prepare_join_side(get_latest_records(updates, key, order_by), counters)
    joined = old.alias("old").join(new.alias("new"), F.expr("old.id = new.id"), "full")
    merged = joined.withColumn(
        "chosen",
        F.expr("if(old.id IS NULL OR new.stamp > old.stamp, new.record, old.record)"),
    )
    return merged.selectExpr(
        *[f"{build_merge_sql(name)} AS {quoted(name)}" for name in target.columns]
    )
