"""Process a wide table by catalogue topic.

A topic is a lower-cased `vertical` from the catalogue. Column names are matched exactly, and a column
may belong to several topics.
"""

import hashlib
import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from segmentkit.functions.numbers import is_missing
from segmentkit.functions.sql import count_where
from segmentkit.operators.cleaning import lower_columns
from segmentkit.operators.columns import (
    NUMERIC,
    TEXT,
    column_types,
    classify_data_type,
    group_by_type,
    select_columns,
)
from segmentkit.operators.merging import union_with_source_label
from segmentkit.operators.sizing import collect_small_table
from segmentkit.session import map_concurrently
from segmentkit.sources.tables import local_rows

_MISSING_SCHEMA = "topic string, column_count int, missing_cells bigint, any_missing boolean, complete_rows bigint"
_EXPORT_SCHEMA = (
    "topic string, kind string, column_names string, column_count int, row_count bigint, "
    "filled_cells bigint, path string"
)


@dataclass(frozen=True)
class Topics:
    """The result of matching a catalogue against a table's columns."""

    columns: dict[str, list[str]]
    """Matched columns per topic, in table order. Topics with no matches are omitted."""
    absent: dict[str, list[str]]
    """Catalogue columns missing from the table, per topic."""


def match_topics(catalogue: DataFrame, table_columns: Sequence[str]) -> Topics:
    """Split each topic's catalogue columns into those present in the table and those absent."""
    entries = (
        lower_columns(catalogue, ["vertical"])
        .select("vertical", "column_name")
        .dropna()
    )
    columns_by_topic: dict[str, set[str]] = {}
    for entry in collect_small_table(
        entries.distinct(), "catalogue entries"
    ).to_pylist():
        columns_by_topic.setdefault(entry["vertical"], set()).add(entry["column_name"])

    topics = Topics(columns={}, absent={})
    for topic, names in sorted(columns_by_topic.items()):
        if present := [name for name in table_columns if name in names]:
            topics.columns[topic] = present
        if absent := sorted(names.difference(table_columns)):
            topics.absent[topic] = absent
    return topics


def missing_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a one-row summary of missing (null or NaN) cells and complete rows across `columns`."""
    count_exprs = [
        count_where(
            names, lambda cell, data_type=data_type: is_missing(cell, data_type)
        )
        for data_type, names in group_by_type(df.schema, columns).items()
    ]
    return df.selectExpr(f"{' + '.join(count_exprs)} AS gaps").selectExpr(
        f"{len(columns)} AS column_count",
        "coalesce(sum(gaps), 0) AS missing_cells",
        "coalesce(sum(gaps), 0) > 0 AS any_missing",
        "count_if(gaps = 0) AS complete_rows",
    )


def missing_cells_by_topic(
    df: DataFrame, topics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute `missing_summary` for each topic, scanning only that topic's columns."""
    if not topics:
        return local_rows(df.sparkSession, _MISSING_SCHEMA, [])
    summaries = {
        topic: missing_summary(df, columns) for topic, columns in topics.items()
    }
    return union_with_source_label(summaries, "topic")


def filled_cells(df: DataFrame, columns: Sequence[str]) -> str:
    """Build a SQL expression that counts a row's non-null values across columns of any type."""
    groups = group_by_type(df.schema, columns).values()
    return " + ".join(
        count_where(group, lambda cell: f"{cell} IS NOT NULL") for group in groups
    )


def _folder_name(topic: str) -> str:
    """Convert a free-text topic to a safe, unique directory name."""
    slug = re.sub("[^a-z0-9]", "", topic)[:40]
    if slug and slug == topic:
        return slug
    return f"{slug or 'topic'}-{hashlib.sha256(topic.encode()).hexdigest()[:12]}"


def export_topic_tables(
    df: DataFrame, key: str, topics: Mapping[str, Sequence[str]], output_dir: str
) -> DataFrame:
    """Write each topic's numeric and text columns as separate Parquet tables, each with the key.

    Returns one row per table, with its path and the metrics observed during the write.
    """
    kinds = {
        name: classify_data_type(data_type)
        for name, data_type in column_types(df).items()
        if name != key
    }
    table_specs = [
        (topic, kind, names)
        for topic, columns in topics.items()
        for kind in (NUMERIC, TEXT)
        if (names := [name for name in columns if kinds.get(name) == kind])
    ]

    def export_table(spec: tuple[str, str, list[str]]) -> tuple:
        topic, kind, names = spec
        path = posixpath.join(output_dir, f"{_folder_name(topic)}_{kind}")
        observation = Observation()
        non_null_count_sql = filled_cells(df, names)
        metrics = F.count("*").alias("rows"), F.expr(
            f"coalesce(sum({non_null_count_sql}), 0) AS cells"
        )
        select_columns(df, [key, *names]).observe(observation, *metrics).write.parquet(
            path
        )
        counts = len(names), observation.get["rows"], observation.get["cells"]
        return topic, kind, ",".join(names), *counts, path

    widest_first = sorted(table_specs, key=lambda spec: -len(spec[2]))
    spark = df.sparkSession
    return local_rows(
        spark, _EXPORT_SCHEMA, map_concurrently(spark, export_table, widest_first)
    )
