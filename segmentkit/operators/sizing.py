"""Size-aware helpers for repartitioning, broadcasting and collecting tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000
"""The maximum row count for broadcasting a narrow table."""

MAX_SMALL_TABLE_ROWS = 100_000
"""The maximum row count for collecting column metadata or centroids (not household-level data)."""


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. A large scan is returned unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count`, an upper bound on the rows in `df`, is within the threshold.

    Larger tables use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return F.broadcast(df) if row_count <= BROADCAST_ROWS else df


def look_up(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], lookup_row_count: int
) -> DataFrame:
    """Add the non-key columns of `lookup` to `df` with a null-safe left join."""
    aliases = {key: f"looked_up_{i}" for i, key in enumerate(join_keys)}
    renamed = broadcast_if_small(lookup.withColumnsRenamed(aliases), lookup_row_count)
    join_conditions = [
        df[key].eqNullSafe(renamed[alias]) for key, alias in aliases.items()
    ]
    return df.join(renamed, join_conditions, "left").drop(*aliases.values())


def collect_at_most(df: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect `df` as an Arrow table, or return None if it has more than `max_rows` rows."""
    table = df.limit(max_rows + 1).toArrow()
    return table if table.num_rows <= max_rows else None


def collect_small_table(df: DataFrame, description: str) -> pa.Table:
    """Collect a table that is expected to be small, raising ValueError if it exceeds the row limit."""
    table = collect_at_most(df, MAX_SMALL_TABLE_ROWS)
    if table is None:
        raise ValueError(
            f"More than {MAX_SMALL_TABLE_ROWS:,} {description}; is this the right table?"
        )
    return table
