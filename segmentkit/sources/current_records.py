"""A stored table with the latest record per key, bucketed so that an upsert shuffles only the updates."""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from segmentkit.functions.sql import quoted, string_literal
from segmentkit.operators.merging import upsert
from segmentkit.sources.store import Store

MAX_BUCKETS = 100_000
"""Spark's default limit on the number of buckets."""

BUCKET_CELLS = 25_000_000
"""Target size (rows x columns) of a new bucket, small enough for one task to sort in a few hundred megabytes."""


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table and drop the table on exit.

    The table is needed because Spark reads bucketing metadata only from the catalog.
    """
    table_name = f"segmentkit_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@dataclass(frozen=True)
class BucketedUpsertTable:
    """A bucketed table saved as `name` in `store`. Reads fall back to `initial` until the first merge.

    Every version is plain Parquet that any reader can use, with one file per bucket. The bucket count
    is fixed, based on the size of `initial`.
    """

    store: Store
    name: str
    initial: DataFrame
    key: str
    recency: Sequence[str]
    counters: Sequence[str] = ()

    @cached_property
    def _initial_buckets(self) -> int:
        parallelism = self.store.spark.sparkContext.defaultParallelism
        cell_count = self.initial.count() * len(self.initial.columns)
        return min(
            max(
                parallelism,
                self.initial.rdd.getNumPartitions(),
                math.ceil(cell_count / BUCKET_CELLS),
            ),
            MAX_BUCKETS,
        )

    def _bucket_count(self) -> int:
        return self.store.details(self.name).get("buckets") or self._initial_buckets

    def read(self) -> DataFrame:
        """Return the latest record for each key, partitioned by bucket."""
        spark = self.store.spark
        path = self.store.find(self.name)
        num_buckets = self._bucket_count()
        if "buckets" not in self.store.details(self.name):
            return (spark.read.parquet(path) if path else self.initial).repartition(
                num_buckets, self.key
            )
        with _temporary_table_name(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({self.initial.schema.toNullable().toDDL()}) USING parquet "
                f"CLUSTERED BY ({quoted(self.key)}) INTO {num_buckets} BUCKETS "
                f"LOCATION {string_literal(self.store.files.qualified(path))}"
            )
            return spark.table(table_name)

    def merged_with(self, updates_df: DataFrame) -> DataFrame:
        """Return the upserted table without writing it. `updates_df` must have at most one row per key."""
        repartitioned_df = updates_df.repartition(self._bucket_count(), self.key)
        return upsert(
            self.read(), repartitioned_df, self.key, self.recency, self.counters
        )

    def merge(
        self, updates_df: DataFrame, metadata: Mapping[str, int] | None = None
    ) -> None:
        """Upsert `updates_df` and write the result as a new version, with optional `metadata`."""
        num_buckets = self._bucket_count()
        merged_df = self.merged_with(updates_df)
        version = self.store.new_version(
            self.name, {**(metadata or {}), "buckets": num_buckets}
        )
        with version as path, _temporary_table_name(self.store.spark) as table_name:
            writer = merged_df.write.bucketBy(num_buckets, self.key)
            writer.saveAsTable(
                table_name, "parquet", path=self.store.files.qualified(path)
            )
