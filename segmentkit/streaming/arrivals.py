"""Stream incoming files, deduplicate records, and run queries until all available data is processed."""

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from segmentkit.sources.filesystem import FileSystem
from segmentkit.sources.store import Store
from segmentkit.sources.tables import empty_table
from segmentkit.sources.workspace import checkpoint

MAX_BATCH_BYTES = 64 * 2**30
"""Micro-batch size limit when processing a backlog, so that an interruption loses little work."""


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that land in a directory, or a single Parquet file."""
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so match the single file with a glob.
        parent_dir, file_name = posixpath.split(path)
        path = posixpath.join(parent_dir, "{" + file_name + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        .parquet(path)
    )


def deduplicate_stream(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream on `id_column`, no matter how late the duplicates arrive.

    Each task pre-deduplicates its Arrow batches so that a hot key doesn't skew the shuffle. IDs stay
    in Spark's state store indefinitely; drop unneeded columns before calling this.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                np.unique(batch[id_column].to_numpy(), return_index=True)[1]
            )

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [id_column]
    )


def run_available_now(writer: DataStreamWriter, store: Store) -> None:
    """Process all data that has arrived since the last run on this store, then stop."""
    checkpointed_writer = writer.option(
        "checkpointLocation", store.folder("_checkpoint")
    )
    query = checkpointed_writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def merge_into_table(
    stream_df: DataFrame,
    store: Store,
    name: str,
    merge_fn: Callable[[DataFrame, dict], object],
) -> None:
    """Merge each micro-batch into a stored table exactly once.

    `merge_fn` receives the batch and the metadata it must write with the table's next version. The
    metadata holds the batch ID, which is used to skip already merged batches replayed after a restart.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be computed, and only once, for the streaming state to advance.
        checkpointed_df = checkpoint(batch_df)
        if batch_id > store.details(name).get("batch_id", -1):
            merge_fn(checkpointed_df, {"batch_id": batch_id})

    run_available_now(stream_df.writeStream.foreachBatch(process_batch), store)


def append_to_table(
    stream_df: DataFrame, store: Store, name: str, partition_by: str | None = None
) -> DataFrame:
    """Append the stream's new rows to a Parquet table exactly once, and return the whole table."""
    writer = stream_df.writeStream.format("parquet").option("path", store.folder(name))
    run_available_now(
        writer.partitionBy(partition_by) if partition_by else writer, store
    )
    return store.spark.read.schema(stream_df.schema).parquet(store.folder(name))


def write_streaming_aggregate(
    aggregate_df: DataFrame, store: Store, name: str
) -> DataFrame:
    """Write a full snapshot of a streaming aggregate after each micro-batch, and return the latest one."""
    writer = aggregate_df.writeStream.outputMode("complete")
    run_available_now(
        writer.foreachBatch(lambda batch_df, _: store.write(name, batch_df)), store
    )
    return (
        store.read(name)
        if store.find(name)
        else empty_table(store.spark, aggregate_df.schema)
    )
