"""The shared checkpoint directory for intermediate data that must survive executor loss."""

import functools
import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@functools.cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="segmentkit-", ignore_cleanup_errors=True)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return _local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for jobs with no configured output path."""
    return posixpath.join(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def enable_checkpoints(spark: SparkSession) -> None:
    """Set the directory for Spark's reliable checkpoints, unless it is already set."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_dir(spark))


def checkpoint_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialise `df` as Parquet, as an alternative to `checkpoint` for iterative self-joins.

    A checkpoint keeps its plan's size estimate. Each self-join squares that estimate, until query
    planning dominates the runtime. A Parquet table's estimate is the size of its files.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` so that several actions can read it without recomputing it."""
    enable_checkpoints(df.sparkSession)
    return df.checkpoint()
