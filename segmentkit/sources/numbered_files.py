"""Read and write tables as numbered gzip Parquet files, so that reading a few gives a cheap sample."""

import posixpath
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentkit.sources.filesystem import FileSystem

# Hadoop's gzip codec allocates a buffer of this size for every page, and wide files have many pages.
_GZIP_OPTIONS = {"compression": "gzip", "io.file.buffer.size": "4096"}
_PART_NAME = r"(?s)^part-(-?[0-9]+)-.*\.parquet$"


def write_numbered_files(df: DataFrame, base_dir: str, number_column: str) -> None:
    """Write `<base_dir>/<number_column>=<n>/*.gz.parquet`; the number is stored only in the path.

    Rebalancing puts each partition value's rows in one file, and splits partitions too large for one task.
    """
    if df.select(number_column).isEmpty():
        # A partitioned write of an empty DataFrame creates no files, leaving no schema to read back.
        df.write.options(**_GZIP_OPTIONS).parquet(base_dir)
        return
    if df.rdd.getNumPartitions() > 1:
        balanced_df = df.hint("rebalance", number_column)
    else:
        # Rebalancing would coalesce this little data into a task or two, but the cost is in writing many files.
        balanced_df = df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, number_column
        )
    balanced_df.write.options(**_GZIP_OPTIONS).partitionBy(number_column).parquet(
        base_dir
    )


def scan_numbered_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read all partitions with their stored schema, taking the file number from the path."""
    return spark.read.options(**_GZIP_OPTIONS).parquet(base_dir)


def read_numbered_files(
    spark: SparkSession, base_dir: str, number_column: str, file_numbers: Iterable[int]
) -> tuple[DataFrame, list[int]]:
    """Read the requested partitions without listing or opening the others.

    Also returns the requested file numbers that are missing.
    """
    fs = FileSystem(spark, base_dir)
    paths = {
        number: posixpath.join(base_dir, f"{number_column}={number}")
        for number in file_numbers
    }
    missing_numbers = [number for number, path in paths.items() if not fs.exists(path)]
    existing_paths = [
        path for number, path in paths.items() if number not in missing_numbers
    ]
    if not existing_paths:
        return scan_numbered_files(spark, base_dir).limit(0), missing_numbers
    return (
        spark.read.options(**_GZIP_OPTIONS, basePath=base_dir).parquet(*existing_paths),
        missing_numbers,
    )


def read_part_files(
    spark: SparkSession,
    base_dir: str,
    number_column: str,
    file_numbers: Iterable[int] = (),
) -> tuple[DataFrame, dict[int, bool]]:
    """Read the requested `part-NNNNN-*.parquet` files (all by default) without opening the others.

    The file number is added as the last column. Also returns whether a file exists for each number.
    """
    matches = filter(
        None,
        (
            re.match(_PART_NAME, name)
            for name in FileSystem(spark, base_dir).names_in(base_dir)
        ),
    )
    part_ids = sorted({match[1] for match in matches})
    if not part_ids:
        raise FileNotFoundError(f"No part-NNNNN-*.parquet files in {base_dir}")
    existing_numbers = set(map(int, part_ids))
    has_file = {
        number: number in existing_numbers
        for number in sorted(set(file_numbers) or existing_numbers)
    }
    selected_ids = [part_id for part_id in part_ids if int(part_id) in has_file]
    # If none of the requested files exists, take the schema from another file's footer.
    patterns = [
        posixpath.join(base_dir, f"part-{part_id}-*.parquet")
        for part_id in selected_ids or part_ids[:1]
    ]
    number = F.regexp_extract("_metadata.file_name", _PART_NAME, 1).cast("int")
    df = (
        spark.read.options(**_GZIP_OPTIONS)
        .parquet(*patterns)
        .withColumn(number_column, number)
    )
    return (df if selected_ids else df.limit(0)), has_file
