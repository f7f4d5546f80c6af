"""Create DataFrames from Parquet, well-formed CSV, and a fitted model's small arrays."""

import posixpath
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from segmentkit.operators.columns import require_columns


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in `data_dir`, which may be a Parquet file or directory."""
    return posixpath.join(data_dir, f"{name}.parquet")


def is_parquet(path: str) -> bool:
    """Return whether the path has a `.parquet` extension, for inputs that may also be CSV."""
    return path.rstrip("/").endswith(".parquet")


def scan_parquet(
    spark: SparkSession, path: str, required_columns: Iterable[str] = ()
) -> DataFrame:
    """Read Parquet with its stored schema, raising an error that names any missing required column."""
    df = spark.read.parquet(path)
    require_columns(df, required_columns)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read well-formed CSV with a header. Without a schema, an extra pass infers the types.

    Use `segmentkit.sources.extract` for exports that may contain malformed lines.
    """
    return spark.read.csv(
        path,
        schema,
        header=True,
        inferSchema=schema is None,
        escape='"',
        mode="FAILFAST",
    )


def local_table(spark: SparkSession, schema: str, *columns: Sequence) -> DataFrame:
    """Create a DataFrame from one list or array per column of `schema`. NaN becomes null."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    arrays = [
        pa.array(values, field.type, from_pandas=True)
        for field, values in zip(arrow_schema, columns, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), spark_schema)


def local_rows(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame from tuples. It is held in the JVM, so reading it starts no Python worker."""
    columns = list(zip(*rows)) or [()] * len(StructType.fromDDL(schema))
    return local_table(spark, schema, *columns)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser knows to be empty."""
    return spark.createDataFrame([], schema).limit(0)


def column_names_table(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Return the names as a DataFrame with a single `column_name` column, for reports."""
    return local_table(spark, "column_name string", list(names))
