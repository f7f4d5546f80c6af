"""I/O for the manually maintained catalogue, a headerless three-field CSV that maps columns to topics."""

from pyspark.sql import DataFrame, SparkSession

from segmentkit.operators.cleaning import lower_columns
from segmentkit.sources.tables import is_parquet

FIELDS = ("column_name", "vertical", "vertical_2")
LINE_END = "\n"
_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_catalogue(catalogue_df: DataFrame, path: str) -> None:
    """Write the catalogue as headerless CSV, preserving whitespace, quotes and line breaks in values."""
    catalogue_df.select(*FIELDS).write.options(**_CSV_OPTIONS).csv(
        path, quoteAll=True, lineSep=LINE_END
    )


def scan_catalogue(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Read headerless CSV by column position, lowercasing topics and converting empty fields to null.

    Unless `line_sep` is given, the line separator is detected from each file's first line break.
    """
    schema = ", ".join(f"{name} string" for name in FIELDS)
    catalogue_df = spark.read.options(**_CSV_OPTIONS).csv(
        path, schema, multiLine=True, lineSep=line_sep
    )
    catalogue_df = catalogue_df.selectExpr(
        *[f"nullif({name}, '') AS {name}" for name in FIELDS]
    )
    return lower_columns(catalogue_df, FIELDS[1:])


def read_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalogue as Parquet for a `.parquet` path, otherwise as headerless CSV."""
    return spark.read.parquet(path) if is_parquet(path) else scan_catalogue(spark, path)
